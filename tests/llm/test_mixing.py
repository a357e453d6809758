import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    solve_min_cost_flow,
    mix_sources,
    resample_documents,
    compute_document_sizes,
)
from farehouse.operators.frames import create_local_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words


def test_capped_source_shortfall_is_redistributed_by_weight():
    targets = compute_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 0},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        1_000,
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_min_cost_max_flow_matches_brute_force():
    def compute_objective(flows, supplies):
        """Return (total flow, negated cost). For supplies of 4 or 8 words, cost per word rises by 1 each quarter epoch."""
        costs = (
            word * 4 // size
            for flow, size in zip(flows, supplies.values())
            for word in range(flow)
        )
        return sum(flows), -sum(costs)

    rng = random.Random(0)
    for _ in range(25):
        supplies = {
            pattern: rng.choice([4, 8]) for pattern in (("a", "b"), ("b", "c"), ("a",))
        }
        a, b, c = (rng.randint(0, 9) for _ in range(3))
        candidates = (
            (ab_a + ab_b, bc_b + bc_c, a_only)
            for ab_a, ab_b, bc_c in product(range(a + 1), range(b + 1), range(c + 1))
            for a_only, bc_b in product(range(a - ab_a + 1), range(b - ab_b + 1))
        )
        feasible = {
            flows
            for flows in candidates
            if all(flow <= size for flow, size in zip(flows, supplies.values()))
        }
        flow = solve_min_cost_flow(supplies, {"a": a, "b": b, "c": c}, max_epochs=1)
        actual = [
            sum(flow[source][pattern] for source in pattern) for pattern in supplies
        ]
        assert compute_objective(actual, supplies) == max(
            compute_objective(flows, supplies) for flows in feasible
        )


def test_shared_documents_are_assigned_to_source_without_exclusive_documents(spark):
    records = [
        (n, "five words in each text", ["news", "web"] if n < 100 else ["web"])
        for n in range(400)
    ]
    sizes_df = compute_document_sizes(
        create_local_df(
            spark, records, "doc_id long, text string, source array<string>"
        )
    )
    mix_df = mix_sources(sizes_df, MixConfig({"news": 1, "web": 1}))
    totals_df = mix_df.groupBy("source", F.col("doc_id") < 100).agg(
        F.sum("taken"), F.max("copies")
    )
    assert rows(totals_df) == [
        ("news", True, 1_000, 2),
        ("web", False, 1_000, 1),
        ("web", True, 0, 0),
    ]


def test_mix_is_within_one_document_of_targets_and_independent_of_partitioning(
    spark, typical
):
    mix_df = queries.source_mix(spark, typical)
    source_stats = rows(
        mix_df.groupBy("source", "target").agg(
            F.sum("taken"), F.max("size"), F.max("copies"), F.sum("size")
        )
    )
    assert all(
        abs(sampled - target) <= max_size and copies <= 3
        for _, target, sampled, max_size, copies, _ in source_stats
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        sum(row[-1] for row in source_stats)
    )
    sizes_df = compute_document_sizes(
        queries.read_table(spark, typical, "documents").repartition(7)
    )
    assert rows(mix_sources(sizes_df, queries.MIX_CONFIG)) == rows(mix_df)
    assert rows(mix_sources(sizes_df, MixConfig((5, 2, 1), seed=1))) != rows(mix_df)


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    corpus = documents(
        spark,
        more=[
            (n, "w " * 13, None, source)
            for n, source in enumerate(["a", None, "B", ""])
        ],
    )
    targets = rows(
        mix_sources(compute_document_sizes(corpus), queries.MIX_CONFIG),
        "source",
        "target",
    )
    assert targets == [(None, 20.0), ("", 20.0), ("B", 8.0), ("a", 4.0)]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    corpus = documents(
        spark,
        EDGE_CASE_TEXTS,
        [(99, "twice", None, "web")] * 2 + [(None, "unnamed", None, "web")],
    )
    mix_df = mix_sources(compute_document_sizes(corpus), MixConfig([1], share=2))
    sizes = [
        (None, 1),
        *((n, len(words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (99, 1),
        (99, 1),
    ]
    assert rows(mix_df, "doc_id", "size", "taken") == [
        (doc_id, size, 2 * size) for doc_id, size in sizes
    ]
    resampled_df = resample_documents(corpus, MixConfig([1], share=2))
    assert resampled_df.columns == corpus.columns
    assert rows(resampled_df, "doc_id") == sorted(
        [(doc_id,) for doc_id, size in sizes[1:] if size] * 2
    )
    assert rows(
        mix_sources(
            compute_document_sizes(documents(spark, [None])), queries.MIX_CONFIG
        ),
        "target",
        "taken",
    ) == [(0.0, 0)]
    assert resample_documents(documents(spark), queries.MIX_CONFIG).isEmpty()
