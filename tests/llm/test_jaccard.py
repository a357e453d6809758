import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from farehouse.llm import frames, jaccard, queries
from farehouse.llm.components import connected_components
from farehouse.llm.jaccard import (
    choose_min_prefix_matches,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from farehouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    run_sql,
    words,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text, length):
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(tokens[i : i + length]) for i in range(max(1, len(tokens) - length + 1))
    } - {()}


def reference_clusters(texts, length, similarity):
    shingle_sets = [shingles(text, length) for text in texts]
    threshold = Fraction(str(similarity))
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and n >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def generate_near_duplicates():
    """Generate clusters of edited and truncated copies, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, length in enumerate([6, 12, 21, 40, 60, 100, 150, 400]):
        members = [generate_text(cluster_id, length, 60)]
        for n in range(35):
            parent_words = rng.choice(members).split()[rng.randrange(2) :] or ["gone"]
            positions = rng.choices(
                range(len(parent_words)), k=rng.randrange(2 + length // 40)
            )
            members.append(
                replace_words(" ".join(parent_words), positions, f"e{n % 3}")
            )
        texts += members
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "similarity"), [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force_reference(spark, monkeypatch, length, similarity):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(jaccard, "POSTING_COST", 1)
    at_threshold = [
        " ".join(string.ascii_lowercase[: size + length - 1])
        for size in (10, int(10 * similarity))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(),
        *at_threshold,
        "ONE",
        "one TWO",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), length, similarity)
    assert rows(groups_df) == reference_clusters(texts, length, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, 2) for text in texts]
    members_df, edges_df = find_similar_pairs(documents(spark, texts), 2, 0.75)
    assert rows(members_df) == [
        (doc_id, len(shingle_set), shingle_sets.index(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs = combinations(sorted(set(map(shingle_sets.index, shingle_sets))), 2)
    scored_pairs = (
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    )
    assert rows(edges_df) == sorted(pair for pair in scored_pairs if pair[2] >= 0.75)


def test_connects_large_group_without_verifying_all_pairs(spark, monkeypatch):
    verified_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: verified_counts.append(args[0].count()) or original_verify(*args),
    )
    base_text = generate_text("base", 200)
    texts = [base_text] * 500 + [
        replace_words(base_text, [n % 200], f"n{n}-") for n in range(1_500)
    ]
    assert rows(
        find_near_duplicate_groups(documents(spark, texts))
        .groupBy("component_id")
        .count()
    ) == [(0, 2_000)]
    assert sum(verified_counts) < 5_000


def test_query_matches_reference_sql(spark, typical):
    assert_same_rows(
        queries.near_duplicates(spark, typical).toArrow(),
        run_sql(typical, queries.NEAR_DUPLICATES_SQL),
    )


def test_extends_prefix_only_while_cheaper_than_verification():
    assert choose_min_prefix_matches(np.array([50] * 1_000), overlap=900) > 4
    assert (
        choose_min_prefix_matches(np.array([2] * 101 + [10**6] * 899), overlap=900) == 1
    )
    assert choose_min_prefix_matches(np.array([50]), overlap=1) == 1


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    extra_rows = [(7, "alone", None, None)] * 2 + [
        (1, text, None, None),
        (None, text, None, None),
    ]
    corpus = documents(spark, [replace_words(text, [50]), text, None, ""], extra_rows)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (0,), (2,), (3,), (7,)]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *zip(range(-100, 100), range(-99, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    edges += [(n, 2_999) for n in range(2_000, 3_000)]
    edges += [
        (rng.randrange(5_000, 6_000), rng.randrange(5_000, 6_000)) for _ in range(600)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=8_000
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
