"""Tests for benchmark decontamination. All benchmark items and their corrupted copies are synthetic."""

import numpy as np
import pytest

from farehouse.llm import decontamination
from farehouse.llm.alignment import GAP, MATCH, MISMATCH, align
from farehouse.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from farehouse.operators import joins
from farehouse.operators.frames import create_local_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 1_000)
BEFORE = generate_text("before", 700)
AFTER = generate_text("after", 700)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[i + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(4, size=rng.integers(size)) for size in (12, 30))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


@pytest.mark.parametrize("cramped", [False, True])
def test_finds_spans_of_edited_copies_and_ignores_incidental_overlap(
    spark, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "SALTS", 2)
        monkeypatch.setattr(decontamination, "MAX_SIEVE_WORDS", 1)
    item_words = ITEM.split()
    passages = [
        ITEM,
        ITEM.upper().replace(" ", ",\n"),
        replace_words(ITEM, range(2, 38, 5)),
        " ".join(
            [*item_words[:10], "so", "to", "say", *item_words[10:25], *item_words[27:]]
        ),
        " ".join(LONG_ITEM.split()[640:768]),
        " ".join(item_words[:8]),
        " ".join(sorted(item_words)),
    ]
    corpus = documents(
        spark,
        [*(f"{BEFORE} {passage} {AFTER}" for passage in passages), *EDGE_CASE_TEXTS],
    )
    leaks_df = find_leaks(
        corpus,
        benchmark(spark, [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (3, None), (4, "one")]),
    )
    assert rows(leaks_df) == [
        (0, 1, 1.0, 700, 740),
        (1, 1, 1.0, 700, 740),
        (2, 1, (64 - 8) / 80, 700, 740),
        (3, 1, (76 - 5) / 80, 700, 741),
        (4, 2, 1.0, 700, 828),
    ]


def test_detects_high_frequency_item_and_returns_every_input_row(spark):
    extra_rows = [(None, ITEM, None, None), (0, ITEM, None, None)]
    flagged_df = flag_leaks(
        documents(spark, [ITEM] * 300 + [BEFORE], extra_rows),
        benchmark(spark, [(None, ITEM)]),
    )
    assert rows(flagged_df.groupBy("contaminated", "n_items", "score").count()) == [
        (False, 0, 0.0, 1),
        (True, 1, 1.0, 302),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    corpus = documents(spark, [ITEM, None])
    assert rows(drop_leaks(corpus, benchmark(spark, []))) == rows(corpus)
