"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and the aligned word span `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment. Ties are broken by earliest end in the query, then in the passage."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    match_scores = np.where(query[:, None] == passage, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros((len(query) + 1, len(passage) + 1), np.int64)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        row[1:] = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        # With a linear gap penalty, a single cumulative maximum covers all horizontal gaps.
        row[:] = np.maximum.accumulate(row - gap_penalties) + gap_penalties
    query_end, passage_end = np.unravel_index(np.argmax(scores), scores.shape)
    return int(scores[query_end, passage_end]), int(query_end), int(passage_end)
