"""Count the tokens of a unigram tokenizer without materialising them.

A unigram tokenizer (Kudo, 2018) segments a word into the pieces with the highest total score. An Aho-Corasick
automaton finds the pieces that end at each character, and the Viterbi recursion tracks the piece count along with
the best score, so no lattice or backtracking is needed.

Counts match the `tokenizers` library's Unigram model with the Metaspace pre-tokenizer:

* a word boundary marker starts each text and replaces every space, and pieces never span words;
* ties between paths are broken in favour of the longest final piece;
* an out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it counts as one token
  per byte; otherwise consecutive unknown characters are fused into one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from farehouse.llm.words import WordCache, blocks, dictionary_encode, select_texts

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores, and whether unknown characters fall back to byte pieces."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file, excluding special pieces.

        A unigram model's scores are log probabilities and are used unchanged. A BPE model has only integer merge
        ranks, so its pieces are assigned Zipfian log probabilities by rank. Counts are then exact for the resulting
        unigram tokenizer, but only an estimate for the BPE tokenizer.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = model.get_score(ids)
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        return cls(
            dict(zip(model.id_to_piece(ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )


class PieceCounter:
    """Counts the pieces in a word's highest-scoring segmentation."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def __call__(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so only a strictly higher score may replace the best.
        matches = self._automaton.iter(word)
        unknown_piece = self._unknown
        if not self._characters.issuperset(word):
            unknown_matches = [
                (pos, unknown_piece)
                for pos, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_pos, piece in matches:
            end = last_pos + 1
            start = end - piece[0]
            score = best_scores[start] + piece[1]
            if score > best_scores[end]:
                best_scores[end], ends_with_unknown[end] = score, piece is unknown_piece
                if piece is not unknown_piece:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(word[last_pos].encode())
                else:
                    counts[end] = counts[start] + (not ends_with_unknown[start])
        return counts[-1]


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row, including duplicate rows and null ids, without a shuffle.

    No Unicode normalisation is applied and no special tokens are added. A null or empty text has zero tokens.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*broadcast_vocab.value)
        cache = WordCache(
            lambda words: pa.array(
                [counter(WORD_BOUNDARY_MARKER + word) for word in words], pa.int64()
            )
        )
        for block in blocks(batches):
            parts = pc.split_pattern(
                pc.replace_substring(block["text"], WORD_BOUNDARY_MARKER, " "), " "
            )
            word_ids, distinct_words = dictionary_encode(parts)
            counts = word_ids.holding(
                cache(distinct_words).to_numpy()[word_ids.values]
            ).sums()
            # No boundary marker is prepended to a text that is empty or starts with a space.
            no_prefix = pc.equal(pc.list_element(parts, 0), "").to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": counts - no_prefix * counter(WORD_BOUNDARY_MARKER),
                }
            )

    return select_texts(documents).mapInArrow(
        count_partition, "doc_id long, n_tokens long"
    )
