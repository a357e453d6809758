"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with sharded n-gram counts.

    p(w | h) = (count(h w) - D(count(h w)) + (D1 N1(h) + D2 N2(h) + D3 N3+(h)) p(w | h')) / total(h)

`count` is the raw count for the highest order and the continuation count (distinct preceding words) for lower orders.
`N1`, `N2` and `N3+` are the numbers of words that follow context `h` with a count of 1, 2, and 3 or more, and `h'` is
`h` without its first word. An unseen context backs off to the next lower order, and ultimately to a uniform
distribution over the vocabulary plus one unknown word.

Texts are split on whitespace without normalization. Each is one sequence, padded with start tokens and one end token.
Counts are not pruned. N-grams are keyed by hashes wide enough that fewer than one in 65,000 collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import (
    Materializer,
    stored,
    task_count,
    count_text_bytes,
    materialization_scope,
)
from farehouse.llm.ragged import Ragged, run_starts
from farehouse.llm.sharded_counts import (
    PACKET_SCHEMA,
    QUESTION,
    TABLE,
    Counts,
    KeyIndex,
    KeySpace,
    dispatch_packets,
    join_counts,
    pack,
    unpack,
)
from farehouse.llm.words import blocks, extend_hashes, hash_words, select_texts
from farehouse.operators.frames import union_all

SHARD_TEXT_BYTES = 4 * 2**20
WAVE_TEXT_BYTES = 24 * 2**20
MAX_WAVES = 8
SCORED_BYTES_PER_TASK = 64 * 2**20

# Discounts for counts of 1, 2 and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Values stored per n-gram: its count, followed by its total, N1, N2 and N3+ as a context.
_WIDTH = 5
_START, _END = 0, 1


@dataclass(frozen=True)
class _NgramEncoder:
    """Encodes texts as hash keys of n-grams of up to `order` words."""

    order: int
    space: KeySpace

    def sequences(self, texts: pa.Array) -> Ragged:
        words = hash_words(texts)
        # There are far fewer words than n-grams, so shorter hashes are enough to distinguish them.
        ids = (self.space.keys(words.values) >> 7) + _END + 1
        offsets = words.offsets + self.order * np.arange(len(words) + 1)
        padded = np.full(offsets[-1], _START, np.int64)
        padded[np.arange(len(ids)) + self.order * (words.owners() + 1) - 1] = ids
        padded[offsets[1:] - 1] = _END
        return Ragged(padded, offsets)

    def keys_ending(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """For each length from 1 to `order`, yield the keys of the n-grams ending at each position."""
        hashes = np.zeros(len(ids), np.uint64)
        for _ in range(self.order):
            hashes = extend_hashes(np.roll(hashes, 1), ids.view(np.uint64))
            yield self.space.keys(hashes)

    def summed(
        self, words: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, Counts]:
        """Return the distinct rows of `words`, sorted by key, and their summed values."""
        keys = self.space.keys(
            reduce(extend_hashes, words.T.astype(np.uint64), np.uint64(0))
        )
        sort_idx = np.argsort(keys)
        counts = Counts(keys, values).take(sort_idx)
        return words.take(sort_idx[run_starts(counts.keys)], axis=0), counts.summed()

    def to_shards(self, words: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate n-grams and pack them, with their word ids, by shard for final aggregation."""
        words, counts = self.summed(words, values)
        shards = self.space.shard_of(counts.keys)
        idx = np.argsort(words[:, 0])
        idx = idx[
            np.argsort(
                shards.astype(np.min_scalar_type(self.space.shards))[idx], kind="stable"
            )
        ]
        return pack(
            Counts(words[:, 0], np.hstack([words[:, 1:], counts.values])).take(idx),
            shards[idx],
            QUESTION,
        )

    def count_longest(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            windows = np.lib.stride_tricks.sliding_window_view(
                self.sequences(block["text"]).values, self.order
            )
            ngrams = windows[windows[:, -1] != _START]
            yield self.to_shards(ngrams, np.ones((len(ngrams), 1), np.int64))

    def complete(
        self, length: int, received: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's final counts for one n-gram length, then partial counts for the suffixes and prefixes."""
        rows = np.concatenate(
            [
                np.column_stack([part.keys, part.values])
                for part, _ in map(unpack, received)
            ]
        )
        words, table = self.summed(rows[:, :length], rows[:, length:])
        yield pack(table, self.space.shard_of(table.keys), TABLE, sender=length)
        observed = table.values[:, 0] > 0
        words = words[observed]
        counts = table.values[observed, 0]
        if length > 1:
            yield self.to_shards(
                words[:, 1:], np.repeat([[1, 0, 0, 0, 0]], len(words), axis=0)
            )
            context_stats = np.column_stack(
                [0 * counts, counts, counts == 1, counts == 2, counts > 2]
            )
            yield self.to_shards(words[:, :-1], context_stats)


def _compute_count_histograms(
    received: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each table packet's total count and its histogram of counts (1, 2, 3, 4, and 5 or more)."""
    for batch in received:
        for row in range(len(batch)):
            packet = batch.slice(row, 1)
            counts = unpack(packet)[0].values[:, 0]
            stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
            yield pa.record_batch(
                {
                    "length": packet["sender"],
                    "tally": pa.array([stats], pa.list_(pa.int64())),
                }
            )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with a count of 1, 2, 3 and 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """A model backed by a materialized count `table`. `tallies` holds the total and histogram of counts per order."""

    grams: _NgramEncoder
    table: DataFrame
    tallies: list[list[int]]

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = 3, materialize: Materializer = stored
    ) -> LanguageModel:
        """Train on every row of `documents` with at least one word. `materialize` persists the count table."""
        spark = documents.sparkSession
        texts = select_texts(documents).where(F.col("text").rlike(r"\S")).select("text")
        n_bytes = count_text_bytes(texts)
        space = KeySpace(
            min(62, max(42, n_bytes.bit_length() + 14)),
            task_count(spark, n_bytes, SHARD_TEXT_BYTES),
        )
        encoder = _NgramEncoder(order, space)

        tables = []
        with materialization_scope(spark) as materialize_temp:
            waves = [texts.mapInArrow(encoder.count_longest, PACKET_SCHEMA)]
            for length in range(order, 0, -1):
                packets = union_all(
                    materialize_temp(
                        dispatch_packets(
                            wave, space.shards, partial(encoder.complete, length)
                        )
                    )
                    for wave in waves
                )
                tables.append(packets.where(F.col("kind") == TABLE))
                # Each n-gram emits a suffix and a prefix, so two waves keep each shuffle no larger than the first.
                pending = packets.where(F.col("kind") == QUESTION)
                waves = (
                    [pending.where(F.col("address") % 2 == i) for i in (0, 1)]
                    if length > 2
                    else [pending]
                )
            table = materialize(union_all(tables))

        sums = (F.sum(F.col("tally")[i]) for i in range(6))
        count_stats = (
            table.mapInArrow(
                _compute_count_histograms, "length long, tally array<long>"
            )
            .groupBy("length")
            .agg(*sums)
        )
        return cls(
            encoder, table, [list(row[1:]) for row in sorted(count_stats.collect())]
        )

    def perplexities(
        self, documents: DataFrame, *also: str | Column, max_waves: int = MAX_WAVES
    ) -> DataFrame:
        """Return each row's `doc_id`, the columns in `also`, `n_words` and per-token `perplexity`, end token included.

        Perplexity is null for texts with no words, and for all texts if the model had no training data.

        Scoring shuffles about four times the input size, so it runs in up to `max_waves` waves. Each wave rescans the
        input, and only one wave's shuffle files are on disk at a time. The number of waves does not affect the results.
        """
        texts = select_texts(documents, *also)
        passthrough = texts.drop("text")
        schema = f"{passthrough.schema.toDDL()}, n_words long, perplexity double"
        encoder = self.grams
        count_stats = self.tallies
        passthrough_cols = passthrough.columns

        def extract_keys(block: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                list(encoder.keys_ending(encoder.sequences(block["text"]).values))
            )

        def score_block(block: pa.RecordBatch, counts: Counts) -> dict:
            sequences = encoder.sequences(block["text"])
            n_words = sequences.lengths - encoder.order
            log_probs = sequences.holding(
                _log_probabilities(encoder, count_stats, sequences.values, counts)
            ).sums()
            perplexity = pa.array(
                np.exp(-log_probs / (n_words + 1)),
                mask=(n_words == 0) | (not count_stats),
            )
            return {
                **{name: block[name] for name in passthrough_cols},
                "n_words": n_words,
                "perplexity": perplexity,
            }

        n_bytes = count_text_bytes(texts)
        n_waves = max(1, min(max_waves, math.ceil(n_bytes / WAVE_TEXT_BYTES)))
        replicas = math.ceil(
            task_count(texts.sparkSession, n_bytes / n_waves, SCORED_BYTES_PER_TASK)
            / encoder.space.shards
        )
        waves = (
            texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_waves)) == i)
            for i in range(n_waves)
        )
        return union_all(
            stored(
                join_counts(
                    wave,
                    encoder.space,
                    extract_keys,
                    score_block,
                    schema,
                    self.table,
                    _WIDTH,
                    replicas,
                )
            )
            for wave in waves
        )


def _log_probabilities(
    grams: _NgramEncoder, count_stats: list[list[int]], ids: np.ndarray, counts: Counts
) -> np.ndarray:
    """Return the log probability of the token at each position, or zero for start tokens."""
    if not count_stats:
        return np.zeros(len(ids))
    key_index = KeyIndex(counts)
    total, n1, n2, *n3_plus = count_stats[0]
    context_stats = np.array([[total, n1, n2, sum(n3_plus)]])
    probability = 1 / (n1 + n2 + sum(n3_plus) + 1)
    for keys, order_stats in zip(grams.keys_ending(ids), count_stats):
        ngram_stats, discounts = key_index[keys], np.array(
            [0, *estimate_discounts(*order_stats[1:5])]
        )
        discounted_counts = (
            ngram_stats[:, 0] - discounts[np.minimum(ngram_stats[:, 0], 3)]
        )
        backoff_mass = sum(context_stats[:, i] * discounts[i] for i in (1, 2, 3))
        interpolated = (discounted_counts + backoff_mass * probability) / np.maximum(
            context_stats[:, 0], 1
        )
        probability = np.where(context_stats[:, 0] > 0, interpolated, probability)
        context_stats = np.roll(ngram_stats[:, 1:], 1, axis=0)
    return np.where(ids == _START, 0.0, np.log(probability))
