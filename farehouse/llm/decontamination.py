"""Detect benchmark items in training documents, including edited copies.

Texts are compared as normalized terms, ignoring case, punctuation and spacing. An item's *seeds* are its n-grams that
are unlikely to occur by chance, based on corpus-wide term frequencies. The corpus scan emits only the passages around
a seed. These are joined to the items by seed, and each pair is scored with Smith-Waterman alignment, which tolerates
word substitutions, insertions and deletions. A copy can be detected as long as one of its seeds is intact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.alignment import MATCH, align
from farehouse.llm.frames import Materializer, filter_ids, stored, materialization_scope
from farehouse.llm.ragged import Ragged
from farehouse.llm.words import (
    hash_strings,
    hash_encoded_words,
    map_blocks,
    ngram_hashes,
    split_terms,
    text_or_empty,
    select_texts,
)
from farehouse.operators.joins import lookup_join

# Longer items are split into chunks of this many terms with 50% overlap. A match on any chunk counts as a leak.
TERMS_PER_CHUNK = 128

# Caps the Bloom filter at 32 MB, regardless of benchmark size.
MAX_SIEVE_WORDS = 2**22

_TERM_BYTES = 8


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for seed selection and leak detection.

    A seed has `seed_terms` terms and is expected by chance at most once in `2 ** rarity_bits` terms, or in the corpus
    if that is smaller. The rarer half of an item's n-grams are always seeds. A leak must reach `min_score` times the
    score of an exact copy. It must also reach the score of `min_terms` matching terms, unless it is an exact copy of
    a shorter item.
    """

    seed_terms: int = 3
    rarity_bits: float = 24.0
    min_score: float = 0.5
    min_terms: int = 9


DEFAULT_CRITERIA = LeakCriteria()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return the best match per `doc_id` and leaked `item_id`: its `score` (at most 1), `start` and `end` term offsets.

    `benchmark` has an integer `item_id` and a `text`. Null and empty texts, and items of fewer than `seed_terms` terms,
    never match. Duplicate rows in either table produce a single result, and null ids are reported like any other id.
    """
    texts = select_texts(documents)
    with materialization_scope(documents.sparkSession) as materialize:
        chunks = materialize(_chunk_benchmark(benchmark, criteria.seed_terms))
        seeds = materialize(_find_rare_seeds(chunks, texts, criteria, materialize))
        occurrences = materialize(
            _extract_candidate_passages(
                texts, _build_bloom_filter(seeds.select("seed")), criteria.seed_terms
            )
        )
        passages = materialize(
            occurrences.drop("doc_id", "offset").dropDuplicates(["passage"])
        )
        leaks = materialize(
            _align_windows(_build_alignment_windows(passages, seeds, chunks), criteria)
        )
        doc_leaks = lookup_join(
            occurrences.select("doc_id", "offset", "passage"),
            leaks,
            ["passage"],
            "inner",
        )
        span = (
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
        )
        best_matches = doc_leaks.groupBy("doc_id", "item_id").agg(
            F.max(F.struct("score", *span)).alias("best")
        )
        return stored(best_matches.select("doc_id", "item_id", "best.*"))


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leak count `n_items`, and best `score` with its `item_id`."""
    leaks_by_doc = find_leaks(documents, benchmark, criteria).groupBy(
        F.col("doc_id").alias("leaking_id")
    )
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max(F.struct("score", "item_id")).alias("best")
    )
    flagged = documents.select("doc_id").join(
        summary, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "best.*").fillna(
        0, ["n_items", "score"]
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns. Rows with a null id cannot be verified and are dropped."""
    documents_with_id = documents.where(F.col("doc_id").isNotNull())
    return filter_ids(
        documents_with_id,
        find_leaks(documents_with_id, benchmark, criteria),
        keep=False,
    )


def _as_binary(terms: Ragged) -> pa.Array:
    return pa.array([terms[row].tobytes() for row in range(len(terms))], pa.binary())


def _chunk_benchmark(benchmark: DataFrame, seed_terms: int) -> DataFrame:
    """Split items into chunks keyed by `piece`, with hashed `terms`, their binary form `words`, and n-gram `grams`."""

    def chunk_items(block: pa.RecordBatch) -> dict:
        items = hash_encoded_words(*split_terms(block["text"]))
        chunk_starts = [
            (row, max(0, min(start, length - TERMS_PER_CHUNK)))
            for row, length in enumerate(items.lengths.tolist())
            if length >= seed_terms
            for start in range(
                0, max(1, length - TERMS_PER_CHUNK // 2), TERMS_PER_CHUNK // 2
            )
        ]
        rows, starts = np.array(chunk_starts, np.int64).reshape(-1, 2).T
        starts = starts + items.offsets[rows]
        terms = items.slices(
            starts, np.minimum(starts + TERMS_PER_CHUNK, items.offsets[rows + 1])
        )
        return {
            "item_id": block["item_id"].take(rows),
            "words": _as_binary(terms),
            "terms": terms.to_arrow(),
            "grams": ngram_hashes(terms, seed_terms).to_arrow(),
        }

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    chunks = map_blocks(
        items,
        chunk_items,
        "item_id long, words binary, terms array<long>, grams array<long>",
    )
    return chunks.withColumn("piece", F.xxhash64("item_id", "words")).dropDuplicates(
        ["piece"]
    )


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of hashes, setting three bits in one word per hash.

    False positives from an overfilled filter only affect run time.
    """
    num_words = min(MAX_SIEVE_WORDS, 1 << (8 * hashes.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (40, 46, 52)
    )
    word_masks = (
        hashes.toDF("key")
        .groupBy(F.expr(f"key & {num_words - 1}"))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def _might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    keys = hashes.view(np.int64)
    words = bloom_filter.value[keys & (len(bloom_filter.value) - 1)]
    return (
        words >> (keys >> 40 & 63)
        & words >> (keys >> 46 & 63)
        & words >> (keys >> 52 & 63)
        & 1
    ).astype(bool)


def _find_rare_seeds(
    chunks: DataFrame,
    texts: DataFrame,
    criteria: LeakCriteria,
    materialize: Materializer,
) -> DataFrame:
    """Return each chunk's seeds, with their `first` and `last` positions in the chunk and the chunk's `length`."""
    bloom_filter = _build_bloom_filter(chunks.select(F.explode("terms")))

    def count_terms(block: pa.RecordBatch) -> dict:
        terms, vocabulary = split_terms(block["text"])
        hashes = hash_strings(vocabulary)
        counts = np.bincount(terms.values, minlength=len(vocabulary))
        is_candidate = _might_contain(bloom_filter, hashes)
        # Count all other terms under key 0, so that the counts sum to the corpus size.
        term_keys = np.append(hashes[is_candidate].view(np.int64), 0)
        return {
            "term": term_keys,
            "count": np.append(counts[is_candidate], counts[~is_candidate].sum()),
        }

    counts = map_blocks(texts.select("text"), count_terms, "term long, count long")
    counts = materialize(counts.groupBy("term").agg(F.sum("count").alias("count")))
    corpus_bits = math.log2(1 + (counts.agg(F.sum("count")).first()[0] or 0))

    length = F.size("terms").alias("length")
    positions = chunks.select(
        "piece",
        length,
        F.posexplode(F.arrays_zip("terms", "grams")).alias("place", "at"),
    )
    positions = positions.select(
        "piece",
        "length",
        "place",
        F.col("at.terms").alias("term"),
        F.col("at.grams").alias("seed"),
    )
    chunk_window = Window.partitionBy("piece")
    surprisal = corpus_bits - F.log2(F.zeroifnull("count") + 1)
    ngrams = (
        lookup_join(positions, counts, ["term"])
        .withColumn(
            "bits",
            F.sum(surprisal).over(
                chunk_window.orderBy("place").rowsBetween(0, criteria.seed_terms - 1)
            ),
        )
        .where(F.col("seed").isNotNull())
        .withColumn("rank", F.percent_rank().over(chunk_window.orderBy(F.desc("bits"))))
    )
    rare_ngrams = ngrams.where(
        (F.col("bits") >= min(criteria.rarity_bits, corpus_bits))
        | (F.col("rank") <= 0.5)
    )
    return rare_ngrams.groupBy("piece", "length", "seed").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )


def _extract_candidate_passages(
    texts: DataFrame, bloom_filter: Broadcast, seed_terms: int
) -> DataFrame:
    """Extract the passages around possible seed matches. Identical passages share the same `passage` key."""
    radius = 2 * TERMS_PER_CHUNK

    def extract_passages(block: pa.RecordBatch) -> dict:
        terms = hash_encoded_words(*split_terms(block["text"]))
        ngrams = ngram_hashes(terms, seed_terms)
        hits = np.flatnonzero(_might_contain(bloom_filter, ngrams.values))
        rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
        positions = hits - ngrams.offsets[rows] + terms.offsets[rows]
        first_hits = np.flatnonzero(
            (np.diff(rows, prepend=-1) > 0)
            | (np.diff(positions, prepend=0) > 2 * radius)
        )
        seeds = Ragged(ngrams.values[hits], np.append(first_hits, len(hits)))
        rows = rows[first_hits]
        starts = np.maximum(positions[first_hits] - radius, terms.offsets[rows])
        words = terms.slices(
            starts,
            np.minimum(
                positions[seeds.offsets[1:] - 1] + radius, terms.offsets[rows + 1]
            ),
        )
        return {
            "doc_id": block["doc_id"].take(rows),
            "offset": starts - terms.offsets[rows],
            "passage": pa.array(
                [xxhash.xxh3_128_digest(words[row]) for row in range(len(words))],
                pa.binary(),
            ),
            "words": _as_binary(words),
            "seeds": seeds.to_arrow(),
            "places": seeds.holding(positions - starts[seeds.owners()]).to_arrow(),
        }

    schema = "doc_id long, offset long, passage binary, words binary, seeds array<long>, places array<long>"
    return map_blocks(texts, extract_passages, schema)


def _build_alignment_windows(
    passages: DataFrame, seeds: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Pair each `item` chunk with every passage `window` where seed matches indicate a possible copy."""
    hits = passages.select(
        "passage", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "place")
    )
    position, length = F.col("place"), F.col("length")
    spans = (
        lookup_join(hits, seeds, ["seed"], "inner")
        .groupBy("passage", "piece", F.floor((position - F.col("first")) / length))
        .agg(
            F.greatest(F.min(position - F.col("last") - length), F.lit(0)).alias(
                "start"
            ),
            F.max(position - F.col("first") + 2 * length).alias("end"),
        )
    )
    window = F.expr(
        f"substring(words, int(start * {_TERM_BYTES} + 1), int((end - start) * {_TERM_BYTES}))"
    )
    windows = spans.join(passages, "passage").select(
        "passage", "piece", "start", window.alias("window")
    )
    return lookup_join(
        windows,
        chunks.select("piece", "item_id", F.col("words").alias("item")),
        ["piece"],
        "inner",
    )


def _align_windows(windows: DataFrame, criteria: LeakCriteria) -> DataFrame:
    schema = pa.schema(
        {
            "passage": "binary",
            "item_id": "int64",
            "score": "double",
            "start": "int64",
            "end": "int64",
        }
    )

    def iter_leaks(batch: pa.RecordBatch) -> Iterator[dict]:
        for pair in batch.to_pylist():
            item, window = (
                np.frombuffer(pair[name], np.uint64) for name in ("item", "window")
            )
            required_score = MATCH * max(
                criteria.min_score * len(item), min(criteria.min_terms, len(item))
            )
            # The number of item terms present in the window gives an upper bound on the alignment score.
            if (
                MATCH * np.count_nonzero((item[:, None] == window).any(axis=1))
                >= required_score
            ):
                score, start, end = align(item, window)
                if score >= required_score:
                    span = {"start": pair["start"] + start, "end": pair["start"] + end}
                    yield {**pair, "score": score / (MATCH * len(item)), **span}

    return windows.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(list(iter_leaks(batch)), schema)
            for batch in batches
        ),
        "passage binary, item_id long, score double, start long, end long",
    )
