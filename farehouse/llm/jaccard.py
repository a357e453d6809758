"""Group near duplicates by the exact Jaccard similarity of their word shingles.

Candidates come from the adaptive prefix filter of Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With
shingles ordered from rarest to most common, two sets that share `overlap` shingles share at least `k` among their first
`size - overlap + k`. Each document's `k` trades off the extra postings joined by a longer prefix against the
verifications it saves, and a pair is verified only if it shares at least as many prefix shingles as the smaller `k`.

Large duplicate groups are never expanded into all pairs. First, identical sets are linked by fingerprint. Next, each
document is compared only with the pivot (the most typical document) of each of its posting lists, which connects most
groups. Finally, the lists are self-joined across documents still in different groups, so no connecting edge is missed.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.components import connected_components
from farehouse.llm.frames import (
    Materializer,
    filter_ids,
    salted_join,
    stored,
    task_count,
    count_text_bytes,
    materialization_scope,
)
from farehouse.llm.ragged import Ragged
from farehouse.llm.sharded_counts import Counts, KeyIndex, KeySpace, join_counts
from farehouse.llm.words import hash_words, ngram_hashes, select_texts
from farehouse.operators.frames import union_all

SHARD_TEXT_BYTES = 12 * 2**20
MAX_MATCHES = 8

# Joining one posting costs about as much as comparing this many shingles during verification.
POSTING_COST = 8

_SIGNATURE_WORDS = 16
_PROFILE_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "unshared": pa.int64(),
        "matches": pa.int64(),
        "oddness": pa.float64(),
    }
)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are split on whitespace and ASCII-lowercased. A shingle set holds the 64-bit hashes of a text's distinct
    n-grams of `shingle_words` words; a shorter text is a single shingle. Two texts are linked if their Jaccard
    similarity is at least `similarity`.

    A text without words has an empty set and matches nothing. Rows with the same id belong to the same component, and
    rows with a null id belong to none.
    """
    threshold = _parse_threshold(similarity)
    with materialization_scope(documents.sparkSession) as materialize:
        profiles, sets, exact_edges, postings = _build_prefix_index(
            documents, shingle_words, threshold, materialize
        )
        pivot_pairs = materialize(
            _find_candidate_pairs(
                postings.where("own.doc_id != other.doc_id"), threshold
            )
        )
        pivot_edges = _verified(pivot_pairs, sets, threshold).drop("similarity")
        groups = connected_components(
            materialize(exact_edges.union(pivot_edges)), materialize
        )

        cross_pairs = materialize(
            _find_candidate_pairs(
                _join_postings_across_groups(
                    postings, groups, sets, threshold, materialize
                ),
                threshold,
            )
        )
        if (
            not cross_pairs.isEmpty()
            and not (
                cross_edges := materialize(_verified(cross_pairs, sets, threshold))
            ).isEmpty()
        ):
            groups = connected_components(
                groups.union(cross_edges.drop("similarity")), materialize
            )
        return stored(_assign_groups(profiles, groups, "component_id"))


class SimilarPairs(NamedTuple):
    """Each document's `representative_id` among identical shingle sets, and the `links` between representatives."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> SimilarPairs:
    """Return all pairs underlying `find_near_duplicate_groups`, as `doc_id`, a smaller `other_id` and `similarity`.

    Identical sets are not expanded into pairs, but n distinct, mutually similar texts produce n (n - 1) / 2 pairs.
    Use `find_near_duplicate_groups` to avoid that cost when only the groups are needed.
    """
    threshold = _parse_threshold(similarity)
    with materialization_scope(documents.sparkSession) as materialize:
        profiles, sets, exact_edges, postings = _build_prefix_index(
            documents, shingle_words, threshold, materialize
        )
        exact_groups = connected_components(materialize(exact_edges), materialize)
        candidates = materialize(
            _find_candidate_pairs(
                _join_postings_across_groups(
                    postings, exact_groups, sets, threshold, materialize
                ),
                threshold,
            )
        )
        members = stored(_assign_groups(profiles, exact_groups, "representative_id"))
        return SimilarPairs(
            members, stored(_verified(candidates, sets, threshold).distinct())
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per group, choosing the smallest id. All columns and rows with a null id are preserved."""
    groups = find_near_duplicate_groups(documents, shingle_words, similarity)
    id_counts = groups.groupBy(
        "doc_id", F.expr("doc_id != component_id AS copy")
    ).count()
    duplicate_ids = stored(
        id_counts.where("doc_id IS NOT NULL AND (copy OR count > 1)")
    )
    unique_documents = filter_ids(documents, duplicate_ids, keep=False)
    repeated_root_ids = duplicate_ids.where("NOT copy")
    if repeated_root_ids.isEmpty():
        return unique_documents
    return unique_documents.union(
        filter_ids(documents, repeated_root_ids).dropDuplicates(["doc_id"])
    )


def choose_min_prefix_matches(frequencies: np.ndarray, overlap: int) -> int:
    """Choose how many prefix matches to require for a set, given its shingles' ascending document frequencies."""
    min_prefix_len = len(frequencies) - overlap + 1
    posting_counts = np.cumsum(
        frequencies[: min_prefix_len + min(MAX_MATCHES, overlap) - 1] - 1
    )[min_prefix_len - 1 :]
    # Each candidate accounts for `k` of the joined postings, at least one of which is in the shortest prefix.
    max_candidates = np.minimum(
        posting_counts / np.arange(1, len(posting_counts) + 1), posting_counts[0]
    )
    return (
        int(
            np.argmin(POSTING_COST * posting_counts + len(frequencies) * max_candidates)
        )
        + 1
    )


def _parse_threshold(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError(
            f"A similarity lies above 0 and at most at 1, got {similarity}"
        )
    return Fraction(similarity).limit_denominator(10**6)


def _build_prefix_index(
    documents: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    materialize: Materializer,
) -> tuple[DataFrame, ...]:
    """Return all row profiles, the candidate sets, edges between identical sets, and postings for the distinct sets."""
    profiles = materialize(
        _build_profiles(select_texts(documents), shingle_words, threshold)
    )
    sets = profiles.where(F.col("fingerprint").isNotNull()).drop("other_id")
    representatives = materialize(
        sets.groupBy("fingerprint").agg(F.min("doc_id").alias("other_id"))
    )
    intra_block_edges = profiles.where(F.col("other_id").isNotNull())
    inter_block_edges = salted_join(sets, representatives, "fingerprint", "doc_id")
    exact_edges = union_all(
        edges.select("doc_id", "other_id")
        for edges in (intra_block_edges, inter_block_edges)
    )
    distinct_sets = sets.join(
        representatives.withColumnRenamed("other_id", "doc_id"),
        ["fingerprint", "doc_id"],
        "left_semi",
    )
    return (
        profiles,
        sets,
        exact_edges,
        _find_shared_postings(
            materialize(distinct_sets.drop("shingles", "signature")), materialize
        ),
    )


def _assign_groups(profiles: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    with_roots = profiles.join(groups, F.col("doc_id") == F.col("node"), "left")
    return with_roots.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias(name)
    )


def _build_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's shingle count. Sets that could match get a profile, or an identical set's id in `other_id`."""
    text_bytes = count_text_bytes(texts)
    # These keys are only used to order shingles, so a rare hash collision costs time but never loses a match.
    key_space = KeySpace(
        min(62, max(24, text_bytes.bit_length() + 4)),
        task_count(texts.sparkSession, text_bytes, SHARD_TEXT_BYTES),
    )

    def build_shingle_sets(block: pa.RecordBatch) -> Ragged:
        return ngram_hashes(
            hash_words(pc.ascii_lower(block["text"])), shingle_words, keep_short=True
        ).distinct()

    def profile_block(block: pa.RecordBatch, counts: Counts) -> dict:
        sets = build_shingle_sets(block)
        frequencies = sets.holding(
            np.maximum(KeyIndex(counts)[key_space.keys(sets.values)][:, 0], 1)
        )
        num_shared = sets.where(frequencies.values > 1).lengths
        is_candidate = (num_shared > 0) & (
            num_shared * threshold.denominator >= sets.lengths * threshold.numerator
        )
        ids = block["doc_id"].to_pylist()
        other_ids = [None] * len(sets)
        profiles = [{}] * len(sets)
        id_by_fingerprint = {}
        for row in np.flatnonzero(
            is_candidate & block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        ):
            fingerprint = xxhash.xxh3_128_digest(sets[row])
            other_ids[row] = id_by_fingerprint.get(fingerprint)
            if other_ids[row] is None:
                id_by_fingerprint[fingerprint] = ids[row]
                profiles[row] = {
                    "fingerprint": fingerprint,
                    **_build_set_profile(sets[row], frequencies[row], threshold),
                }
        columns = dict(
            zip(
                _PROFILE_SCHEMA.names,
                pa.RecordBatch.from_pylist(profiles, _PROFILE_SCHEMA).columns,
            )
        )
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sets.lengths,
            "other_id": pa.array(other_ids, "int64"),
            **columns,
        }

    schema = f"doc_id long, n_shingles long, other_id long, {from_arrow_schema(_PROFILE_SCHEMA).toDDL()}"
    return join_counts(
        texts,
        key_space,
        lambda block: key_space.keys(build_shingle_sets(block).values),
        profile_block,
        schema,
    )


def _build_set_profile(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    frequency_order = np.argsort(frequencies, kind="stable")
    overlap = math.ceil(threshold * len(shingles))
    min_matches = choose_min_prefix_matches(frequencies[frequency_order], overlap)
    num_unshared = int(np.count_nonzero(frequencies == 1))
    signed_hashes = shingles.view(np.int64)
    parities = (
        np.bincount(
            signed_hashes % (64 * _SIGNATURE_WORDS), minlength=64 * _SIGNATURE_WORDS
        )
        & 1
    )
    return {
        "shingles": signed_hashes,
        "signature": np.packbits(parities).view(np.int64),
        "prefix": signed_hashes[
            frequency_order[num_unshared : len(shingles) - overlap + min_matches]
        ],
        "unshared": num_unshared,
        "matches": min_matches,
        "oddness": float(np.mean(1 / frequencies)),
    }


def _find_shared_postings(sets: DataFrame, materialize: Materializer) -> DataFrame:
    """For each `shingle` in multiple prefixes, pair its postings (`own`) with the list's pivot posting (`other`)."""
    position = (F.col("unshared") + F.col("rank")).alias("place")
    postings = sets.select("*", F.posexplode("prefix").alias("rank", "shingle")).select(
        "shingle",
        F.struct(
            "oddness", "doc_id", F.col("n_shingles").alias("size"), "matches", position
        ).alias("own"),
    )
    pivots = postings.groupBy("shingle").agg(
        F.min("own").alias("other"), F.count("*").alias("length")
    )
    return materialize(
        salted_join(
            postings, pivots.where("length > 1").drop("length"), "shingle", "own.doc_id"
        )
    )


def _required_overlap(threshold: Fraction) -> Column:
    divisor = threshold.numerator + threshold.denominator
    return F.expr(
        f"((own.size + other.size) * {threshold.numerator} + {divisor - 1}) div {divisor}"
    )


def _find_candidate_pairs(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the document pairs whose `own` and `other` postings pass the size, position and match count filters."""
    own = F.col("own")
    other = F.col("other")
    overlap = _required_overlap(threshold)
    min_matches = F.least(own["matches"], other["matches"])
    for side in (own, other):
        posting_pairs = posting_pairs.where(
            (side["size"] >= overlap)
            & (side["place"] < side["size"] - overlap + min_matches)
        )
    ids = own["doc_id"], other["doc_id"]
    pairs = posting_pairs.groupBy(
        F.greatest(*ids).alias("doc_id"), F.least(*ids).alias("other_id")
    )
    return (
        pairs.agg((F.count("*") >= F.min(min_matches)).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def join_shingles(df: DataFrame, key: str, salt_by: str, name: str) -> DataFrame:
        return salted_join(
            df,
            sets.select("doc_id", "shingles").toDF(key, name),
            key,
            salt_by,
            keys=pairs,
        )

    joined = join_shingles(
        join_shingles(pairs, "doc_id", "other_id", "own"), "other_id", "doc_id", "other"
    )
    overlap = F.size(F.array_intersect("own", "other")).cast("long")
    total_size = F.size("own").cast("long") + F.size("other")
    is_similar = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return joined.where(is_similar).select(
        "doc_id", "other_id", (overlap / (total_size - overlap)).alias("similarity")
    )


def _join_postings_across_groups(
    postings: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Pair each shingle's postings across groups, once per pair, without self-joining its largest group."""
    doc_id = F.col("own.doc_id")
    grouped = postings.join(groups, doc_id == F.col("node"), "left")
    grouped = materialize(
        grouped.select("shingle", "own", F.coalesce("root", doc_id).alias("group"))
    )
    group_sizes = grouped.groupBy("shingle", "group").count()
    shingle_stats = group_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "group")).alias("largest"), F.count("*").alias("n")
    )
    multi_group_shingles = shingle_stats.where("n > 1").select(
        "shingle", F.col("largest.group").alias("largest")
    )
    with_signatures = salted_join(
        grouped, multi_group_shingles, "shingle", doc_id
    ).join(sets, doc_id == F.col("doc_id"))
    multi_group_postings = materialize(
        with_signatures.select(
            "shingle",
            "own",
            "group",
            "signature",
            F.expr("group = largest AS in_largest"),
        )
    )

    smaller_group_postings = multi_group_postings.where("NOT in_largest").selectExpr(
        "shingle",
        "own AS other",
        "group AS other_group",
        "signature AS other_signature",
    )
    posting_pairs = salted_join(
        multi_group_postings, smaller_group_postings, "shingle", doc_id
    ).where("in_largest OR group < other_group")
    # The Hamming distance between signatures is a lower bound on the size of the sets' symmetric difference.
    hamming_sql = " + ".join(
        f"bit_count(signature[{i}] ^ other_signature[{i}])"
        for i in range(_SIGNATURE_WORDS)
    )
    return posting_pairs.where(
        F.expr(hamming_sql)
        <= F.expr("own.size + other.size") - 2 * _required_overlap(threshold)
    )
