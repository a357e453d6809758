"""Score texts for toxicity with a factorization machine over hashed terms.

A text's features are the hashes of its distinct terms and of their prefix stems of several lengths, which generalise
to unseen word forms. A stem shared by multiple distinct terms in the text adds another feature.
Features are binary, so a single slur is not diluted by a long text. Each feature has a weight and latent factors that
model pairwise interactions, such as an insult together with the name of a group, where neither alone is toxic.

Nearly all terms are uninformative and would only cause overfitting. Spark therefore first counts every feature over
all labelled rows and selects those that pass a significance test, plus the most common terms for use in interactions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.factorization import FactorizationMachine
from farehouse.llm.frames import materialization_scope
from farehouse.llm.ragged import Ragged, prefix_sums
from farehouse.llm.words import hash_words, map_blocks, split_terms, select_texts
from farehouse.operators.joins import lookup_join

HASH_BITS = 32
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A feature is a hash with these two flags in its low bits. Neither is set for a full term.
_STEM, _SEVERAL = 0b10, 0b01


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for feature selection, sampling and model fitting.

    The model has at most `max_features` significant features and `common_features` common terms, each with `rank`
    latent factors. It is fitted on a seeded sample of up to about `max_rows` labelled rows, or fewer if their total
    feature count would exceed `max_entries`. Only that sample and the model's features are collected to the driver.
    """

    rank: int = 8
    max_features: int = 2**15
    common_features: int = 32
    max_rows: int = 200_000
    max_entries: int = 10_000_000
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return (hash_words(terms).sums() >> np.uint64(64 - HASH_BITS)).view(np.int64) << 2


def _extract_term_features(vocabulary: pa.Array) -> Ragged:
    """Return each term's own feature, plus one for each stem length that does not exceed the term's length."""
    stems = (
        _hash_terms(pc.utf8_slice_codeunits(vocabulary, 0, length)) | _STEM
        for length in STEM_LENGTHS
    )
    mask = pc.utf8_length(vocabulary).to_numpy()[:, None] >= [0, *STEM_LENGTHS]
    return Ragged(
        np.column_stack([_hash_terms(vocabulary), *stems])[mask],
        prefix_sums(mask.sum(axis=1)),
    )


def _extract_features(
    texts: pa.Array, known_hashes: np.ndarray | None = None
) -> tuple[Ragged, pa.Array]:
    """Return each text's distinct feature indices and the hashes they index. Prefilter by `known_hashes` if given."""
    terms, vocabulary = split_terms(texts)
    term_features = _extract_term_features(vocabulary)
    candidates = pc.unique(
        term_features.values if known_hashes is None else known_hashes & ~_SEVERAL
    )
    indices = pc.index_in(term_features.values, candidates).fill_null(-1).to_numpy()
    # Each candidate is followed by its `_SEVERAL` variant, which replaces the feature's second occurrence in a text.
    matches, is_first = (
        terms.distinct()
        .expand(term_features.holding(2 * indices).where(indices >= 0))
        .ascending()
    )
    features = matches.holding(matches.values + ~is_first).where(
        is_first | np.roll(is_first, 1)
    )
    return features, pa.array((candidates.to_numpy()[:, None] | [0, _SEVERAL]).ravel())


def _extract_known_features(texts: pa.Array, known_hashes: np.ndarray) -> Ragged:
    """Return each text's distinct features as indices into `known_hashes`."""
    features, hashes = _extract_features(texts, known_hashes)
    indices = (
        pc.index_in(hashes, pa.array(known_hashes))
        .fill_null(-1)
        .to_numpy()[features.values]
    )
    return features.holding(indices).where(indices >= 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the hashes of its `features`."""

    features: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> ToxicityModel:
        """Train on the labelled documents. `labels` has the columns `doc_id` and `toxic` (0 or 1).

        Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. Without labels,
        the model classifies nothing as toxic.
        """
        with materialization_scope(documents.sparkSession) as materialize:
            doc_labels = (
                labels.groupBy("doc_id")
                .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
                .dropna()
            )
            examples = lookup_join(
                select_texts(documents), materialize(doc_labels), ["doc_id"], "inner"
            )
            n_rows, n_toxic = examples.agg(
                F.count("*"), F.count_if(F.col("toxic") == 1)
            ).first()
            selected = _select_features(
                materialize(_count_features(examples)), n_rows, n_toxic, config
            )
            hashes = selected["feature"].to_numpy()
            n_entries = int(selected["rows"].to_numpy().sum())
            fraction = min(
                config.max_rows / max(n_rows, 1), config.max_entries / max(n_entries, 1)
            )
            sample_key = (
                F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(2**32)) / 2**32
            )

            def encode_block(block: pa.RecordBatch) -> dict:
                return {
                    "toxic": block["toxic"],
                    "features": _extract_known_features(
                        block["text"], hashes
                    ).to_arrow(),
                }

            encoded = map_blocks(
                examples.where(sample_key < fraction),
                encode_block,
                "toxic int, features array<int>",
            )
            sample = (
                encoded.withColumn("order", F.xxhash64("toxic", "features"))
                .toArrow()
                .sort_by("order")
            )
        features = Ragged.from_arrow(sample["features"].combine_chunks())
        targets = sample["toxic"].to_numpy()
        return cls(
            hashes,
            FactorizationMachine.fit(
                features, targets, len(hashes), config.rank, config.seed
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` in [0, 1] from its text alone. Empty text uses only the bias."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.features, *self.machine)
        )

        def score_block(block: pa.RecordBatch) -> dict:
            hashes, *parameters = broadcast_model.value
            scores = FactorizationMachine(*parameters).probabilities(
                _extract_known_features(block["text"], hashes)
            )
            return {"doc_id": block["doc_id"], "score": scores}

        return map_blocks(
            select_texts(documents), score_block, "doc_id long, score double"
        )


def _count_features(examples: DataFrame) -> DataFrame:
    """Count the `rows` and `toxic_rows` that contain each `feature`."""

    def count_block(block: pa.RecordBatch) -> dict:
        features, hashes = _extract_features(block["text"])
        is_toxic = np.repeat(block["toxic"].to_numpy() == 1, features.lengths)
        freq = np.bincount(features.values, minlength=len(hashes))
        toxic_freq = np.bincount(features.values[is_toxic], minlength=len(hashes))
        return {
            "feature": hashes.filter(freq > 0),
            "rows": freq[freq > 0],
            "toxic_rows": toxic_freq[freq > 0],
        }

    partial_counts = map_blocks(
        examples, count_block, "feature long, rows long, toxic_rows long"
    )
    return partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("rows", "toxic_rows"))
    )


def _select_features(
    counts: DataFrame, n_rows: int, n_toxic: int, config: TrainingConfig
) -> pa.Table:
    """Select the features that pass a G-test adjusted for multiple comparisons, plus the most common terms."""

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, total)))
            for count in (toxic, total - toxic)
        )

    freq = F.col("rows")
    toxic_freq = F.col("toxic_rows")
    split_log_likelihood = log_likelihood(toxic_freq, freq) + log_likelihood(
        n_toxic - toxic_freq, n_rows - freq
    )
    scored = counts.withColumn(
        "g", 2 * (split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_rows)))
    )
    significant = scored.where(F.col("g") > math.log(1 + counts.count()))
    top_features = significant.orderBy(F.desc("g"), "feature").limit(
        config.max_features
    )
    terms = scored.where(F.col("feature").bitwiseAND(_STEM) == 0)
    common_terms = terms.orderBy(F.desc("rows"), "feature").limit(
        config.common_features
    )
    return (
        top_features.union(common_terms)
        .select("feature", "rows")
        .distinct()
        .toArrow()
        .sort_by("feature")
    )
