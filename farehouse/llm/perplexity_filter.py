"""Filter out documents whose perplexity under a model of trusted text is unusually high for their language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import filter_ids, stored, materialization_scope
from farehouse.llm.kneser_ney import LanguageModel
from farehouse.llm.words import select_texts
from farehouse.operators.joins import lookup_join
from farehouse.operators.running import compute_exact_percentiles

MIN_CALIBRATION_DOCS = 10

# At this word count, sampling noise in perplexity equals the underlying variation between documents.
SHORT_TEXT_WORDS = 20


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    training_percent: int = 50,
    tolerance: float = 4.0,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `n_words`, `perplexity`, `threshold` and `kept` flag.

    Perplexity is biased low on training data, so the documents in `trusted_ids.doc_id` are split by text hash, which
    keeps duplicates in the same split. `training_percent` of them train the model; the rest are deduplicated and used
    for calibration. In log perplexity, each language's threshold is `p80 + tolerance * (p80 - median)` over its
    calibration set. Unlike a fixed corpus quantile, this rejects almost nothing from a clean corpus. The margin widens
    for short texts like the standard error of a mean. A language with fewer than `MIN_CALIBRATION_DOCS` calibration
    documents falls back to all of its documents that were not used for training.

    Texts with no words have null perplexity and are rejected. Other texts are kept if they are at or below the
    threshold, or if there is no threshold (e.g. nothing is trusted). A null language forms its own group. Duplicate
    rows are each counted and scored. Rows with a null id are scored but never trusted.
    """
    trusted = stored(
        trusted_ids.select(
            F.col("doc_id").cast("long"), F.lit(True).alias("trusted")
        ).distinct()
    )
    texts = select_texts(documents, F.col("lang").cast("string"))
    in_train_split = F.pmod(F.xxhash64("text"), F.lit(100)) < training_percent
    with materialization_scope(documents.sparkSession) as materialize:
        model = LanguageModel.train(
            filter_ids(texts.where(in_train_split), trusted), order, materialize
        )
        scores = model.perplexities(texts, "lang", in_train_split.alias("drawn"))

    # Wrap the language in an array to get a null-safe join key.
    keyed = scores.withColumn("language", F.array("lang"))
    held_out = (
        lookup_join(keyed, trusted, ["doc_id"])
        .fillna(False)
        .where("NOT (trusted AND drawn)")
    )
    calibrated = lookup_join(
        keyed, stored(_compute_language_baselines(held_out, tolerance)), ["language"]
    )
    margin_scale = F.sqrt(1 + SHORT_TEXT_WORDS / F.greatest("n_words", F.lit(1)))
    calibrated = calibrated.withColumn(
        "threshold", F.exp(F.col("median") + F.col("margin") * margin_scale)
    )
    is_kept = (F.col("n_words") > 0) & F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(True)
    )
    return calibrated.select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", is_kept.alias("kept")
    )


def drop_poor_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the documents that pass `score_quality`, with all their columns.

    If a row is rejected, all rows with its id are dropped. Rows with a null id cannot be checked and are dropped too.
    """
    docs_with_id = documents.where(F.col("doc_id").isNotNull())
    return filter_ids(
        docs_with_id,
        stored(score_quality(docs_with_id, trusted_ids).where("NOT kept")),
        keep=False,
    )


def _compute_language_baselines(held_out: DataFrame, tolerance: float) -> DataFrame:
    """Compute each language's `median` log perplexity and the `margin` allowed above it."""
    distinct_scores = (
        held_out.select("language", "trusted", "n_words", "perplexity")
        .dropna()
        .distinct()
    )
    binned = distinct_scores.select(
        "language",
        F.explode(F.array_distinct(F.array(F.lit(False), "trusted"))).alias(
            "only_trusted"
        ),
        # Bins of width 0.001 let each task pre-aggregate its documents into a small histogram.
        (F.floor(F.log("perplexity") * 1000) + 1).alias("step"),
    )
    quantiles = compute_exact_percentiles(
        binned, ["language", "only_trusted"], "step", {"median": 50, "upper": 80}, 50
    )
    bin_stats = {
        "median": F.col("median"),
        "margin": (1 + tolerance) * (F.col("upper") - F.col("median")),
    }
    eligible = quantiles.where(F.col("row_count") >= MIN_CALIBRATION_DOCS)
    trusted_first_aggs = (
        F.max_by(value / 1000, "only_trusted").alias(name)
        for name, value in bin_stats.items()
    )
    return eligible.groupBy("language").agg(*trusted_first_aggs)
