"""Predefined queries built on the corpus operators, each a function of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
environment variable. Some queries have reference DuckDB SQL that the tests compare against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.decontamination import flag_leaks
from farehouse.llm.frames import stored
from farehouse.llm.jaccard import find_near_duplicate_groups
from farehouse.llm.mixing import MixConfig, mix_sources, compute_document_sizes
from farehouse.llm.perplexity_filter import score_quality
from farehouse.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from farehouse.llm.secret_scan import BASE_RULES, RULES, find_secret_spans
from farehouse.llm.token_counts import UnigramVocabulary, count_tokens
from farehouse.llm.token_files import Encoding, read_token_checksums, write_token_files
from farehouse.llm.toxicity import ToxicityModel
from farehouse.sources.paths import create_scratch_folder

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_word_encoding(tokenizer_dir: str | None = None) -> Encoding:
    return Encoding(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID, by_word=True
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited benchmark item, and report the best match."""
    return flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trigram model of trusted documents, and whether it is kept."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = ToxicityModel.train(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    ).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each row's secrets: a count per base rule, a digest of the base spans, and all `spans` as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(rules) -> Column:
        spans = filter_spans(*(rule.kind for rule in rules))
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return find_secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(format_spans(BASE_RULES), 256).alias("base_sha256"),
        format_spans(RULES).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram tokenizer with the `PIECE_MODEL` vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files in a scratch directory, then read back their locations and checksums."""
    output_dir = str(create_scratch_folder(spark))
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_word_encoding(tokenizer_dir),
    )
    return read_token_checksums(spark, output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`."""
    return mix_sources(
        stored(compute_document_sizes(read_table(spark, data_dir, "documents"))),
        MIX_CONFIG,
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failure bits, whether it fails the base policy, and whether it is kept."""
    rule_results = stored(evaluate_rules(read_table(spark, data_dir, "documents")))
    flagged = apply_policy(rule_results).withColumn(
        "base_failed", BASE_POLICY.violations() != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(
        *leading_cols, *(name for name in flagged.columns if name not in leading_cols)
    )


RULE_MEASUREMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER reading AS second, lead(word, 2) OVER reading AS third
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id, n AS n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
