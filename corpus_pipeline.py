"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination and mixing.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the tables described in
`farehouse.llm.queries`. Every stage except the last returns rows of `docs` with their columns unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.decontamination import drop_leaks
from farehouse.llm.frames import stored, materialization_scope
from farehouse.llm.jaccard import drop_near_duplicates
from farehouse.llm.mixing import resample_documents
from farehouse.llm.perplexity_filter import drop_poor_quality
from farehouse.llm.queries import (
    MIX_CONFIG,
    read_table,
    read_trusted_ids,
    get_word_encoding,
)
from farehouse.llm.token_files import read_token_checksums, write_token_files
from farehouse.session import build_session
from farehouse.sources.paths import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or with unusually high perplexity for their language under a trusted-text model."""
    return drop_poor_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8). Empty texts are kept."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return resample_documents(docs, MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode the documents into token files, then read back each document's location and checksum.

    If `folder` is omitted, the files are stored under `spark.checkpoint.dir` until the application ends.
    """
    folder = folder or str(create_scratch_folder(spark))
    write_token_files(docs, folder, get_word_encoding())
    return read_token_checksums(spark, folder)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("source_mixing", resample_by_source_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, encode) = STAGES
    with materialization_scope(spark) as materialize:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(
            encode(spark, docs, sf_dir, token_folder)
            if token_folder
            else encode(spark, docs, sf_dir)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token files for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "token_folder", help="a new folder on storage that all executors share"
    )
    args = parser.parse_args()
    index_df = run(build_session("corpus pipeline"), args.data_dir, args.token_folder)
    document_count, token_count = index_df.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(
        f"Wrote {token_count} tokens of {document_count} documents to {args.token_folder}"
    )


if __name__ == "__main__":
    main()
