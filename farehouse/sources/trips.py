"""Read raw trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.paths import StoragePath

FILE_NAME = "_file_name"
FILE_PATH = "_file_path"
FILE_ROW = "_file_row"
FILE_METADATA_COLUMNS = (FILE_NAME, FILE_PATH, FILE_ROW)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, or a folder of files with the same schema, and add `FILE_METADATA_COLUMNS`.

    Spark's file metadata is copied into regular columns here because it is unavailable after a union or a shuffle.
    """
    if not StoragePath(spark, path).matches_anything():
        raise FileNotFoundError(f"No trip delivery at {path}")
    name = F.col("_metadata.file_name")
    decoded_name = F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
    return spark.read.parquet(path).select(
        "*",
        decoded_name.alias(FILE_NAME),
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.row_index").alias(FILE_ROW),
    )
