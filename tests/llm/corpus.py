"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "words",
    "size",
    "score",
    "kept",
    "count",
    "block",
    "document",
    "n",
    "copy",
    "trusted",
    "_salt",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic text with a few frequent words and a long tail of rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}x" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    tokens = text.split()
    for position in positions:
        tokens[position] = f"{prefix}{position}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "one",
    "One  two",
    "x" * 50_000,
    "a b " * 2_000,
    generate_text("long", 30_000),
    "Été é ́x \U0001f600\U0001f600  non breaking  İIΣ 梦\x00\x1c\x85",
    " line\r\n\nline\r\n \n \nline",
]


def documents(
    spark: SparkSession, texts: Sequence[str | None] = (), more: Sequence[tuple] = ()
) -> DataFrame:
    """Build a corpus from `texts`, with IDs starting at 0, and the complete rows in `more`.

    The result has several partitions and extra columns whose names conflict with the operators' internal columns.
    """
    text_rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    df = create_local_df(spark, [*text_rows, *more], DOCUMENT_SCHEMA).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return pa.table(connection.sql(query))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
