"""Compare Spark results with DuckDB's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_trips",
    "raw_trips_text",
    "trip_archive",
    "trip_feed",
    "zone_lookup",
    "zone_csv_lines",
    "zone_revisions",
    "quality_rules",
)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(query))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, comparing floating-point columns last so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(is_float, row), key=lambda cell: cell[0])
        return [(value is not None, value) for _, value in floats_last]

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_rows(actual.toArrow(), expected.toArrow())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted_rows(df.select(*(columns or "*")).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written. Adaptive query execution must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    assert stack[0].nodeName() != "AdaptiveSparkPlan"
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
