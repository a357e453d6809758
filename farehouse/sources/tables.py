"""Definitions of stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's layer, name, schema and constraints.

    Parquet enforces no constraints, so jobs check them with `farehouse.operators.constraints`.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    serial_key: bool = False
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return df.selectExpr(*casts)

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.project(
            spark.range(0)
            .selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
            .limit(0)
        )
