"""Primary keys, foreign keys, required columns and maximum lengths, checked as queries."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arithmetic import all_not_null
from farehouse.operators.frames import explode_records, union_all
from farehouse.sources.tables import Table

log = logging.getLogger(__name__)


class ConstraintViolation(ValueError):
    """Rows that were about to be published break a constraint."""


def check_primary_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row that says whether `key` is unique and never null, and by how many rows it fails."""
    complete, size = all_not_null(key), F.col("count")
    counts = rows.groupBy(*key).count()
    report = counts.agg(
        F.zeroifnull(F.sum(size)).alias("checked_rows"),
        F.zeroifnull(F.sum(F.when(~complete, size))).alias("null_key_rows"),
        F.count_if(complete & (size > 1)).alias("repeated_keys"),
        F.zeroifnull(F.sum(F.when(complete, size - 1))).alias("surplus_rows"),
    )
    return report.withColumn(
        "holds", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
    )


def check_column_constraints(
    rows: DataFrame,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """One row per required column and per length limit, from a single scan. Lengths count code points."""
    no_length = F.lit(None).cast("int")
    checks = [
        (name, "not_null", no_length, F.col(name).isNull(), no_length)
        for name in required
    ]
    checks += [
        (name, "max_length", limit, F.length(name) > limit, F.max(F.length(name)))
        for name, limit in (max_lengths or {}).items()
    ]
    return rows.agg(
        explode_records(
            {
                "column_name": name,
                "rule": rule,
                "allowed_length": limit,
                "checked_rows": F.count("*"),
                "violating_rows": F.count_if(violated),
                "longest": longest,
            }
            for name, rule, limit, violated, longest in checks
        )
    )


def find_foreign_key_orphans(
    rows: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Integer key values that their target lacks, with the number of rows holding each. Null keys pass.

    `targets` maps a column of `rows` to a one-column frame of the allowed values. One scan counts the values of
    all the columns, and the counts then meet the allowed values in a second, small aggregate.
    """
    pair = ["foreign_key", "orphan_value"]
    keys = rows.select(*(F.col(name).cast("bigint") for name in targets))
    used = (
        keys.unpivot([], None, *pair)
        .groupBy(*pair)
        .count()
        .where(F.col("orphan_value").isNotNull())
    )
    allowed = (
        target.select(F.lit(name), "*", F.lit(True)).toDF(*pair, "allowed")
        for name, target in targets.items()
    )
    values = union_all([used, *allowed]).groupBy(*pair)
    verdicts = values.agg(
        F.sum("count").alias("orphan_rows"), F.count("allowed").alias("matches")
    )
    return verdicts.where(F.col("matches") == 0).drop("matches")


def get_foreign_key_targets(
    table: Table, contents: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """The allowed values of each of a table's foreign keys."""
    return {
        name: contents[target].select(*target.key)
        for name, target in table.foreign_keys.items()
    }


def build_constraint_report(
    contents: Mapping[Table, DataFrame], only: Sequence[Table] = ()
) -> DataFrame:
    """One row per declared key, foreign key, required column and length limit, with its `violating_rows`.

    If `only` some tables are to be checked, the others just serve as the targets of their foreign keys.
    """
    return union_all(
        finding.select(
            F.lit(table.name).alias("table_name"),
            "rule",
            "column_name",
            "violating_rows",
        )
        for table in only or contents
        for finding in _check_table_constraints(table, contents)
    )


def enforce_constraints(
    contents: Mapping[Table, DataFrame], only: Sequence[Table] = ()
) -> None:
    """Raise `ConstraintViolation`, naming every constraint that the tables break. Over-long texts are only logged."""
    broken = []
    for table, rule, column, rows in (
        build_constraint_report(contents, only)
        .where(F.col("violating_rows") > 0)
        .collect()
    ):
        finding = f"{rows} rows break {rule} of {table}.{column}"
        if rule == "max_length":
            log.warning(finding)
        else:
            broken.append(finding)
    if broken:
        raise ConstraintViolation("; ".join(broken))


def _check_key_and_columns(table: Table, rows: DataFrame) -> DataFrame:
    """The key, the required columns and the lengths from one scan, summed by key and then in all.

    Serial ids lie in runs, so bitmaps count them exactly while shuffling about one bit per row.
    """
    key = ",".join(table.key)
    if table.serial_key:
        groups = [f"bitmap_bucket_number({key})"]
        surplus = (
            f"count(*) - bitmap_count(bitmap_construct_agg(bitmap_bit_position({key})))"
        )
    else:
        groups = table.key
        surplus = f"count(*) - int({' AND '.join(f'{name} IS NOT NULL' for name in table.key)})"
    checks = [
        *([("primary_key", key, surplus)] if table.key else []),
        *(("not_null", name, f"count_if(`{name}` IS NULL)") for name in table.required),
        *(
            ("max_length", name, f"count_if(length(`{name}`) > {limit})")
            for name, limit in table.max_lengths.items()
        ),
    ]
    counts = (
        F.expr(f"{count} AS check_{number}")
        for number, (_, _, count) in enumerate(checks)
    )
    totals = (
        f"struct('{rule}' AS rule, '{name}' AS column_name, zeroifnull(sum(check_{number})) AS violating_rows)"
        for number, (rule, name, _) in enumerate(checks)
    )
    return (
        rows.groupBy(*map(F.expr, groups))
        .agg(*counts)
        .agg(F.expr(f"inline(array({', '.join(totals)}))"))
    )


def _check_table_constraints(
    table: Table, contents: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    rows = contents[table]
    findings = (
        [_check_key_and_columns(table, rows)]
        if table.key or table.required or table.max_lengths
        else []
    )
    if table.foreign_keys:
        orphans = find_foreign_key_orphans(
            rows, get_foreign_key_targets(table, contents)
        )
        per_key = (
            {
                "rule": "foreign_key",
                "column_name": name,
                "violating_rows": F.zeroifnull(
                    F.sum(F.when(F.col("foreign_key") == name, F.col("orphan_rows")))
                ),
            }
            for name in table.foreign_keys
        )
        findings.append(orphans.agg(explode_records(per_key)))
    return findings
