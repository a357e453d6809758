"""Joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from farehouse.functions.clock import calendar_date
from farehouse.operators.frames import collect_bounded, materialize
from farehouse.operators.merge import get_latest_per_key
from farehouse.operators.summaries import find_frequent_values
from farehouse.period import Period

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SHARE = 0.001
SALTS = 256

# The prefilter's false positive rate is about 1 in 8. At its maximum size it is a 42 MB broadcast.
PREFILTER_SLOTS_PER_KEY = 8
MAX_PREFILTER_SLOTS = 2**28


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema is estimated to fit in `BROADCAST_BYTES`. Triggers a Spark job."""
    variable_width_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = F.lit(16 * (len(rows.columns) + 1))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols),
        fixed_bytes,
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


@dataclass(frozen=True)
class SkewAwareLookup:
    """The lookup side of a join whose keys may be heavily skewed.

    A `small` table is broadcast to avoid a shuffle. Otherwise the join shuffles, and each hot key is salted across
    up to `SALTS` tasks. A semi join filters out most unmatched rows before that shuffle.
    """

    table: DataFrame
    small: bool

    @classmethod
    def measured(cls, table: DataFrame) -> SkewAwareLookup:
        """Create a lookup by measuring `table`. This runs its plan again, so it should be materialized or cheap."""
        return cls(table, can_broadcast(table))

    def select(self, **columns: str) -> SkewAwareLookup:
        """Select and rename columns, given as `new_name="old_name"`."""
        return replace(self, table=self.table.select(*columns.values()).toDF(*columns))

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        also: Sequence[Column] = (),
    ) -> DataFrame:
        """Join on the `on` keys and any extra conditions in `also`. `how` is inner, left, left_semi or left_anti."""
        if self.small:
            table = F.broadcast(self.table)
        else:
            if how == "left_semi":
                rows = _prefilter_by_key_hash(rows, self.table, on)
            # Salt by input partition id, which spreads even identical rows and is stable across task retries.
            num_salts = F.when(_is_hot_key(rows, on), SALTS).otherwise(1)
            rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
            table = self.table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            on = [*on, "_salt"]
        key_aliases = {name: f"_lookup_{name}" for name in on}
        conditions = [*(F.col(name) == F.col(key_aliases[name]) for name in on), *also]
        return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
            "_salt", *key_aliases.values()
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Measure `table` and join `rows` to it through a single-use `SkewAwareLookup`."""
    return SkewAwareLookup.measured(table).join(rows, on, how, also)


@dataclass(frozen=True)
class IdBitmap:
    """An exact set of integers, stored as a bitmap lookup with one row per block of 64 words of 64 bits.

    Dense ids take just over one bit each, so any subset of 400 million sequential ids can still be broadcast.
    Null is never a member.
    """

    blocks: SkewAwareLookup

    @classmethod
    def of(cls, rows: DataFrame, value: Column) -> IdBitmap:
        """Build a bitmap of the non-null values in `rows` in a single scan."""
        block, word, mask = _bit_address(value)
        by_word = rows.where(value.isNotNull()).groupBy(
            block.alias("_id_block"), word.alias("word")
        )
        by_block = by_word.agg(F.bit_or(mask).alias("bits")).groupBy("_id_block")
        words = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
        blocks = materialize(by_block.agg(words.alias("_id_words")))
        size_bytes = blocks.agg(F.sum(64 + 9 * F.size("_id_words"))).first()[0] or 0
        return cls(SkewAwareLookup(blocks, size_bytes <= BROADCAST_BYTES))

    def filter(self, rows: DataFrame, value: Column, inside: bool = True) -> DataFrame:
        """Return the rows whose `value` is in the set, or all other rows if `inside=False`."""
        block, word, mask = _bit_address(value)
        is_member = (
            F.zeroifnull(F.try_element_at("_id_words", word).bitwiseAND(mask)) != 0
        )
        joined = self.blocks.join(rows.withColumn("_id_block", block), ["_id_block"])
        return joined.where(is_member if inside else ~is_member).drop(
            "_id_block", "_id_words"
        )


def _bit_address(value: Column) -> tuple[Column, Column, Column]:
    """Return an integer's block index, word index within the block, and bit mask within the word."""
    value = value.cast("bigint")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return (
        F.shiftright(value, 12),
        F.shiftright(value, 6).bitwiseAND(63).cast("tinyint"),
        mask,
    )


def _prefilter_by_key_hash(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter `rows` by a bitmap of the join key hashes in `table`, keeping all matches and some false positives."""
    key_count = table.count()
    # Equal values of different types hash differently, and too many keys would saturate the bitmap.
    if (
        rows.select(*on).dtypes != table.select(*on).dtypes
        or not 0 < key_count <= MAX_PREFILTER_SLOTS
    ):
        return rows
    slot = F.pmod(
        F.xxhash64(*on),
        F.lit(min(PREFILTER_SLOTS_PER_KEY * key_count, MAX_PREFILTER_SLOTS)),
    )
    return IdBitmap.of(table, slot).filter(rows, slot)


def _is_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate for join keys estimated to account for at least `HOT_KEY_SHARE` of `rows`.

    Keys are cast to their types in `rows` before hashing, so both sides of the join agree.
    """
    key_hash = F.xxhash64(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in rows.select(*on).schema
        )
    )
    hot_keys = collect_bounded(
        find_frequent_values(rows, key_hash, HOT_KEY_SHARE), int(2 / HOT_KEY_SHARE)
    )
    return key_hash.isin([key.value for key in hot_keys])


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    effective: str,
    issued: str,
    period: Period,
) -> DataFrame:
    """Left join each event in `period` to the version of its key that was in effect at the event time.

    Among versions with the same `effective` time, the latest `issued` is used. Versions are exploded to one row per
    day they cover, so an event is only compared with that day's versions and the events are never sorted.
    """
    version_window = Window.partitionBy(key).orderBy(effective)
    intervals = get_latest_per_key(versions, [key, effective], [issued]).withColumn(
        "_until", F.lead(effective).over(version_window)
    )
    covered_days = F.filter(
        period.calendar(),
        lambda day: day.between(
            calendar_date(effective), F.coalesce(calendar_date("_until"), day)
        ),
    )
    daily_versions = intervals.withColumn("_day", F.explode(covered_days))
    range_conditions = [
        F.col(at) >= F.col(effective),
        F.col("_until").isNull() | (F.col(at) < F.col("_until")),
    ]
    dated_events = events.withColumn("_day", calendar_date(at))
    return lookup_join(
        dated_events, daily_versions, [key, "_day"], also=range_conditions
    ).drop("_day", "_until")
