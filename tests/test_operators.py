"""Test the generic operators against brute-force results, using low thresholds to force their large-data paths."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farehouse.operators import joins
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.constraints import (
    ConstraintViolation,
    build_constraint_report,
    enforce_constraints,
)
from farehouse.operators.frames import collect_bounded, create_local_df
from farehouse.operators.merge import insert_if_absent, get_latest_per_key
from farehouse.operators.numbering import get_top_n, assign_sequential_ids
from farehouse.operators.running import compute_exact_percentiles, running_total
from farehouse.operators.timelines import (
    compute_daily_peak_concurrency,
    find_gaps,
    build_partial_sessions,
    merge_sessions,
)
from farehouse.session import override_conf, override_conf_if_unset
from farehouse.sources.tables import Table
from tests.comparing import assert_same_frames, rows, count_shuffled_rows, values
from tests.samples import JANUARY, at


@pytest.fixture
def draw():
    return random.Random(5)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return request.param


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(group) for key, group in groups.items()}


def test_running_total_accumulates_across_buckets_and_keeps_null_keys(spark, draw):
    data = [
        (draw.choice(["hot", "hot", "cold", None]), (position, draw.randint(-5, 5)))
        for position in range(-100, 200)
    ]
    df = create_local_df(
        spark, [(key, *rest) for key, rest in data], "key string, place int, step int"
    ).repartition(3)
    expected = {
        position: (cumulative_sum, sum(step for _, step in group))
        for group in group_by_key(data).values()
        for (position, _), cumulative_sum in zip(
            group, accumulate(step for _, step in group)
        )
    }
    totals_df = running_total(
        df, ["key"], ["place"], F.floor(F.col("place") / 7), "step"
    )
    assert {
        row.place: (row.running_total, row.group_total) for row in totals_df.collect()
    } == expected


def test_exact_percentiles_use_nearest_rank_method(spark, draw):
    data = [
        (draw.choice([1, 1, 2, None]), draw.randint(-40, 40)) for _ in range(500)
    ] + [(3, 9)]
    df = create_local_df(spark, [*data, (3, None), (4, None)], "key int, value int")
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = {
        key: (
            len(group),
            *(
                group[math.ceil(len(group) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, group in group_by_key(data).items()
    }
    result_df = compute_exact_percentiles(
        df, ["key"], "value", percentiles, band_width=3
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_sequential_ids_are_contiguous_and_split_skewed_group(spark):
    skewed_df = spark.range(9_000).select(
        "id", F.when(F.col("id") < 8_000, 0).otherwise(F.col("id") % 5).alias("day")
    )
    numbered_df = assign_sequential_ids(
        skewed_df,
        "serial",
        group="day",
        spread=["id"],
        order=["id"],
        first=101,
        slice_rows=500,
    )
    result = rows(numbered_df)
    assert [serial for serial, _, _ in result] == list(range(101, 9_101))
    assert sorted(row_id for _, row_id, _ in result) == list(range(9_000))
    hot_key_ids = [row_id for _, row_id, day in result if day == 0]
    num_slices = 1 + sum(
        next_id < prev_id for prev_id, next_id in pairwise(hot_key_ids)
    )
    assert num_slices == math.ceil(len(hot_key_ids) / 500)


def test_sequential_ids_tolerate_task_retries_and_changed_input_splits(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for this test")

    spark.range(20_000, numPartitions=12).selectExpr(
        "id", "int(sqrt(id) / 50) AS day"
    ).write.parquet(f"{tmp_path}/in")
    input_df = spark.read.parquet(f"{tmp_path}/in")
    numbered_df = assign_sequential_ids(
        input_df, "serial", group="day", spread=["id"], order=["day"], slice_rows=1_000
    )
    with override_conf_if_unset(spark, {"spark.sql.files.minPartitionNum": "1"}):
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema).write.parquet(
            f"{tmp_path}/out"
        )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "serial") == list(
        range(1, 20_001)
    )


@pytest.mark.parametrize("limit", [None, 0, 1, 150, 10_000])
def test_top_n_applies_limit_within_bucket_of_ties(spark, draw, limit):
    data = [
        (draw.choice([0, 1, 1, 1, 2, 3]), number)
        for number in draw.sample(range(400), 400)
    ]
    df = create_local_df(spark, data, "hour int, number int").repartition(5)
    expected = [(*row, rank) for rank, row in enumerate(sorted(data)[:limit], start=1)]
    assert (
        rows(get_top_n(df, ["hour", "number"], F.col("hour"), limit, "rank"))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_join, how):
    skewed_df = spark.range(3_000, numPartitions=6).selectExpr(
        "nullif(if(id % 3 = 0, 7, id), 11) AS key", "id % 2 AS odd"
    )
    lookup_df = create_local_df(
        spark,
        [(7, "hot"), (7, "twice"), (8, "cold"), (None, "none")],
        "key bigint, label string",
    )
    assert_same_frames(
        joins.lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(8_000, numPartitions=16).select(
        F.greatest("id", F.lit(7_000)).alias("key")
    )
    lookup = joins.SkewAwareLookup(spark.range(8_000).toDF("key"), small=False)
    with override_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = values(
            lookup.join(skewed_df, ["key"]).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_500


def test_id_bitmap_is_exact_at_word_and_block_boundaries(spark, either_join):
    member_ids = [-(2**63), -4_097, -1, 0, 63, 64, 4_095, 4_096, 2**63 - 1]
    non_member_ids = [-4_096, -64, 1, 31, 62, 65, 127, 4_097, 8_192, 2**63 - 2]
    bitmap = joins.IdBitmap.of(
        create_local_df(spark, zip([*member_ids, 63, None]), "id bigint"), F.col("id")
    )
    probe_df = create_local_df(
        spark, zip([*member_ids, *non_member_ids, None]), "id bigint"
    )
    assert values(bitmap.filter(probe_df, F.col("id")), "id") == member_ids
    unmatched_df = create_local_df(spark, zip([*non_member_ids, None]), "id bigint")
    assert_same_frames(bitmap.filter(probe_df, F.col("id"), inside=False), unmatched_df)


def test_large_semi_join_shuffles_few_unmatched_rows(spark):
    lookup = joins.SkewAwareLookup(spark.range(0, 20_000, 40).toDF("key"), small=False)
    with override_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        matched_df = lookup.join(spark.range(20_000).toDF("key"), ["key"], "left_semi")
        assert count_shuffled_rows(matched_df) < 5_000
        assert values(matched_df, "key") == list(range(0, 20_000, 40))


def test_large_semi_join_matches_int_and_bigint_keys(spark):
    lookup = joins.SkewAwareLookup(
        spark.range(50).selectExpr("int(id) AS key"), small=False
    )
    assert values(
        lookup.join(spark.range(100).toDF("key"), ["key"], "left_semi"), "key"
    ) == list(range(50))


def test_can_broadcast_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.can_broadcast(spark.range(10).select(F.lit("x")))
    assert not joins.can_broadcast(spark.range(10).select(F.lit("x" * 1_000)))


def test_as_of_join_selects_latest_version_at_or_before_each_event(spark, either_join):
    versions_df = create_local_df(
        spark,
        [
            (1, at("01-05 12:00"), 3),
            (1, at("01-05 12:00"), 4),
            (1, at("01-09 00:00"), 1),
            (2, at("02-03 00:00"), 2),
        ],
        "zone int, since timestamp_ntz, version int",
    )
    expected = [
        (1, at("01-05 11:59:59.999999"), None),
        (1, at("01-05 12:00"), 4),
        (1, at("01-08 23:59"), 4),
        (1, at("01-09 00:00"), 1),
        (1, at("01-31 23:59"), 1),
        (2, at("01-20 00:00"), None),
    ]
    events_df = create_local_df(spark, expected, "zone int, moment timestamp_ntz")
    joined_df = joins.as_of_join(
        events_df,
        versions_df,
        key="zone",
        at="moment",
        effective="since",
        issued="version",
        period=JANUARY,
    )
    assert rows(joined_df, "zone", "moment", "version") == expected


def test_sessions_and_gaps_span_time_buckets(spark, draw):
    data = [
        (
            draw.randint(1, 2),
            at("01-01 23:50") + timedelta(seconds=5 * draw.randrange(300)),
        )
        for _ in range(200)
    ]
    events_df = create_local_df(spark, data, "key int, moment timestamp_ntz")
    sessions = []
    for key, event_time in sorted(data):
        if (
            sessions
            and sessions[-1][0] == key
            and event_time - sessions[-1][2] <= timedelta(seconds=15)
        ):
            sessions[-1] = (key, sessions[-1][1], event_time, sessions[-1][3] + 1)
        else:
            sessions.append((key, event_time, event_time, 1))
    partial_sessions_df = build_partial_sessions(
        events_df, ["key"], "moment", 15, {"events": F.lit(1)}
    )
    assert (
        rows(merge_sessions(partial_sessions_df, ["key"], 15, ["events"])) == sessions
    )

    gaps = [
        (key, *pair)
        for key, event_times in group_by_key(set(data)).items()
        for pair in pairwise(event_times)
    ]
    assert rows(find_gaps(events_df, ["key"], "moment")) == sorted(gaps)


def test_daily_peak_concurrency_handles_adjacent_and_overnight_intervals(spark):
    intervals = [
        ("01-01 10:00", "01-01 11:00"),
        ("01-01 11:00", "01-03 00:00"),
        ("01-05 23:00", "01-06 01:00"),
        ("01-06 00:30", "01-06 00:40"),
        ("01-06 00:50", "01-06 02:00"),
    ]
    df = create_local_df(
        spark,
        [map(at, interval) for interval in intervals],
        "opens timestamp_ntz, closes timestamp_ntz",
    )
    assert rows(
        compute_daily_peak_concurrency(df, "opens", "closes"), "peak_at", "peak"
    ) == [
        (at("01-01 10:00"), 1),
        (at("01-02 00:00"), 1),
        (at("01-05 23:00"), 1),
        (at("01-06 00:30"), 2),
    ]


def test_merge_operators_deduplicate_by_key(spark):
    existing_df = create_local_df(
        spark, [(1, "old"), (2, "old")], "key int, label string"
    )
    incoming_df = create_local_df(
        spark, [(2, "new"), (3, "b"), (3, "a")], "key int, label string"
    )
    assert rows(insert_if_absent(existing_df, incoming_df, ["key"])) == [
        (1, "old"),
        (2, "old"),
        (3, "a"),
    ]
    assert rows(get_latest_per_key(incoming_df, ["key"], ["label"])) == [
        (2, "new"),
        (3, "b"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.build(spark.range(20_000), F.xxhash64("id"))
    candidate_ids = values(
        bloom.screen(spark.range(60_000), F.xxhash64("id"), "maybe", ["id"]).where(
            "maybe"
        ),
        "id",
    )
    assert candidate_ids[:20_000] == list(range(20_000))
    assert len(candidate_ids) - 20_000 < 0.01 * 40_000


def test_serial_key_violations_count_nulls_and_duplicates_across_bitmaps(spark):
    ids = [-32768, -1, 0, 1, 2, 32768, 32769, 2**40, 2**40, 1, None, None]
    table = Table("dwh", "serial", {"id": "bigint"}, key=("id",), serial_key=True)
    report_df = build_constraint_report(
        {table: create_local_df(spark, [(n,) for n in ids], table.ddl)}
    )
    assert rows(report_df) == [("serial", "primary_key", "id", 4)]


def test_reports_all_constraint_violation_types(spark):
    parent = Table(
        "dwh",
        "parent",
        {"id": "int", "name": "string"},
        key=("id",),
        required=("name",),
    )
    child = Table(
        "dwh",
        "child",
        {"first": "int", "second": "int"},
        foreign_keys={"first": parent, "second": parent},
    )
    dfs_by_table = {
        parent: create_local_df(
            spark, [(1, "a"), (1, "b"), (None, "c"), (2, None)], parent.ddl
        ),
        child: create_local_df(spark, [(1, 9), (None, 9), (2, 8)], child.ddl),
    }
    assert rows(build_constraint_report(dfs_by_table)) == [
        ("child", "foreign_key", "first", 0),
        ("child", "foreign_key", "second", 3),
        ("parent", "not_null", "name", 1),
        ("parent", "primary_key", "id", 2),
    ]
    with pytest.raises(
        ConstraintViolation, match="3 rows break foreign_key of child.second"
    ):
        enforce_constraints(dfs_by_table)


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), 3)
