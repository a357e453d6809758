"""Test table commits and catalog registration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from farehouse.jobs.compaction import compact
from farehouse.jobs.warehouse import Warehouse
from farehouse.operators.frames import create_local_df
from farehouse.queries.inputs import scratch_warehouse
from farehouse.session import override_conf, override_conf_if_unset
from farehouse.sources.paths import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_root,
    create_scratch_folder,
)
from farehouse.sources.store import TableStore, WriteConflictError
from farehouse.sources.tables import Table
from tests.comparing import rows

UNPARTITIONED_TABLE = Table("dwh", "plain", {"day": "int", "label": "string"})
PARTITIONED_TABLE = Table(
    "dwh", "daily", UNPARTITIONED_TABLE.columns, partition_by="day"
)


@pytest.fixture
def frame(spark):
    return lambda *data: create_local_df(spark, data, UNPARTITIONED_TABLE.ddl)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_unwritten_and_empty_tables_have_declared_schema(store, frame, table):
    for df in (store.read(table), store.replace(table, frame())):
        assert (df.dtypes, df.count()) == (list(table.columns.items()), 0)


def test_failed_transaction_rolls_back_and_deletes_only_its_own_files(store, frame):
    store.replace(UNPARTITIONED_TABLE, frame((1, "old")))
    with pytest.raises(ZeroDivisionError), store.publishing() as txn:
        txn.replace_all(
            {
                UNPARTITIONED_TABLE: frame((1, "new")),
                PARTITIONED_TABLE: frame((1, "new")),
            }
        )
        txn.notes["seen"] = True
        assert (
            rows(txn.read(UNPARTITIONED_TABLE)),
            rows(store.read(UNPARTITIONED_TABLE)),
        ) == ([(1, "new")], [(1, "old")])
        raise ZeroDivisionError
    assert (
        rows(store.read(UNPARTITIONED_TABLE)),
        rows(store.read(PARTITIONED_TABLE)),
        store.current().notes,
    ) == ([(1, "old")], [], {})
    assert (
        store.superseded_folders(UNPARTITIONED_TABLE)
        == store.superseded_folders(PARTITIONED_TABLE)
        == []
    )


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, store, frame):
    snapshot_df = store.replace(UNPARTITIONED_TABLE, frame((1, "old")))
    store.replace(UNPARTITIONED_TABLE, frame((2, "new")))
    assert rows(snapshot_df) == [(1, "old")]
    assert rows(TableStore(spark, store.root).read(UNPARTITIONED_TABLE)) == [(2, "new")]
    assert len(store.superseded_folders(UNPARTITIONED_TABLE)) == 1


def test_partition_overwrite_clears_targets_without_new_rows_and_preserves_others(
    store, frame
):
    store.replace(PARTITIONED_TABLE, frame((1, "old"), (2, "old"), (3, "old")))
    untouched_files = store.read(PARTITIONED_TABLE, [3]).inputFiles()
    with store.publishing() as txn:
        txn.replace(PARTITIONED_TABLE, frame((1, "new")), [1, 2])
    assert rows(store.read(PARTITIONED_TABLE)) == [(1, "new"), (3, "old")]
    assert store.read(PARTITIONED_TABLE, [3]).inputFiles() == untouched_files


@pytest.mark.parametrize(
    ("table", "folders_left"), [(UNPARTITIONED_TABLE, 1), (PARTITIONED_TABLE, 2)]
)
def test_compaction_preserves_rows_and_is_idempotent(store, frame, table, folders_left):
    with store.publishing() as txn:
        txn.append(table, frame((1, "a"), (2, "a")))
        txn.append(table, frame((1, "a")))
    assert [len(compact(store, table)) for _ in range(2)] == [1, 0]
    assert rows(store.read(table)) == [(1, "a"), (1, "a"), (2, "a")]
    assert len(store.current().folders(table)) == folders_left


def test_concurrent_writers_both_commit_unless_they_modify_same_table(
    spark, store, frame
):
    other_store = TableStore(spark, store.root)
    with store.publishing() as txn:
        txn.append(UNPARTITIONED_TABLE, frame((1, "mine")))
        other_store.replace(PARTITIONED_TABLE, frame((1, "theirs")))
    assert (
        rows(store.read(UNPARTITIONED_TABLE)),
        rows(store.read(PARTITIONED_TABLE)),
    ) == ([(1, "mine")], [(1, "theirs")])

    with pytest.raises(WriteConflictError, match="plain"), store.publishing() as txn:
        txn.append(UNPARTITIONED_TABLE, frame((2, "mine")))
        other_store.replace(UNPARTITIONED_TABLE, frame((2, "theirs")))
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(2, "theirs")]
    assert len(store.superseded_folders(UNPARTITIONED_TABLE)) == 1


def test_losing_commit_race_raises_conflict_and_leaves_no_orphan_files(
    spark, store, frame, monkeypatch
):
    def commit_after_concurrent_write(release, write_file):
        TableStore(spark, store.root).replace(PARTITIONED_TABLE, frame((1, "theirs")))
        write_file()

    monkeypatch.setattr(store, "_commit", commit_after_concurrent_write)
    with pytest.raises(WriteConflictError, match="Another process"):
        store.replace(UNPARTITIONED_TABLE, frame((1, "mine")))
    assert (
        store.superseded_folders(UNPARTITIONED_TABLE),
        rows(store.read(PARTITIONED_TABLE)),
    ) == ([], [(1, "theirs")])


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_catalog_reflects_appends_and_overwrites(spark, warehouse, frame, table):
    table_name = warehouse.name_of(table)
    warehouse.replace(table, frame())
    assert rows(spark.table(table_name)) == []
    snapshot_df = warehouse.replace(table, frame((1, "a"), (2, "a")))
    assert rows(spark.table(table_name)) == [(1, "a"), (2, "a")]
    with warehouse.publishing() as txn:
        txn.append(table, frame((1, "b")))
    assert rows(spark.table(table_name)) == [(1, "a"), (1, "b"), (2, "a")]
    assert spark.table(table_name).columns == ["day", "label"]
    for writer in (warehouse, Warehouse(spark, warehouse.root, warehouse.prefix)):
        writer.replace(table, frame((3, "c")))
        assert rows(spark.table(table_name)) == [(3, "c")]
    assert rows(snapshot_df) == [(1, "a"), (2, "a")]
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.databases[-1]}")
        .where("NOT isTemporary")
        .count()
        == 1
    )


def test_small_append_registers_only_recent_partitions(
    spark, warehouse, frame, monkeypatch
):
    def append_partition(day):
        with warehouse.publishing() as txn:
            txn.append(PARTITIONED_TABLE, frame((day, "new")))

    warehouse.replace(PARTITIONED_TABLE, frame(*((day, "old") for day in range(20))))
    append_partition(20)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    append_partition(21)
    assert " ".join(statements).count("PARTITION (") == 2
    assert spark.table(warehouse.name_of(PARTITIONED_TABLE)).count() == 22


def test_existing_managed_table_is_not_dropped(spark, warehouse, frame):
    warehouse.expose()
    frame((1, "precious")).write.saveAsTable(warehouse.name_of(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.replace(UNPARTITIONED_TABLE, frame((1, "mine")))
    assert rows(spark.table(warehouse.name_of(UNPARTITIONED_TABLE))) == [
        (1, "precious")
    ]


def test_scratch_warehouse_drops_databases_on_exit(spark):
    with scratch_warehouse(spark) as scratch:
        scratch.expose()
    assert not any(map(spark.catalog.databaseExists, scratch.databases))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert str(create_scratch_folder(spark)).startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or ""
    )
    assert str(create_scratch_folder(spark)) != str(create_scratch_folder(spark))


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda root: None,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    assert Path(get_checkpoint_root(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(make_fake_session("yarn"))


def test_conf_defaults_respect_session_values_and_overrides_are_reverted(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.openCostInBytes"
    with override_conf_if_unset(spark, {configured_key: "Asia/Tokyo", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "America/New_York",
            "1",
        )
    with override_conf(spark, {configured_key: "Asia/Tokyo"}):
        assert spark.conf.get(configured_key) == "Asia/Tokyo"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "America/New_York",
        None,
    )
