"""Tests for atomic table writes and for the location and cleanup of shared scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from shelfledger.storage.files import Folder, OwnedFolder
from shelfledger.storage.scratch import materialize, staging
from shelfledger.storage.table import MicroBatch, TableSpec
from shelfledger.storage.versions import (
    Version,
    find_latest_version,
    publish_next_version,
)
from shelfledger.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.tables import day, create_df, price

NOTES_SPEC = TableSpec(
    "notes",
    "key string, day date, value int, origin string",
    key=("key", "day"),
    day_column="day",
    defaults={"origin": "'default'"},
)


@pytest.fixture
def notes(spark):
    """Return a factory that builds a DataFrame from (key, days_ago, value) tuples."""

    def create_notes_df(*rows):
        dated_rows = [(key, day(days_ago), value) for key, days_ago, value in rows]
        return create_df(spark, "key string, day date, value int", dated_rows)

    return create_notes_df


@pytest.fixture
def table(warehouse, notes):
    table = warehouse.table(NOTES_SPEC)
    table.append(
        notes(("a", 1, 1), ("a", 0, 2), ("b", 0, 3)).withColumn("origin", lit("old"))
    )
    return table


def test_upsert_updates_only_source_columns_and_partitions(table, notes):
    yesterdays_files = table.read([day(1)]).inputFiles()
    merged_df = table.upsert(notes(("a", 0, None), ("c", 0, 4)))
    assert collect_sorted_rows(merged_df, "key", "value", "origin", "outcome") == [
        ("a", None, "old", "updated"),
        ("b", 3, "old", "kept"),
        ("c", 4, "default", "inserted"),
    ]
    assert table.read([day(1)]).inputFiles() == yesterdays_files
    assert table.read().count() == 4


def test_upsert_deletes_withdrawn_keys_unless_replaced(table, notes):
    table.upsert(notes(("a", 0, 9)), withdrawn=notes(("a", 0, 0), ("b", 0, 0)))
    assert collect_sorted_rows(table.read(), "key", "value") == [("a", 1), ("a", 9)]


def test_failed_write_leaves_table_unchanged(table, notes):
    rows_before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "value", expr("if(key = 'b', raise_error('lost'), 0)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_reader_keeps_snapshot_and_replaced_folder_is_listed_as_unused(
    warehouse, table, notes
):
    snapshot_df = table.read()
    table.replace(notes(("z", 0, 0)), days=[day(0)])
    assert collect_sorted_rows(snapshot_df, "value") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(warehouse.read("notes"), "value") == [(0,), (1,)]
    (unused_folder,) = warehouse.unused_folders()
    assert "write=v1-" in unused_folder and unused_folder.endswith(f"day={day(0)}")


def test_replayed_batch_is_ignored(table, notes):
    for batch in (
        MicroBatch("s", 0),
        MicroBatch("s", 0),
        MicroBatch("other", 0),
        MicroBatch("s", 1),
    ):
        table.append(notes(("new", 0, batch.number)), batch)
    assert collect_sorted_rows(table.read().filter("key = 'new'"), "value") == [
        (0,),
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("store_buckets", [1, 3])
def test_warehouse_reads_export_without_modifying_it(
    spark, landed, tmp_path, store_buckets
):
    exports = landed(
        store_prices=[price("1", "a", days_ago, 1) for days_ago in range(4)]
    )
    prices_table = Warehouse(spark, str(tmp_path), exports, store_buckets).prices
    prices_table.upsert(
        create_df(spark, "store_prices", [price("1", "a", 1, 2)]), expire_before=day(2)
    )
    reloaded_df = Warehouse(spark, str(tmp_path)).prices.read()
    assert collect_sorted_rows(reloaded_df, "price_date", "current_price") == [
        (day(2), 1),
        (day(1), 2),
        (day(0), 1),
    ]
    assert collect_sorted_rows(exports["store_prices"], "current_price") == [(1,)] * 4


def test_finds_latest_version_and_rejects_conflicting_publish(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    version = Version("a int", None)
    assert find_latest_version(folder) is None
    for version_number in range(1, 12):
        publish_next_version(folder, version)
        assert find_latest_version(folder).number == version_number
    with pytest.raises(FileExistsError):
        publish_next_version(folder, Version("a int", None, number=10))


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with staging(spark) as stage:
        staged_files = stage(materialized_df).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in staged_files)
    assert not any(Path(path.removeprefix("file:")).exists() for path in staged_files)
    assert materialized_df.count() == 3


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_purge_deletes_expired_data_only_from_current_run(spark, warehouse, table):
    table.expire(day(0))
    warehouse.table(NOTES_SPEC).purge()
    assert len(warehouse.unused_folders()) == 1
    table.purge()
    assert warehouse.unused_folders() == []
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.root}/notes/data"), "value"
    ) == [(2,), (3,)]
