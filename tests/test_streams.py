"""Tests that each stream produces the same table regardless of micro-batch boundaries and restarts."""

import random
import shutil
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming import files, monitors, prices
from shelfledger.streaming.catalogue import STREAMS, expire_state_before
from tests.awkward import build_edge_case_rows
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.queries import expected_rows
from tests.sessions import started_early
from tests.stopping import CrashingWarehouse, restart_until_done
from tests.tables import (
    at,
    day,
    make_run_event,
    append_landed_rows,
    line,
    price,
    make_price_file,
    write_tables,
)

# Stream name -> (reference query, output table, column the input must be sorted by, if any).
CASES = {
    "files": ("stream_file_ingest", "store_prices", None),
    "landings": ("stream_hourly_landings", "hourly_landings", None),
    "prices": ("stream_price_upsert", "store_prices", None),
    "daily-close": ("stream_daily_close", "closed_days", "landed_at"),
    "products": ("stream_product_master", "seen_products", None),
    "run-progress": ("stream_run_progress", "run_status", None),
    "record-lows": ("stream_record_low_alerts", "record_low_alerts", "price_date"),
    "scan-coverage": ("stream_scan_coverage", "scan_coverage", None),
}


def _split_into_three_batches(
    rows: list[dict], sort_column: str | None
) -> list[list[dict]]:
    rows = random.Random(7).sample(rows, len(rows))
    if sort_column:
        # The earliest days have few rows, so these boundaries split a day across batches.
        rows.sort(key=itemgetter(sort_column))
        return [rows[:3], rows[3:8], rows[8:]]
    return [rows[::3], rows[1::3], rows[2::3]]


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    rows = build_edge_case_rows()

    def check_stream_recovery(name: str) -> None:
        (source, run_stream), (query, table, sort_column) = STREAMS[name], CASES[name]
        first_batch, second_batch, third_batch = _split_into_three_batches(
            rows[source], sort_column
        )
        tables = write_tables(
            spark, folder / name / "landed", rows | {source: first_batch}
        )
        warehouse_args = (
            spark,
            str(folder / name / "warehouse"),
            None if name == "files" else tables,
            2,
        )
        warehouse = Warehouse(*warehouse_args)
        crashing_warehouse = CrashingWarehouse(*warehouse_args)

        run_stream(tables.stream(source), tables, warehouse)
        append_landed_rows(tables, source, second_batch)
        restart_until_done(
            lambda: run_stream(tables.stream(source), tables, crashing_warehouse)
        )
        append_landed_rows(tables, source, third_batch)
        run_stream(tables.stream(source), tables, warehouse)

        expected = expected_rows(tables.folder, query)
        assert crashing_warehouse.stops and expected
        assert_same_rows(warehouse.read(table).select(*expected[0]), expected)

    with started_early(request, check_stream_recovery) as get_result:
        yield get_result


@pytest.mark.parametrize("name", STREAMS)
def test_batching_and_restarts_do_not_affect_output(interrupted, name):
    interrupted(name=name)


def test_newer_failed_file_retracts_prices_and_files_are_ingested_once(
    landed, warehouse
):
    url = "https://r1.borvik.example/a.csv"
    valid_file = make_price_file(
        "a.csv", "ean;mpc\n1;2", url=url, file_id=1, landed_at=at(1)
    )
    tables = landed(price_files=[valid_file])

    def run_ingestion():
        files.ingest_files(tables.stream("price_files"), warehouse, [])

    run_ingestion()
    assert collect_sorted_rows(warehouse.prices.read(), "barcode", "price_date") == [
        ("1", day(1))
    ]
    append_landed_rows(
        tables,
        "price_files",
        [make_price_file("a.csv", "Not found", url=url, file_id=2)],
    )
    run_ingestion()
    run_ingestion()
    assert collect_sorted_rows(warehouse.prices.read()) == []
    ingestion_log_df = warehouse.read("ingested_files")
    assert collect_sorted_rows(ingestion_log_df, "file_id", "status") == [
        (1, "done"),
        (2, "partial"),
    ]


def test_late_lines_are_quarantined_once_and_leave_closed_days_unchanged(
    landed, warehouse
):
    on_time_line = line("1", "2", file_id=1, price_date=day(5), landed_at=at(3, 23.9))
    late_line = line("1", "9", file_id=2, price_date=day(5), landed_at=at(2, 0))
    tables = landed(price_rows=[on_time_line, late_line])
    prices.close_days(tables.stream("price_rows"), warehouse)
    append_landed_rows(tables, "price_rows", [late_line])
    prices.close_days(tables.stream("price_rows", files_per_batch=1), warehouse)

    assert collect_sorted_rows(
        warehouse.read("closed_days"), "current_price", "locations_count"
    ) == [(2, 1)]
    assert collect_sorted_rows(
        warehouse.read("late_observations"), "file_id", "current_price"
    ) == [(2, 9)]
    assert collect_sorted_rows(warehouse.read("open_days")) == []


def test_backlog_is_processed_one_file_per_batch_and_expired_state_is_removed(
    landed, warehouse
):
    todays_line = line("1", "2")
    tables = landed(price_rows=[line("1", "9", price_date=day(8)), todays_line])
    append_landed_rows(tables, "price_rows", [todays_line, line("1", "4")])
    prices.upsert_prices(tables.stream("price_rows", files_per_batch=1), warehouse)
    assert collect_sorted_rows(
        warehouse.prices.read(), "current_price", "locations_count"
    ) == [(3, 2), (9, 1)]

    expire_state_before(warehouse, day(7))
    for state_spec in (prices.PRICE_TOTALS, prices.SEEN_LINES):
        assert warehouse.table(state_spec).written_days() == [day(0)]


def test_counts_landings_in_session_timezone_dst_gap(spark_settings, landed, warehouse):
    spark_settings({"spark.sql.session.timeZone": "Europe/Zagreb"})
    dst_gap_time = at(4, 2.5)
    landings = [
        make_price_file("a.csv", "", landed_at=timestamp)
        for timestamp in (dst_gap_time, at(0))
    ]
    tables = landed(price_files=landings)
    monitors.count_landings(tables.stream("price_files"), warehouse)
    hourly_counts = collect_sorted_rows(
        warehouse.read("hourly_landings"), "hour_start", "files"
    )
    assert hourly_counts == [(at(4, 2), 1), (at(0), 1)]


def test_rejects_new_checkpoint_for_populated_tables(
    spark, landed, warehouse, tmp_path
):
    tables = landed(price_rows=[line("1")])
    prices.upsert_prices(tables.stream("price_rows"), warehouse)
    shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    append_landed_rows(tables, "price_rows", [line("2")])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            prices.upsert_prices(
                tables.stream("price_rows"), Warehouse(spark, tmp_path / "copy")
            )


def test_single_chain_update_rewrites_one_bucket_of_day_partition(
    spark, landed, tmp_path
):
    tables = landed(
        price_rows=[line("1", "2", chain=f"chain {index}") for index in range(40)]
    )
    prices.upsert_prices(
        tables.stream("price_rows"), Warehouse(spark, tmp_path, store_buckets=4)
    )
    reopened_warehouse = Warehouse(spark, tmp_path)
    files_before = set(reopened_warehouse.prices.read().inputFiles())
    append_landed_rows(tables, "price_rows", [line("1", "4", chain="chain 7")])
    prices.upsert_prices(tables.stream("price_rows"), reopened_warehouse)
    changed_files = files_before.symmetric_difference(
        reopened_warehouse.prices.read().inputFiles()
    )
    assert len({path.split("/")[-2] for path in changed_files}) == 1
    assert collect_sorted_rows(reopened_warehouse.prices.read(), "current_price") == [
        (2,)
    ] * 39 + [(3,)]


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        (
            "products",
            "seen_products",
            lambda key, step: line(str(key), landed_at=at(0, step)),
        ),
        (
            "run-progress",
            "run_status",
            lambda key, step: make_run_event(key, "file_ok", step),
        ),
        (
            "record-lows",
            "record_lows",
            lambda key, step: price(str(key), "a", -step, 5 - step),
        ),
    ],
)
def test_single_row_batch_rewrites_one_bucket(landed, warehouse, name, table, row):
    source, run_stream = STREAMS[name]
    tables = landed(**{source: [row(key, 0) for key in range(100)]})
    run_stream(tables.stream(source), tables, warehouse)
    files_before = set(warehouse.read(table).inputFiles())
    append_landed_rows(tables, source, [row(7, 1)])
    run_stream(tables.stream(source), tables, warehouse)
    changed_files = files_before.symmetric_difference(
        warehouse.read(table).inputFiles()
    )
    assert len({path.split("/")[-2] for path in changed_files}) == 1
    assert warehouse.read(table).count() == 100
