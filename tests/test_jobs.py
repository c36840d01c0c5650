"""Test the side effects of jobs: the tables, logs and reports they write."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pytest

from shelfledger.jobs import (
    archive_sync,
    audit,
    batch_merge,
    cleanup,
    feed_sync,
    file_scans,
    restatement,
    run_log,
    site_scan,
    table_setup,
    uploads,
)
from shelfledger.sources.tables import Tables
from shelfledger.storage.table import Table
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming import monitors
from tests.awkward.lines import IN_STORE_BARCODE, VALID
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.queries import QUERIES, expected_rows
from tests.stopping import CrashingWarehouse, restart_until_done
from tests.tables import (
    CHAINS,
    TODAY,
    archive,
    at,
    day,
    make_run_event,
    create_df,
    line,
    page,
    price,
    make_price_file,
    product,
    make_response,
    make_site_url,
)


def _make_scratch_warehouse(tables: Tables) -> Warehouse:
    return Warehouse.scratch(tables.spark, tables)


@pytest.fixture
def morning(landed) -> Tables:
    """Create three chains: one already loaded, one with valid, invalid and missing files, one with no files."""
    index_json = json.dumps(["good.csv", "bad.csv", "absent.csv"])
    file_contents = {"good.csv": "naziv;ean;mpc\nSok;1;2,50", "bad.csv": "Not found"}
    return landed(
        chains=[
            chain
            for chain in CHAINS
            if chain["chain"] in ("borvik", "dravel", "jantor")
        ],
        site_pages=[
            page("index", index_json, "dravel", asked_date=TODAY),
            page("labels", "[]", "jantor"),
        ],
        price_files=[
            make_price_file(
                name, content, "dravel", url=f"{make_site_url('dravel')}/cjenici/{name}"
            )
            for name, content in file_contents.items()
        ],
        store_prices=[price("1", "borvik", days_ago, 3) for days_ago in (0, 7, 8)],
    )


def test_monitors_track_progress_from_run_events(spark, warehouse):
    def refresh_chain_status():
        monitors.track_chains(
            run_log.read_run_events(warehouse, as_stream=True), warehouse
        )
        return collect_sorted_rows(monitors.get_latest_chain_status(warehouse))

    results = [("a", 5, None), ("a", 5, None), ("a", 0, None), ("a", None, "cut off")]
    results_df = create_df(spark, "chain string, lines int, error string", results)
    with run_log.Run(warehouse, ["a", "b"], "daily") as run:
        run.record(run_log.as_outcomes(results_df, rows_read="lines"))
        assert refresh_chain_status() == [("a", True, 2, 10, 1), ("b", True, 0, 0, 0)]
    assert refresh_chain_status() == [("a", False, 2, 10, 1), ("b", False, 0, 0, 0)]

    monitors.track_runs(run_log.read_run_events(warehouse, as_stream=True), warehouse)
    assert collect_sorted_rows(
        warehouse.read("run_status"), "running", "processed"
    ) == [(False, 3)]
    ledger = run_log.update_run_ledger(warehouse, run_log.read_run_events(warehouse))
    columns = ("run_id", "stores", "notes", "status", "files", "rows_read", "errors")
    assert collect_sorted_rows(ledger, *columns) == collect_sorted_rows(
        run_log.read_run_log(warehouse), *columns
    )


def test_price_upsert_preserves_ids_and_is_idempotent(landed):
    existing = price("1", "borvik", 0, 9)
    tables = landed(
        store_prices=[existing], price_rows=[line("1"), line("2"), line("3")]
    )
    warehouse = _make_scratch_warehouse(tables)
    batch_merge.upsert_prices(tables["price_rows"], warehouse)
    first_run_rows = collect_sorted_rows(warehouse.prices.read())
    batch_merge.upsert_prices(tables["price_rows"], warehouse)
    assert collect_sorted_rows(warehouse.prices.read()) == first_run_rows

    updated, *inserted = warehouse.prices.read().orderBy("barcode").collect()
    assert (updated.id, updated.created_at, updated.current_price) == (
        existing["id"],
        at(0),
        1,
    )
    assert len({UUID(row.id) for row in inserted if row.created_at}) == 2


def test_product_upsert_preserves_fields_missing_from_source(landed):
    existing = product("1", "Staro", brand="B", quantity=Decimal(2), image_url="x")
    tables = landed(
        master_products=[existing], price_rows=[line("1", name="Novo"), line("2")]
    )
    warehouse = _make_scratch_warehouse(tables)
    batch_merge.upsert_products(tables["price_rows"], warehouse)
    first_run_rows = collect_sorted_rows(warehouse.products.read())
    batch_merge.upsert_products(tables["price_rows"], warehouse)
    batch_merge.insert_new_products(tables["price_rows"], warehouse)
    assert collect_sorted_rows(warehouse.products.read()) == first_run_rows

    updated, inserted = warehouse.products.read().orderBy("barcode").collect()
    assert updated[:8] == (
        "1",
        "Novo",
        None,
        None,
        None,
        2,
        "x",
        existing["created_at"],
    )
    assert updated.updated_at == inserted.created_at != existing["updated_at"]


def test_restatement_updates_corrected_prices_and_deletes_withdrawn_prices(landed):
    original_lines = [line(barcode, "1", file_id=1) for barcode in ("kept", "gone")]
    tables = landed(
        price_rows=[*original_lines, line("kept", "2", file_id=2, landed_at=at(0, 9))],
        store_prices=[
            price(barcode, "borvik", 0, 1) for barcode in ("kept", "gone", "other")
        ],
    )
    warehouse = _make_scratch_warehouse(tables)
    restatement.restate_corrected_lists(tables["price_rows"], warehouse)
    assert collect_sorted_rows(warehouse.prices.read(), "barcode", "current_price") == [
        ("kept", 2),
        ("other", 1),
    ]


def test_restatement_deletes_rows_only_in_earliest_version(spark, warehouse):
    original_lines = [line(barcode, "1", file_id=1) for barcode in ("kept", "gone")]
    lines_df = create_df(
        spark,
        "price_rows",
        [*original_lines, line("kept", "2", file_id=2, landed_at=at(0, 9))],
    )
    restatement.load_earliest_versions(lines_df, warehouse)
    assert collect_sorted_rows(warehouse.prices.read(), "barcode", "max_price") == [
        ("gone", 1),
        ("kept", 1),
    ]
    restatement.restate_corrected_lists(lines_df, warehouse)
    assert collect_sorted_rows(warehouse.prices.read(), "barcode", "max_price") == [
        ("kept", 2)
    ]


def test_ingest_declared_writes_preview_counts_and_failures(spark, warehouse):
    items = "<item><ean>1</ean><price>2</price></item>" * 7
    files = [
        make_price_file("a.xml", f"<list>{items}</list>"),
        make_price_file("b.xml", "Not found"),
    ]
    uploads.ingest_declared(create_df(spark, "price_files", files), "xml", warehouse)
    assert collect_sorted_rows(warehouse.read("ingest_preview"), "line_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        warehouse.read("ingest_counts"), "total_rows", "with_barcode"
    ) == [(7, 7)]
    assert collect_sorted_rows(warehouse.read("ingest_failures"), "file_name") == [
        ("b.xml",)
    ]


def test_location_price_spread_uses_latest_lists_and_valid_prices(spark, landed):
    def make_shop_file(shop_number: int, lines: str, hour: int) -> dict:
        name = f"market_morvica_trg_{shop_number}_{TODAY}.csv"
        url = f"{make_site_url('borvik')}/{name}"
        return make_price_file(
            name, f"ean;mpc\n{lines}", url=url, landed_at=at(0, hour)
        )

    files = [
        make_shop_file(1, "both;5\nwithdrawn;3", 7),
        make_shop_file(1, f"both;1\nfree;0\n{IN_STORE_BARCODE};2", 8),
        make_shop_file(22, "both;7\nfree;4", 7),
    ]
    spread = QUERIES["location_price_spread"](spark, landed(price_files=files).folder)
    assert collect_sorted_rows(
        spread, "barcode", "locations", "low_price", "high_price"
    ) == [
        ("both", 2, 1, 7),
        ("free", 1, 4, 4),
    ]


def test_archive_sync_preserves_other_columns_and_logs_each_folder(landed):
    archive_members = {
        "a/products.csv": "product_id,barcode,name\np,1,Sok 500 ml",
        "a/stores.csv": "store_id,city\ns,Morvica",
        "a/prices.csv": "store_id,product_id,price\ns,p,2.5",
    }
    tables = landed(
        master_archives=[
            archive(archive_members | {"b/stores.csv": ""}),
            archive(b"cut on purpose"),
        ],
        master_products=[product("1", image_url="x")],
        store_prices=[price("1", "A - Morvica", 0, 9, is_on_sale=True)],
    )
    warehouse = _make_scratch_warehouse(tables)
    archive_sync.sync_by_city(tables["master_archives"], warehouse)
    assert collect_sorted_rows(warehouse.products.read(), "quantity", "image_url") == [
        (Decimal("0.5"), "x")
    ]
    prices_df = warehouse.prices.read()
    assert collect_sorted_rows(prices_df, "current_price", "is_on_sale") == [
        (Decimal("2.5"), True)
    ]
    assert collect_sorted_rows(
        warehouse.read("run_outcomes"), "chain", "rows_read", "message"
    ) == [
        (None, None, "unreadable archive: File is not a zip file"),
        ("a", 1, None),
        ("b", None, "lacks prices.csv, products.csv"),
    ]


def test_feed_sync_reports_by_chain_and_skips_failed_responses(spark, warehouse):
    body = json.dumps(
        [{"ean": "1", "name": "Sok", "price": 1}, {"ean": "2", "price": 2}]
    )
    pages = [
        make_response(body),
        make_response(body, chain_name="Rujnok"),
        make_response(body, http_status=503),
    ]
    feed_sync.sync_feed(create_df(spark, "feed_pages", pages), warehouse)
    assert collect_sorted_rows(warehouse.read("feed_sync_report")) == [
        ("prices", None, 4),
        ("prices", "Pelvun", 2),
        ("prices", "Rujnok", 2),
        ("products", None, 1),
    ]
    assert collect_sorted_rows(warehouse.read("run_outcomes"), "message")[-1] == (
        "status 503",
    )
    assert collect_sorted_rows(run_log.read_run_log(warehouse), "stores") == [
        (["Pelvun", "Rujnok"],)
    ]


def test_file_scan_records_location_and_price_date(spark, warehouse):
    files = [make_price_file("market_morvica_2026-04-01.csv", "ean;mpc\n1;2\n;3")]
    file_scans.scan_files(create_df(spark, "price_files", files), warehouse, [])
    observations_df = warehouse.read("observations")
    assert collect_sorted_rows(
        observations_df, "barcode", "location", "price_date"
    ) == [("1", "Market Morvica", day(1))]


def test_discovery_report_preserves_non_ascii_characters(landed, warehouse):
    tables = landed(
        site_pages=[page("main", '<select name="lokacija"><option>&Zcaron;ulmin')]
    )
    site_scan.scan_sites(tables, warehouse, TODAY)
    part_files = Path(warehouse.root, "discovery_reports").rglob("*.json")
    assert '"found_value":"Žulmin"' in "".join(
        path.read_text("utf-8") for path in part_files
    )


def test_table_setup_enforces_constraints_creates_views_and_runs_once(spark, warehouse):
    products = create_df(spark, "master_products", [product("1"), product("2", None)])
    rows = [
        price("1", "a", 0, 2),
        price("1", "a", 0, 5),
        price("1", "b", 0, 1),
        price("2", "a", 0, 1),
    ]
    prices = create_df(spark, "store_prices", rows)
    table_setup.set_up_tables(products, prices, warehouse, TODAY)
    table_setup.set_up_tables(products.limit(0), prices.limit(0), warehouse, TODAY)

    assert collect_sorted_rows(
        warehouse.read("rejected_prices"), "current_price", "reason"
    ) == [
        (1, "unknown barcode"),
        (5, "repeated key"),
    ]
    assert collect_sorted_rows(spark.table("today_prices"), "store", "is_on_sale") == [
        ("a", False),
        ("b", False),
    ]
    assert collect_sorted_rows(spark.table("cheapest_today")) == [("1", "b", 1)]


def test_health_check_reports_missing_corrupt_and_incomplete_tables(
    spark, warehouse, tmp_path
):
    warehouse.save(
        "master_products", create_df(spark, "barcode string, extra int", [("1", 2)])
    )
    assert collect_sorted_rows(
        table_setup.check_table_health(spark, warehouse.read)
    ) == [
        ("master_products", True, 1, 8, False),
        ("store_prices", False, None, 9, False),
    ]
    (tmp_path / "store_prices").write_text("damaged on purpose")
    health = table_setup.check_table_health(
        spark, lambda name: spark.read.parquet(str(tmp_path / name))
    )
    assert collect_sorted_rows(health, "readable") == [(False,), (False,)]


def test_audit_writes_keys_of_constraint_violations(landed, warehouse):
    tables = landed(
        master_products=[product("1", " ")], price_rows=[line("1"), line("1")]
    )
    products = tables["master_products"]
    prices = tables["store_prices"]
    lines = tables["price_rows"]
    audit.audit_constraints(products, prices, lines, warehouse)
    violations = collect_sorted_rows(
        warehouse.read("constraint_violations"), "check_name", "key"
    )
    assert [(check, json.loads(key)) for check, key in violations] == [
        ("incoming_key", {"barcode": "1", "store": "borvik", "price_date": str(TODAY)}),
        ("product_name", {"barcode": "1"}),
    ]


def test_cascade_delete_keeps_existing_orphans_and_is_idempotent(landed):
    tables = landed(
        master_products=[product(VALID), product("bad")],
        store_prices=[price(barcode, "a", 0, 1) for barcode in (VALID, "bad", "orphan")]
        + [price("bad", "a", 1, 1)],
    )
    warehouse = _make_scratch_warehouse(tables)
    assert collect_sorted_rows(
        cleanup.delete_malformed_products(warehouse), "prices_deleted"
    ) == [(2,)]
    assert collect_sorted_rows(cleanup.delete_malformed_products(warehouse)) == []
    assert collect_sorted_rows(warehouse.products.read(), "barcode") == [(VALID,)]
    assert collect_sorted_rows(warehouse.prices.read(), "barcode") == [
        (VALID,),
        ("orphan",),
    ]


def test_retention_preserves_price_periods(spark, landed):
    amounts = {12: 1, 11: 1, 10: 2, 9: 2, 8: 2, 7: 2, 6: 3}
    tables = landed(
        store_prices=[
            price("1", "a", days_ago, amount) for days_ago, amount in amounts.items()
        ]
    )
    warehouse = _make_scratch_warehouse(tables)
    cleanup.compact_history(warehouse)
    cleanup.apply_retention(warehouse, TODAY)
    assert collect_sorted_rows(warehouse.prices.read(), "price_date") == [
        (day(7),),
        (day(6),),
    ]

    warehouse.prices.upsert(create_df(spark, "store_prices", [price("1", "a", 6, 2)]))
    expected = [(day(12), day(11), 1, False), (day(10), day(6), 2, True)]
    columns = ("valid_from", "valid_to", "current_price", "is_latest")
    assert collect_sorted_rows(cleanup.compact_history(warehouse), *columns) == expected
    cleanup.apply_retention(warehouse, TODAY + timedelta(days=30))
    assert collect_sorted_rows(cleanup.compact_history(warehouse), *columns) == expected


def test_backdated_price_updates_history_for_its_date_only(spark, landed):
    existing = [
        price(barcode, "a", days_ago, 1) for barcode in "12" for days_ago in range(30)
    ]
    warehouse = _make_scratch_warehouse(landed(store_prices=existing))
    cleanup.compact_history(warehouse)
    cleanup.apply_retention(warehouse, TODAY)
    warehouse.prices.upsert(create_df(spark, "store_prices", [price("1", "a", 20, 9)]))
    periods = cleanup.compact_history(warehouse)
    assert collect_sorted_rows(
        periods, "barcode", "valid_from", "valid_to", "current_price"
    ) == [
        ("1", day(29), day(21), 1),
        ("1", day(20), day(20), 9),
        ("1", day(19), day(0), 1),
        ("2", day(29), day(0), 1),
    ]


def test_period_extension_preserves_history_after_crash_at_any_write(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    warehouse = CrashingWarehouse(spark, str(tmp_path), tables)

    def extend_periods():
        cleanup.compact_history(warehouse, tables["stored_periods"])
        cleanup.apply_retention(warehouse, TODAY)

    restart_until_done(extend_periods)
    expected = expected_rows(awkward_dir, "price_period_extension")
    assert_same_rows(warehouse.read("price_periods"), expected)
    assert warehouse.read("invalid_periods").count() == 2


def test_open_ledger_entry_is_updated_in_place_when_run_finishes(spark, warehouse):
    start_events = [make_run_event(1, "started", 7), make_run_event(2, "started", 7)]
    run_log.update_run_ledger(warehouse, create_df(spark, "run_events", start_events))
    finished_run_df = create_df(
        spark, "run_events", [start_events[0], make_run_event(1, "finished", 8)]
    )
    assert collect_sorted_rows(
        run_log.update_run_ledger(warehouse, finished_run_df),
        "run_id",
        "status",
        "duration_s",
    ) == [
        (1, "done", 3600),
        (2, "started", None),
    ]
