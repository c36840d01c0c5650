"""End-to-end tests of common CLI workflows, using synthetic files."""

from decimal import Decimal
from pathlib import Path

import pytest

from shelfledger.cli import main
from shelfledger.storage.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.queries import QUERIES
from tests.sessions import started_early
from tests.tables import (
    CHAINS,
    TODAY,
    day,
    make_run_event,
    line,
    price,
    product,
    make_zip,
)

DECLARED_LAYOUT_CSV = (
    "naziv;barkod;MPC (EUR);MPC za vrijeme posebnog oblika prodaje (EUR);neto količina\n"
    "Čaj;7;2,50;;0,25\n"
)


@pytest.fixture
def run(spark, warehouse, capsys):
    """Return a function that runs a CLI command on the test warehouse and returns its stdout."""

    def run_command(*args, status=0) -> str:
        assert main([*map(str, args), "--warehouse", warehouse.root]) == status
        return capsys.readouterr().out

    return run_command


def test_setup_query_and_retention_workflow(run, landed):
    prices = [
        price("1", "borvik", 0, 2),
        price("1", "pelvun", 0, 1),
        price("1", "old", 9, 1),
    ]
    tables = landed(
        chains=CHAINS[:1], master_products=[product("1", "Čaj")], store_prices=prices
    )
    today_args = ("--today", TODAY)
    run("health", status=1)
    run("setup", "--landed", tables.folder, *today_args)
    run("health")
    assert "already have prices" in run("daily", "--landed", tables.folder, *today_args)
    assert "[borvik, pelvun]" in run("status", "--landed", tables.folder, *today_args)
    assert "pelvun" in run("sql", "SELECT store FROM cheapest_today", *today_args)
    assert "Čaj" in run("products") and "Čaj" not in run("products", "--offset", 1)
    run("retention", *today_args)
    assert "old" not in run("show", "store_prices")
    assert run("unused-folders").strip().endswith(f"price_date={day(9)}")


def test_preview_writes_nothing_and_ingest_writes_products_and_prices(
    run, warehouse, tmp_path
):
    (tmp_path / "list.csv").write_text(DECLARED_LAYOUT_CSV, "windows-1250")
    ingest_args = ("ingest", tmp_path / "list.csv", "--today", TODAY, "--chain")
    assert "Čaj" in run(*ingest_args, "gorsin", "--preview-only")
    assert [path.name for path in tmp_path.iterdir()] == ["list.csv"]

    assert "Line counts" in run(*ingest_args, "gorsin")
    assert collect_sorted_rows(warehouse.products.read(), "name", "quantity") == [
        ("Čaj", Decimal("0.25"))
    ]
    assert collect_sorted_rows(warehouse.prices.read(), "store", "price_date") == [
        ("gorsin", TODAY)
    ]
    assert "neto količina" in run(*ingest_args, "pelvun", "--preview-only")
    with pytest.raises(SystemExit, match="no declared schema"):
        run(*ingest_args, "pelvun")


def test_malformed_upload_does_not_block_other_files(run, landed, warehouse, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        make_zip({"1.csv": "ean;mpc\n1;1", "2.csv": "ean,mpc\n1,2"})
    )
    (tmp_path / "b.xml").write_text("<cut on purpose")
    stdout = run(
        "upload", tmp_path / "*.*", "--landed", landed().folder, "--chain", "pelvun"
    )
    assert "partial" in stdout and "triggered_by=upload" in run("runs")
    assert collect_sorted_rows(warehouse.prices.read(), "store", "current_price") == [
        ("pelvun", Decimal("1.5"))
    ]


def test_archives_are_synced_from_paths(run, warehouse, tmp_path):
    members = {"a/products.csv": "barcode,name\n1.0,Sok 2 l"}
    (tmp_path / "a.zip").write_bytes(make_zip(members))
    assert "done" in run("sync-archives", tmp_path / "a.zip", "--prices", "none")
    assert collect_sorted_rows(warehouse.products.read(), "barcode", "quantity") == [
        ("1", 2)
    ]


def test_lines_are_merged_and_events_are_streamed(run, landed, warehouse):
    tables = landed(
        price_rows=[line("1"), line(None)], run_events=[make_run_event(5, "started")]
    )
    assert "no_barcode" in run("merge-lines", "--landed", tables.folder)
    assert collect_sorted_rows(warehouse.prices.read(), "barcode") == [("1",)]
    run("stream", "run-progress", "--landed", tables.folder)
    assert collect_sorted_rows(warehouse.read("run_status"), "run_id", "running") == [
        (5, True)
    ]


def test_lists_queries_and_runs_query_with_date_override(
    spark, landed, tmp_path, capsys
):
    main(["queries"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )

    tables = landed(store_prices=[price("1", "a", 0, 1), price("1", "b", 1, 2)])
    output_path = str(tmp_path / "result")
    options = [
        "--landed",
        tables.folder,
        "--today",
        str(day(1)),
        "--output",
        output_path,
    ]
    main(["query", "cheapest_today", *options])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("1", "b", 2)]


def test_command_cleans_up_scratch_directories(spark, landed, tmp_path):
    tables = landed(master_products=[product("1")])
    output_path = str(tmp_path / "result")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("shelfledger/*"))
    main(["query", "product_pages", "--landed", tables.folder, "--output", output_path])
    assert set(checkpoint_dir.glob("shelfledger/*")) == paths_before
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "barcode", "page_offset"
    ) == [("1", 0)]


# Commands not covered above, each mapped to a table it must create.
OUTPUT_TABLE_BY_COMMAND = {
    "reload --chain dravel --landed {} --today 2026-04-02": "store_prices",
    "sync-archives --prices by-shop --landed {}": "store_prices",
    "sync-feed --products-only --landed {}": "feed_sync_report",
    "restate --landed {}": "store_prices",
    "scan-files --landed {}": "file_log",
    "scan-sites --landed {}": "site_findings",
    "audit --landed {}": "constraint_violations",
    "compact-history": "price_periods",
    "delete-malformed": "master_products",
}


@pytest.fixture(scope="module")
def ran(request, spark, awkward_dir):
    def check(command: str) -> None:
        warehouse = Warehouse.scratch(spark)
        assert (
            main([*command.format(awkward_dir).split(), "--warehouse", warehouse.root])
            == 0
        )
        has_rows = not warehouse.read(OUTPUT_TABLE_BY_COMMAND[command]).isEmpty()
        assert has_rows == ("--landed" in command)

    with started_early(request, check) as wait_for_check:
        yield wait_for_check


@pytest.mark.parametrize("command", OUTPUT_TABLE_BY_COMMAND)
def test_command_creates_output_table_in_new_warehouse(ran, command):
    ran(command=command)
