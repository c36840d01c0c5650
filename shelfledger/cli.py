"""Command-line interface with one command per job. Each command's docstring is its help text."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import (
    archive_sync,
    audit,
    batch_merge,
    cleanup,
    daily,
    feed_sync,
    file_scans,
    restatement,
    run_log,
    site_scan,
    table_setup,
    uploads,
)
from shelfledger.operators import runs, search
from shelfledger.plans import all_queries
from shelfledger.session import build_session
from shelfledger.settings import RETENTION_DAYS
from shelfledger.sources.delimited_files import extract_raw_cells
from shelfledger.sources.tables import Tables, get_chain_names
from shelfledger.sources.uploads import read_uploaded_archives, read_uploaded_files
from shelfledger.storage.scratch import own_scratch
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming import monitors
from shelfledger.streaming.catalogue import STREAMS, expire_state_before


class CommandContext(argparse.Namespace):
    """Parsed arguments, plus the session, tables and warehouse built lazily from them."""

    until_done: ExitStack
    store_buckets = 1

    @cached_property
    def spark(self) -> SparkSession:
        spark = build_session(
            self.master, dict(entry.split("=", 1) for entry in self.conf)
        )
        self.until_done.enter_context(own_scratch(spark))
        return spark

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.landed)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.warehouse_dir, store_buckets=self.store_buckets
        )

    @property
    def now(self) -> datetime:
        return datetime.combine(self.today, datetime.now().time())

    def show(self, title: str, df: DataFrame) -> None:
        print(title)
        df.show(self.rows, truncate=60)


Option = tuple[str, dict]
Command = Callable[[CommandContext], int | None]

_COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}


def _option(name: str, **kwargs) -> Option:
    return name, kwargs


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


LANDED_OPTION = _option(
    "--landed", required=True, metavar="DIR", help="the folder of the landed tables"
)
WAREHOUSE_OPTION = _option(
    "--warehouse",
    dest="warehouse_dir",
    required=True,
    metavar="DIR",
    help="where jobs write",
)
TODAY_OPTION = _option(
    "--today", type=date.fromisoformat, default=date.today(), metavar="YYYY-MM-DD"
)
RETENTION_OPTION = _option(
    "--retention-days", type=int, default=RETENTION_DAYS, metavar="N"
)
CHAIN_OPTION = _option(
    "--chain", required=True, help="the chain that the files belong to"
)
FILES_OPTION = _option(
    "files", nargs="+", help="files, folders or globs on any store that Spark can read"
)


@_command(
    "setup",
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    TODAY_OPTION,
    _option(
        "--store-buckets",
        type=int,
        default=1,
        metavar="N",
        help="price partitions per day",
    ),
)
def _setup(call: CommandContext) -> None:
    """Create the product and price tables from the exports if they do not exist."""
    products = call.tables["master_products"]
    prices = call.tables["store_prices"]
    table_setup.set_up_tables(products, prices, call.warehouse, call.today)
    call.show(
        "Rows by day",
        table_setup.build_setup_report(call.warehouse).orderBy("price_date"),
    )


@_command("health", WAREHOUSE_OPTION)
def _health(call: CommandContext) -> int:
    """Check that both tables are readable and have the expected columns. Exits with 1 if not."""
    report = table_setup.check_table_health(call.spark, call.warehouse.read)
    call.show("Tables", report)
    return 0 if report.filter("NOT passed").isEmpty() else 1


@_command("daily", LANDED_OPTION, WAREHOUSE_OPTION, TODAY_OPTION, RETENTION_OPTION)
def _daily(call: CommandContext) -> None:
    """Load the chains that have no prices yet today. Safe to schedule several times a day."""
    if daily.daily_run(call.tables, call.warehouse, call.today, call.retention_days):
        _show_last_run(call)
    else:
        print(f"All chains already have prices for {call.today}.")


@_command(
    "reload",
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    TODAY_OPTION,
    RETENTION_OPTION,
    _option("--chain", help="default: all"),
)
def _reload(call: CommandContext) -> None:
    """Load one scheduled chain or all of them, even if they have prices today."""
    changes = daily.reload_chains(
        call.tables, call.warehouse, call.today, call.chain, call.retention_days
    )
    call.show("Changes", changes.orderBy("chain"))


@_command(
    "upload",
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    TODAY_OPTION,
    RETENTION_OPTION,
    CHAIN_OPTION,
    FILES_OPTION,
)
def _upload(call: CommandContext) -> None:
    """Load a chain's CSV, XML and ZIP price lists, detecting their encoding and headers."""
    files = read_uploaded_files(call.spark, call.chain, call.files, call.now)
    uploads.ingest_uploads(
        files, call.warehouse, call.today, call.tables.xml_chains, call.retention_days
    )
    _show_last_run(call)


@_command(
    "ingest",
    WAREHOUSE_OPTION,
    TODAY_OPTION,
    CHAIN_OPTION,
    _option(
        "--format", choices=("csv", "xml"), help="default: the chain's declared format"
    ),
    _option("--preview-only", action="store_true", help="write nothing"),
    FILES_OPTION,
)
def _ingest(call: CommandContext) -> None:
    """Preview and load price lists with a declared schema. Others can be previewed as raw cells."""
    file_format = call.format or uploads.DECLARED_FORMATS.get(call.chain)
    if file_format is None and not call.preview_only:
        raise SystemExit(
            f"{call.chain} has no declared schema: give --format, or use upload."
        )
    files = read_uploaded_files(call.spark, call.chain, call.files, call.now)
    if file_format is None:
        call.show("Cells", extract_raw_cells(files.select("file_name", "content")))
    else:
        uploads.ingest_declared(
            files, file_format, call.warehouse, call.preview_only, call.show
        )


@_command(
    "sync-archives",
    WAREHOUSE_OPTION,
    TODAY_OPTION,
    _option("--prices", choices=("by-city", "by-shop", "none"), default="by-city"),
    _option(
        "--landed", metavar="DIR", help="sync the landed archives instead of files"
    ),
    _option("files", nargs="*"),
)
def _sync_archives(call: CommandContext) -> None:
    """Sync products and prices from ZIP archives that have one folder per chain."""
    if bool(call.files) == bool(call.landed):
        raise SystemExit("Give either files or --landed.")
    if call.files:
        archives = read_uploaded_archives(call.spark, call.files, call.now)
    else:
        archives = call.tables["master_archives"]
    sync_jobs = {
        "by-city": archive_sync.sync_by_city,
        "by-shop": archive_sync.sync_by_shop,
        "none": archive_sync.sync_products,
    }
    sync_jobs[call.prices](archives, call.warehouse)
    _show_last_run(call)


@_command(
    "sync-feed",
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    _option("--products-only", action="store_true"),
)
def _sync_feed(call: CommandContext) -> None:
    """Sync products and prices from the landed feed pages."""
    sync_job = feed_sync.sync_products if call.products_only else feed_sync.sync_feed
    sync_job(call.tables.spread("feed_pages"), call.warehouse)
    report = call.warehouse.read(feed_sync.REPORT_TABLE)
    call.show("Upserted rows", report.orderBy("upserted", "chain"))


@_command(
    "merge-lines",
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    _option(
        "--keep-descriptions",
        action="store_true",
        help="only add products that are new",
    ),
)
def _merge_lines(call: CommandContext) -> None:
    """Quarantine invalid lines and merge the valid ones into the product and price tables."""
    lines = call.tables["price_rows"]
    rejected = batch_merge.quarantine_lines(lines, call.warehouse)
    if call.keep_descriptions:
        batch_merge.insert_new_products(lines, call.warehouse)
    else:
        batch_merge.upsert_products(lines, call.warehouse)
    prices = batch_merge.upsert_prices(lines, call.warehouse)
    call.show("Quarantined lines", rejected.groupBy("reason").count())
    call.show("Prices", prices.groupBy("outcome").count())


@_command("restate", LANDED_OPTION, WAREHOUSE_OPTION)
def _restate(call: CommandContext) -> None:
    """Restate the daily prices affected by corrected price lists."""
    restated = restatement.restate_corrected_lists(
        call.tables["price_rows"], call.warehouse
    )
    call.show("Restated prices", restated)


@_command("scan-files", LANDED_OPTION, WAREHOUSE_OPTION)
def _scan_files(call: CommandContext) -> None:
    """Read all landed files into one observations table and log each file's status."""
    log = file_scans.scan_files(
        call.tables["price_files"], call.warehouse, call.tables.xml_chains
    )
    call.show(
        "Files", log.groupBy("chain", "status").count().orderBy("chain", "status")
    )


@_command("scan-sites", LANDED_OPTION, WAREHOUSE_OPTION, TODAY_OPTION)
def _scan_sites(call: CommandContext) -> None:
    """Write the discovery report for the fetched pages."""
    site_scan.scan_sites(call.tables, call.warehouse, call.today)
    call.show(
        "Findings",
        call.warehouse.read(site_scan.SUMMARY_TABLE).orderBy("site", "finding"),
    )


@_command(
    "compact-history",
    WAREHOUSE_OPTION,
    _option(
        "--landed",
        metavar="DIR",
        help="start a new history from the stored_periods there",
    ),
)
def _compact_history(call: CommandContext) -> None:
    """Extend the price periods table, which is kept after daily rows expire. Run before retention."""
    exported_periods = call.tables["stored_periods"] if call.landed else None
    call.show("Periods", cleanup.compact_history(call.warehouse, exported_periods))


@_command("retention", WAREHOUSE_OPTION, TODAY_OPTION, RETENTION_OPTION)
def _retention(call: CommandContext) -> None:
    """Remove expired days from the price table and the streaming state."""
    cleanup.apply_retention(call.warehouse, call.today, call.retention_days)
    expire_state_before(
        call.warehouse, call.today - timedelta(days=call.retention_days)
    )


@_command("delete-malformed", WAREHOUSE_OPTION)
def _delete_malformed(call: CommandContext) -> None:
    """Delete products whose barcode is not a valid GTIN, along with all their prices."""
    call.show("Deleted products", cleanup.delete_malformed_products(call.warehouse))


@_command("unused-folders", WAREHOUSE_OPTION)
def _unused_folders(call: CommandContext) -> None:
    """List folders that no current table references. Safe to delete while no job is running."""
    for folder in call.warehouse.unused_folders():
        print(folder)


@_command("audit", LANDED_OPTION, WAREHOUSE_OPTION)
def _audit(call: CommandContext) -> None:
    """Count constraint violations in both tables and in the landed lines."""
    products = call.warehouse.products.read()
    prices = call.warehouse.prices.read()
    checks = audit.audit_constraints(
        products, prices, call.tables["price_rows"], call.warehouse
    )
    call.show("Checks", checks.orderBy("check_name"))


@_command("status", LANDED_OPTION, WAREHOUSE_OPTION, TODAY_OPTION)
def _status(call: CommandContext) -> None:
    """Show which chains are missing prices for today and previous days."""
    scheduled_chains = get_chain_names(call.tables.scheduled_chains)
    daily_status = runs.compute_schedule_status(
        call.warehouse.prices.read(), scheduled_chains, call.today
    )
    call.show("Days", daily_status.orderBy("price_date", ascending=False))


@_command("runs", WAREHOUSE_OPTION)
def _runs(call: CommandContext) -> None:
    """Show the latest runs on the warehouse."""
    call.show(
        "Runs", runs.get_latest_runs(run_log.read_run_log(call.warehouse), call.rows)
    )


@_command("progress", WAREHOUSE_OPTION)
def _progress(call: CommandContext) -> None:
    """Show each chain's progress in its latest run, even if that run is still active."""
    monitors.track_chains(
        run_log.read_run_events(call.warehouse, as_stream=True), call.warehouse
    )
    call.show(
        "Chains", monitors.get_latest_chain_status(call.warehouse).orderBy("chain")
    )


@_command(
    "stream",
    _option("name", choices=STREAMS),
    LANDED_OPTION,
    WAREHOUSE_OPTION,
    _option(
        "--files-per-batch", type=int, metavar="N", help="default: all that are new"
    ),
)
def _stream(call: CommandContext) -> None:
    """Process the data that has landed since the stream's last run, then stop."""
    source, run_stream = STREAMS[call.name]
    run_stream(
        call.tables.stream(source, call.files_per_batch), call.tables, call.warehouse
    )


@_command("products", WAREHOUSE_OPTION, _option("--offset", type=int, default=0))
def _products(call: CommandContext) -> None:
    """Show one page of the product table, in barcode order."""
    call.show(
        "Products",
        search.get_page(call.warehouse.products.read(), call.offset, call.rows),
    )


@_command("show", _option("table"), WAREHOUSE_OPTION)
def _show(call: CommandContext) -> None:
    """Show rows of any table that a job has written."""
    call.show(call.table, call.warehouse.read(call.table))


@_command("sql", _option("statement"), WAREHOUSE_OPTION, TODAY_OPTION)
def _sql(call: CommandContext) -> None:
    """Run Spark SQL over master_products, store_prices, today_prices and cheapest_today."""
    for table in (call.warehouse.products, call.warehouse.prices):
        table.read().createOrReplaceTempView(table.spec.name)
    table_setup.define_views(call.warehouse, call.today)
    call.show(call.statement, call.spark.sql(call.statement))


@_command(
    "queries", _option("name", nargs="?", choices=sorted(all_queries()), metavar="NAME")
)
def _queries(call: CommandContext) -> None:
    """List the predefined queries, or describe one."""
    for name, query in sorted(all_queries().items()):
        description = inspect.getdoc(query)
        if call.name is None:
            print(f"{name:28}{description.splitlines()[0]}")
        elif call.name == name:
            print(description)


@_command(
    "query",
    _option("name", choices=sorted(all_queries()), metavar="NAME"),
    LANDED_OPTION,
    _option("--today", type=date.fromisoformat, help="default: the day of the exports"),
    _option(
        "--output", metavar="DIR", help="a new folder for the whole result, as Parquet"
    ),
)
def _query(call: CommandContext) -> None:
    """Run a predefined query over the landed tables."""
    query = all_queries()[call.name]
    should_pass_today = call.today and "today" in inspect.signature(query).parameters
    result = query(
        call.spark, call.landed, **({"today": call.today} if should_pass_today else {})
    )
    if call.output:
        result.write.parquet(call.output)
    else:
        call.show(call.name, result)


def _show_last_run(call: CommandContext) -> None:
    last_run = runs.get_latest_runs(run_log.read_run_log(call.warehouse), 1).drop(
        "recency"
    )
    chain_progress = run_log.progress_by_chain(call.warehouse).join(
        last_run, "run_id", "left_semi"
    )
    call.show("Run", last_run)
    call.show("Chains", chain_progress.drop("run_id").orderBy("chain"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Retail price lists on Spark."
    )
    parser.add_argument("--master", help="default: the one given to spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    call = _build_parser().parse_args(argv, namespace=CommandContext())
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    with ExitStack() as call.until_done:
        return call.run(call) or 0
