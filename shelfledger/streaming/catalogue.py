"""Registry of streaming jobs and their source tables."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming import files, monitors, prices, products


class Stream(NamedTuple):
    """A streaming job. `run` takes the `source` stream, the landed tables and the warehouse."""

    source: str
    run: Callable[[DataFrame, Tables, Warehouse], None]


def _make_warehouse_stream(
    source: str, job: Callable[[DataFrame, Warehouse], None]
) -> Stream:
    return Stream(source, lambda rows, tables, warehouse: job(rows, warehouse))


def _ingest_files(rows: DataFrame, tables: Tables, warehouse: Warehouse) -> None:
    files.ingest_files(rows, warehouse, tables.xml_chains)


def _track_scan_coverage(rows: DataFrame, tables: Tables, warehouse: Warehouse) -> None:
    static_dfs = warehouse.products.read(), warehouse.prices.read()
    monitors.track_scan_coverage(rows, *static_dfs, warehouse)


STREAMS = {
    "files": Stream("price_files", _ingest_files),
    "landings": _make_warehouse_stream("price_files", monitors.count_landings),
    "prices": _make_warehouse_stream("price_rows", prices.upsert_prices),
    "daily-close": _make_warehouse_stream("price_rows", prices.close_days),
    "products": _make_warehouse_stream("price_rows", products.track_products),
    "run-progress": _make_warehouse_stream("run_events", monitors.track_runs),
    "record-lows": _make_warehouse_stream("store_prices", monitors.alert_record_lows),
    "scan-coverage": Stream("app_lookups", _track_scan_coverage),
}


def expire_state_before(warehouse: Warehouse, cutoff_date: date) -> None:
    """Drop the price streams' state for days that have expired from the price table."""
    for spec in (files.FILE_TOTALS, prices.PRICE_TOTALS, prices.SEEN_LINES):
        table = warehouse.table(spec)
        if table.exists():
            table.expire(cutoff_date)
