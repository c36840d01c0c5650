"""Ingest manually uploaded price lists."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from shelfledger.functions.barcodes import filled_cell
from shelfledger.functions.prices import round_to_cents_sql, digits_only
from shelfledger.jobs.publishing import (
    UNPUBLISHED_FIELDS,
    build_document_outcomes,
    publish_lines,
)
from shelfledger.jobs.run_log import Run
from shelfledger.operators import previews
from shelfledger.operators.cleaning import LINE_KEY
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.products import (
    DESCRIPTION_COLUMNS,
    IS_PRODUCT,
    get_latest_products,
)
from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.settings import RETENTION_DAYS
from shelfledger.sources.dialects import FLAT_XML, SEMICOLON_CSV
from shelfledger.sources.price_lists import read_any, read_delimited, read_xml, without
from shelfledger.storage.scratch import Stage, materialize, staging
from shelfledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# File format for each chain whose price lists have a declared schema.
DECLARED_FORMATS = {"gorsin": "csv", "lumbrek": "xml"}

# Callback that takes a title and the DataFrame to display.
ShowCallback = Callable[[str, DataFrame], None]

MAX_LOGGED_ROWS = 20

_LINE_ORDER = ("landed_at", "file_id", "line_no")


def _log_rows(title: str, rows: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", title, [row.asDict() for row in rows.take(MAX_LOGGED_ROWS)])


def ingest_uploads(
    files: DataFrame,
    warehouse: Warehouse,
    today: date,
    xml_chains: list[str],
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest CSV, XML and ZIP price lists under their upload date, isolating failures per file.

    Returns the upserted price rows, each with its `outcome`: inserted or updated.
    """
    with Run(warehouse, _collect_chains(files), "upload") as run, staging(
        warehouse.spark
    ) as stage:
        lines = read_any(
            _with_price_date(files),
            xml_chains,
            stage=without(UNPUBLISHED_FIELDS, stage),
        )
        expire_before = today - timedelta(days=retention_days)
        return publish_lines(
            warehouse, run, lines, build_document_outcomes(lines), expire_before
        )


def ingest_declared(
    files: DataFrame,
    file_format: str,
    warehouse: Warehouse,
    preview_only: bool = False,
    show: ShowCallback = _log_rows,
) -> DataFrame:
    """Ingest semicolon CSV or flat XML lists with a declared schema and return their price rows.

    Prices are not averaged: the last line per barcode, chain and date is kept, even if it has no
    price. Before loading, the first lines, line counts and failed files are written to
    `ingest_preview`, `ingest_counts` and `ingest_failures` and passed to `show`. With
    `preview_only`, they are only shown and nothing is written.
    """
    if preview_only:
        lines = _read_declared_lines(files, file_format, materialize)
        for _, title, preview_df in _build_previews(lines):
            show(title, preview_df)
        return _get_latest_prices(lines)
    with Run(warehouse, _collect_chains(files), "manual") as run, staging(
        warehouse.spark
    ) as stage:
        lines = _read_declared_lines(files, file_format, stage)
        for table_name, title, preview_df in _build_previews(lines):
            warehouse.save(table_name, preview_df)
            show(title, preview_df)
        run.record(build_document_outcomes(lines))
        product_lines = lines.filter(IS_PRODUCT).select(
            "barcode", *DESCRIPTION_COLUMNS, "quantity", *_LINE_ORDER
        )
        products = get_latest_products(product_lines, _LINE_ORDER)
        warehouse.products.upsert(
            products.withColumn("quantity", digits_only("quantity"))
        )
        prices = materialize(_get_latest_prices(lines))
        warehouse.prices.upsert(prices)
    return prices


def _with_price_date(files: DataFrame) -> DataFrame:
    return files.selectExpr("* EXCEPT (site, url)", "date(landed_at) AS price_date")


def _collect_chains(files: DataFrame) -> list[str]:
    return sorted(chain for (chain,) in files.select("chain").distinct().collect())


def _read_declared_lines(files: DataFrame, file_format: str, stage: Stage) -> DataFrame:
    prune_and_stage = without(("lowest_30d_price", "anchor_price"), stage)
    if file_format == "xml":
        lines = read_xml(
            _with_price_date(files), FLAT_XML, filled_cell, prune_and_stage
        )
    else:
        lines = read_delimited(
            _with_price_date(files), [SEMICOLON_CSV], prune_and_stage
        )
    # In lists with a declared schema, any non-null sale price indicates a sale, including zero.
    return lines.withColumn("is_on_sale", isnotnull("sale_price"))


def _get_latest_prices(lines: DataFrame) -> DataFrame:
    price_columns = ("current_price", "regular_price", "sale_price")
    prices = lines.filter("barcode IS NOT NULL").selectExpr(
        "barcode",
        "chain AS store",
        "price_date",
        "name",
        *(f"{round_to_cents_sql(column)} AS {column}" for column in price_columns),
        "is_on_sale",
        *_LINE_ORDER,
    )
    return last_per_key(prices, PRICE_KEY, _LINE_ORDER).drop(*_LINE_ORDER)


def _build_previews(lines: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """Return a (table name, title, DataFrame) tuple for each preview section."""
    valid_lines = lines.filter("barcode IS NOT NULL").select(
        *LINE_KEY, *previews.PREVIEW_FIELDS
    )
    failed_files = build_document_outcomes(lines).filter("kind = 'file_error'")
    return [
        (
            "ingest_preview",
            "First lines",
            previews.get_first_lines(valid_lines).orderBy(*LINE_KEY),
        ),
        (
            "ingest_counts",
            "Line counts",
            previews.profile_files(lines.filter("line_no IS NOT NULL")),
        ),
        (
            "ingest_failures",
            "Failed files",
            failed_files.select("file_name", "message"),
        ),
    ]
