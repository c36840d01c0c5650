"""Sync uploaded multi-chain archives into the product and price tables.

All archive folders are joined in one pass. IDs are scoped to a folder, so every join key includes
the archive, folder and ID. The run logs one outcome per folder, under its chain name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from shelfledger.functions import named
from shelfledger.functions.barcodes import EMPTY_CELL, clean_float_barcode
from shelfledger.functions.prices import round_to_cents_sql, first_number, plain_number
from shelfledger.functions.text import capitalized
from shelfledger.jobs.publishing import WAS_UPSERTED
from shelfledger.jobs.run_log import Run, as_outcomes
from shelfledger.operators.days import collect_distinct_dates
from shelfledger.operators.pack_sizes import with_pack_size
from shelfledger.operators.picking import last_per_key, filter_without_pushdown
from shelfledger.operators.products import DESCRIPTION_COLUMNS, IS_PRODUCT
from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.sources.archives import (
    FOLDER,
    read_archive_lines,
    read_archive_members,
    check_folder_completeness,
    select_file_lines,
    missing_files_sql,
)
from shelfledger.storage.scratch import staging
from shelfledger.storage.warehouse import Warehouse

_LINE_ORDER = ("uploaded_at", "archive_id", "folder", "member_no", "line_no")
_LATEST_ARCHIVE_FIRST_LINE = (
    "uploaded_at",
    "archive_id",
    "folder",
    "~member_no",
    "~line_no",
)
_LATEST_ARCHIVE_LAST_LINE = _LINE_ORDER

_UPLOAD_DAY = "date(uploaded_at)"
_HAS_BARCODE = f"barcode != '{EMPTY_CELL}'"
_MISSING_FILES_ERROR = (
    "if(size(missing) > 0, concat('lacks ', array_join(missing, ', ')), NULL)"
)


def check_archives(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return `archive_folders`, listing each folder and its missing required files.

    Members are not extracted. Archives that cannot be opened are written to `unreadable_archives`.
    """
    with staging(warehouse.spark) as stage:
        members = stage(read_archive_members(archives))
        unreadable = members.filter("error IS NOT NULL").select(
            "archive_id", "file_name", "error"
        )
        warehouse.save("unreadable_archives", unreadable)
        return warehouse.save("archive_folders", check_folder_completeness(members))


def sync_products(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert products with pack sizes parsed from their names, and return the upserted rows."""
    with Run(warehouse, [], "upload") as run, staging(warehouse.spark) as stage:
        lines = stage(read_archive_lines(archives, ("products.csv",)))
        merged = warehouse.products.upsert(_get_products_with_pack_size(lines))
        run.record(
            _build_outcomes(
                lines, _summarize_folders(lines, "products.csv"), error="NULL"
            )
        )
    return merged.filter(WAS_UPSERTED)


def sync_by_city(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync products, then one price per chain and city; return the upserted price rows.

    The anchor price is used as the regular price.
    """
    with Run(warehouse, [], "upload") as run, staging(warehouse.spark) as stage:
        lines = stage(read_archive_lines(archives))
        upload_dates = collect_distinct_dates(archives, _UPLOAD_DAY)
        warehouse.products.upsert(_get_products_with_pack_size(lines))
        merged = warehouse.prices.upsert(build_city_prices(lines), days=upload_dates)
        run.record(
            _build_outcomes(
                lines,
                _summarize_folders(lines, "prices.csv"),
                error=_MISSING_FILES_ERROR,
            )
        )
    return merged.filter(WAS_UPSERTED)


def sync_by_shop(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sync products and one price per chain and shop, using source values without cleaning.

    If any price fails strict parsing, its folder's prices are skipped. Returns the upserted prices.
    """
    with Run(warehouse, [], "upload") as run, staging(warehouse.spark) as stage:
        lines = stage(read_archive_lines(archives))
        joined = _star_join(lines, col("barcode")).withColumn(
            "amount", plain_number("price")
        )
        invalid_by_folder = joined.filter(
            "price IS NOT NULL AND amount IS NULL"
        ).groupBy(*FOLDER)
        parse_errors = invalid_by_folder.agg(
            *named(fault="concat('not a price: ', min(price))")
        )
        folders = stage(
            _summarize_folders(lines, "prices.csv").join(
                parse_errors, list(FOLDER), "left"
            )
        )

        product_rows = (
            select_file_lines(lines, "products.csv")
            .filter(f"{_HAS_BARCODE} AND name IS NOT NULL")
            .join(folders.filter("size(missing) = 0"), list(FOLDER), "left_semi")
            .select("barcode", "name", "brand", "category", *_LINE_ORDER)
        )
        products = last_per_key(product_rows, ["barcode"], _LATEST_ARCHIVE_LAST_LINE)
        valid_rows = joined.join(
            folders.filter("fault IS NULL"), list(FOLDER), "left_semi"
        )
        upload_dates = collect_distinct_dates(archives, _UPLOAD_DAY)
        warehouse.products.upsert(products)
        merged = warehouse.prices.upsert(
            _get_latest_shop_prices(valid_rows), days=upload_dates
        )
        run.record(
            _build_outcomes(
                lines, folders, error=f"coalesce({_MISSING_FILES_ERROR}, fault)"
            )
        )
    return merged.filter(WAS_UPSERTED)


def _get_products_with_pack_size(lines: DataFrame) -> DataFrame:
    product_rows = (
        select_file_lines(lines, "products.csv")
        .withColumn("barcode", clean_float_barcode("barcode"))
        .select("barcode", *DESCRIPTION_COLUMNS, "quantity", *_LINE_ORDER)
    )
    candidates = filter_without_pushdown(product_rows, IS_PRODUCT)
    latest = last_per_key(candidates, ["barcode"], _LATEST_ARCHIVE_FIRST_LINE)
    return with_pack_size(latest).selectExpr(
        "barcode", *DESCRIPTION_COLUMNS, "pack_size AS quantity"
    )


def _star_join(lines: DataFrame, barcode: Column, *store_columns: str) -> DataFrame:
    """Join prices to products and stores within each folder; incomplete folders yield no rows."""
    products = select_file_lines(lines, "products.csv").withColumn("barcode", barcode)
    stores = select_file_lines(lines, "stores.csv")
    return (
        select_file_lines(lines, "prices.csv")
        .join(
            stores.select(*FOLDER, "store_id", *store_columns).distinct(),
            [*FOLDER, "store_id"],
        )
        .join(
            products.select(*FOLDER, "product_id", "barcode").distinct(),
            [*FOLDER, "product_id"],
        )
        .withColumn("price_date", expr(_UPLOAD_DAY))
    )


def _store_label(location_column: str) -> Column:
    return concat(capitalized("folder"), lit(" - "), location_column).alias("store")


def build_city_prices(lines: DataFrame) -> DataFrame:
    """Return one price per barcode, chain, city and upload date from staged archive lines."""
    joined = (
        _star_join(lines, clean_float_barcode("barcode"), "city")
        .filter("barcode IS NOT NULL AND city IS NOT NULL")
        .withColumns({name: first_number(name) for name in ("price", "anchor_price")})
    )
    prices = filter_without_pushdown(joined, "price != 0").select(
        "barcode",
        _store_label("city"),
        "price_date",
        *named(
            current_price=round_to_cents_sql("price"),
            regular_price=round_to_cents_sql(
                "coalesce(nullif(anchor_price, 0), price)"
            ),
        ),
        *_LINE_ORDER,
    )
    return last_per_key(prices, PRICE_KEY, _LATEST_ARCHIVE_FIRST_LINE)


def _get_latest_shop_prices(joined: DataFrame) -> DataFrame:
    prices = joined.filter(_HAS_BARCODE).select(
        "barcode",
        _store_label("store_id"),
        "price_date",
        *named(
            current_price=round_to_cents_sql("amount"),
            is_on_sale="special_price IS NOT NULL",
        ),
        *_LINE_ORDER,
    )
    return last_per_key(prices, PRICE_KEY, _LATEST_ARCHIVE_LAST_LINE)


def _summarize_folders(lines: DataFrame, file_to_count: str) -> DataFrame:
    """Return each folder's line count for `file_to_count` (`lines`) and its `missing` files."""
    line_count_sql = f"count(line_no) FILTER (WHERE file = '{file_to_count}')"
    return (
        lines.filter("folder IS NOT NULL")
        .groupBy(*FOLDER, "file_name")
        .agg(*named(lines=line_count_sql, missing=missing_files_sql()))
    )


def _build_outcomes(lines: DataFrame, folders: DataFrame, error: str) -> DataFrame:
    """Build one outcome per folder, plus an error per archive or member that fails to extract."""
    column_mapping = {"chain": "folder", "file_name": "file_name"}
    folder_outcomes = as_outcomes(
        folders,
        **column_mapping,
        rows_read="lines",
        error=error,
        error_kind="chain_error",
    )
    return folder_outcomes.union(
        as_outcomes(lines.filter("error IS NOT NULL"), **column_mapping)
    )
