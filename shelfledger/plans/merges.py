"""Queries that aggregate price rows and merge them into the product and price tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import batch_merge, restatement
from shelfledger.operators.cleaning import LINE_KEY, observations
from shelfledger.operators.products import (
    DESCRIPTION_COLUMNS,
    get_latest_products,
    get_product_candidates,
)
from shelfledger.operators.rollup import DAILY_PRICE_COLUMNS, roll_up_daily_prices
from shelfledger.plans import sql_parts as sql
from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse

_PRODUCT_COLUMNS = ("barcode", *DESCRIPTION_COLUMNS, "quantity", "image_url")


def daily_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices across shops to one row per barcode, chain and day.

    `current_price` is the mean of the observations and `locations_count` is their count. Regular
    and sale prices use the minimum. Late and corrected price lists get no special handling.
    """
    return roll_up_daily_prices(
        observations(Tables(spark, data_dir)["price_rows"], "chain", "price_date")
    )


DAILY_PRICE_ROLLUP_SQL = f"{sql.WITH_LINES} {sql.rollup('observations')}"


def product_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one product record per barcode across all chains, with its source row's key.

    All descriptive fields come from the barcode's first row in the latest file, truncated to the
    table's column lengths. A row requires a barcode and a name, but not a price.
    """
    products_df = get_latest_products(
        get_product_candidates(Tables(spark, data_dir)["price_rows"])
    )
    return products_df.select("barcode", *DESCRIPTION_COLUMNS, "chain", *LINE_KEY)


def _one_line_per_barcode_sql(order_by: str) -> str:
    return f"""{sql.WITH_LINES}
    SELECT barcode, {sql.trim_whitespace("name[:300]")} AS name, {sql.trim_whitespace("brand[:200]")} AS brand,
        {sql.trim_whitespace("category[:200]")} AS category, {sql.trim_whitespace("unit[:50]")} AS unit,
        chain, file_id, line_no
    FROM lines WHERE barcode IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY {order_by}) = 1"""


PRODUCT_MASTER_BUILD_SQL = _one_line_per_barcode_sql(
    "landed_at DESC, file_id DESC, line_no"
)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert published products (last write wins) and return the product table.

    Price lists have no usable quantity or image, so existing products retain those values.
    `outcome` is inserted, updated or kept.
    """
    tables = Tables(spark, data_dir)
    merged_df = batch_merge.upsert_products(
        tables["price_rows"], Warehouse.scratch(spark, tables)
    )
    return merged_df.select(*_PRODUCT_COLUMNS, "outcome")


UPSERT_PRODUCTS_SQL = f"""WITH incoming AS ({PRODUCT_MASTER_BUILD_SQL})
SELECT barcode, i.name, i.brand, i.category, i.unit, quantity, image_url,
    if(p.name IS NULL, 'inserted', 'updated') AS outcome
FROM incoming i LEFT JOIN master_products p USING (barcode)
UNION ALL
SELECT barcode, name, brand, category, unit, quantity, image_url, 'kept'
FROM master_products ANTI JOIN incoming USING (barcode)"""


def insert_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new barcodes (first write wins) and return the product table.

    Use instead of `upsert_products` to preserve manually corrected descriptions.
    """
    tables = Tables(spark, data_dir)
    merged_df = batch_merge.insert_new_products(
        tables["price_rows"], Warehouse.scratch(spark, tables)
    )
    return merged_df.select(*_PRODUCT_COLUMNS, "is_new")


INSERT_NEW_PRODUCTS_SQL = f"""
SELECT barcode, name, brand, category, unit, quantity, image_url, false AS is_new
FROM master_products
UNION ALL
SELECT barcode, name, brand, category, unit, NULL, NULL, true
FROM ({_one_line_per_barcode_sql("landed_at, file_id, line_no")})
ANTI JOIN master_products USING (barcode)"""


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert aggregated prices for all input dates and return the price table.

    Matched rows keep their id and have all other values overwritten. Only dates present in the
    input are rewritten. `outcome` is inserted, updated or kept.
    """
    tables = Tables(spark, data_dir)
    merged_df = batch_merge.upsert_prices(
        tables["price_rows"], Warehouse.scratch(spark, tables)
    )
    return merged_df.select(*DAILY_PRICE_COLUMNS, "outcome")


UPSERT_PRICES_SQL = f"""WITH incoming AS ({DAILY_PRICE_ROLLUP_SQL})
SELECT i.*, if(id IS NULL, 'inserted', 'updated') AS outcome
FROM incoming i LEFT JOIN store_prices USING (barcode, store, price_date)
UNION ALL
SELECT {sql.PRICE_COLUMNS}, 'kept'
FROM store_prices ANTI JOIN incoming USING (barcode, store, price_date)"""


def corrected_list_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily prices that change when corrected price lists replace earlier versions.

    Versions of a list share a chain, file name and date. The table is loaded from the earliest
    versions, which the latest then fully replace. A price that no longer exists is deleted from the
    table and reported with a null `new_price`.
    """
    raw_df = Tables(spark, data_dir)["price_rows"]
    warehouse = Warehouse.scratch(spark)
    restatement.load_earliest_versions(raw_df, warehouse)
    return restatement.restate_corrected_lists(raw_df, warehouse)


CORRECTED_LIST_RESTATEMENT_SQL = f"""{sql.WITH_LINES}, versioned AS (
    SELECT * FROM observations JOIN (
        SELECT chain, file_name, price_date, first(file_id ORDER BY landed_at, file_id) AS earliest,
            last(file_id ORDER BY landed_at, file_id) AS latest
        FROM price_rows GROUP BY ALL) USING (chain, file_name, price_date)
), before AS ({sql.rollup("versioned WHERE file_id = earliest")}
), after AS ({sql.rollup("versioned WHERE file_id = latest")})
SELECT barcode, store, price_date, b.current_price AS old_price, a.current_price AS new_price,
    coalesce(b.locations_count, 0) AS old_count, coalesce(a.locations_count, 0) AS new_count
FROM before b FULL JOIN after a USING (barcode, store, price_date)
WHERE old_price IS DISTINCT FROM new_price OR old_count != new_count"""
