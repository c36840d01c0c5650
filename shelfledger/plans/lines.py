"""Queries for cleaning and validating raw price rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.batch_merge import quarantine_lines
from shelfledger.operators import cleaning, previews, quality, sketches
from shelfledger.operators.cleaning import (
    CLEAN_FIELDS,
    LINE_KEY,
    PRICE_FIELDS,
    TEXT_FIELDS,
)
from shelfledger.operators.pack_sizes import with_pack_size
from shelfledger.plans import sql_parts as sql
from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse


def clean_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated rows that have a usable barcode and a price.

    These observations are the input to all rollups. `current_price` is the sale price, falling
    back to the regular price.
    """
    source_columns = ("chain", "shop_id", "price_date", "landed_at")
    raw_df = Tables(spark, data_dir)["price_rows"]
    observations_df = cleaning.observations(
        raw_df, *source_columns, *TEXT_FIELDS, *PRICE_FIELDS
    )
    return observations_df.select(*LINE_KEY, *source_columns, *CLEAN_FIELDS)


CLEAN_PRICE_ROWS_SQL = f"""{sql.WITH_LINES}
SELECT file_id, line_no, chain, shop_id, price_date, landed_at,
    barcode, name, brand, category, unit, quantity,
    regular_price, sale_price, lowest_30d_price, anchor_price, current_price, is_on_sale
FROM observations"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows missing a barcode, price or name, with a rejection reason.

    Raw values are preserved for reporting back to the chain. A `no_name` row still produces a price
    observation; `no_barcode` and `no_price` rows do not.
    """
    return quarantine_lines(
        Tables(spark, data_dir)["price_rows"], Warehouse.scratch(spark)
    )


REJECTED_ROWS_SQL = f"""{sql.WITH_LINES}
SELECT DISTINCT file_id, line_no, l.chain,
    CASE WHEN l.barcode IS NULL THEN 'no_barcode' WHEN current_price IS NULL THEN 'no_price'
        ELSE 'no_name' END AS reason,
    r.barcode AS raw_barcode, r.name AS raw_name, r.regular_price AS raw_regular_price,
    r.sale_price AS raw_sale_price
FROM lines l JOIN price_rows r USING (file_id, line_no)
WHERE l.barcode IS NULL OR current_price IS NULL OR l.name IS NULL"""


def price_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loaders' four price parsers on each distinct raw price string.

    Shows where loaders would store different values for the same string. `occurrences` indicates
    the impact of each mismatch.
    """
    return cleaning.compare_price_parsers(Tables(spark, data_dir)["price_rows"])


PRICE_TEXT_READINGS_SQL = f"""
SELECT price_text, count(*) AS occurrences,
    {sql.digits_only("price_text")} AS digits_only,
    {sql.number("regexp_replace(replace(price_text, ',', '.'), '[^0-9.-]', '', 'g')")}
        AS keep_minus,
    {sql.first_number("price_text")} AS first_number,
    {sql.number(sql.trim_whitespace("price_text"))} AS plain_number
FROM (
    SELECT unnest([regular_price, sale_price, lowest_30d_price, anchor_price]) AS price_text
    FROM (SELECT DISTINCT * FROM price_rows))
WHERE price_text IS NOT NULL GROUP BY price_text"""


def pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's pack size in kilograms, litres or pieces, along with its source.

    A measurement in the name takes precedence, followed by a multipack such as '6/1'. The quantity
    field is the last fallback because chains populate it inconsistently.
    """
    lines_df = cleaning.deduplicate_lines(
        Tables(spark, data_dir)["price_rows"], "name", "quantity"
    )
    return with_pack_size(lines_df).select(*LINE_KEY, "pack_size", "taken_from")


PACK_SIZES_SQL = rf"""WITH found AS (
    SELECT DISTINCT file_id, line_no,
        regexp_extract(lower(name),
            '([0-9]+(?:[.,][0-9]+)?){sql.SPACE}*(g|l|ml|kg|kom)(?:[^\pL\pN_]|$)',
            ['n', 'unit']) AS m,
        try_cast(replace(m['n'], ',', '.') AS DECIMAL(30,10)) AS measure,
        try_cast(regexp_extract(name, '([0-9]+)/1(?:[^\pL\pN_]|$)', 1) AS DECIMAL(24,0)) AS pieces,
        {sql.first_number("quantity")} AS stated
    FROM price_rows
), sized AS (
    SELECT file_id, line_no,
        CASE WHEN measure > 0 THEN 'unit' WHEN pieces IS NOT NULL THEN 'multipack'
            WHEN stated IS NOT NULL THEN 'quantity' ELSE 'none' END AS taken_from,
        CASE WHEN measure > 0 THEN round(measure * if(m.unit IN ('g', 'ml'), 0.001, 1.0), 4)
            ELSE coalesce(pieces, stated) END AS size
    FROM found
)
SELECT file_id, line_no, if(size < 1000000000, size, NULL)::DECIMAL(18,4) AS pack_size, taken_from
FROM sized"""


def file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five cleaned rows that have a barcode in each price list.

    Rows without a price are included because operators need to spot them. This is a dry run and
    writes nothing.
    """
    return previews.preview_files(Tables(spark, data_dir)["price_rows"])


FILE_PREVIEW_SQL = f"""{sql.WITH_LINES}
SELECT file_id, line_no, name, brand, barcode, current_price, regular_price, sale_price, is_on_sale,
    category
FROM lines WHERE barcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 5"""


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price list: total rows, rows on sale, and rows with or without a barcode.

    Counts are taken after deduplication and include invalid rows. This is a dry run and writes
    nothing.
    """
    raw_df = Tables(spark, data_dir)["price_rows"]
    lines_df = raw_df.select(*LINE_KEY, "chain", "barcode", "sale_price")
    return previews.profile_files(cleaning.clean_standard_fields(lines_df))


FILE_PROFILE_SQL = f"""{sql.WITH_LINES}
SELECT file_id, chain, count(*) AS total_rows, count(*) FILTER (sale_price > 0) AS on_sale,
    count(barcode) AS with_barcode, count(*) - count(barcode) AS missing_barcode,
    count(DISTINCT barcode) AS distinct_barcodes
FROM lines GROUP BY ALL"""


def barcode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published barcode for use as a product key.

    `verdict` is the result of the character, length and check digit validation. `known` flags
    barcodes in the product table. A barcode with many names is probably shared by several products.
    """
    tables = Tables(spark, data_dir)
    return quality.check_barcode_quality(
        tables["price_rows"], tables["master_products"]
    )


BARCODE_QUALITY_SQL = f"""{sql.WITH_LINES}
SELECT barcode, {sql.verdict("barcode")} AS verdict, count(*) AS line_count,
    count(DISTINCT chain) AS chain_count, count(DISTINCT lower(name)) AS name_count,
    barcode IN (SELECT barcode FROM master_products) AS known
FROM lines WHERE barcode IS NOT NULL GROUP BY barcode"""


def barcode_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match barcodes corrupted by spreadsheet formatting to those in the product table.

    Without repair, each would create a duplicate product with a separate price history.
    """
    tables = Tables(spark, data_dir)
    return quality.find_barcode_repairs(tables["price_rows"], tables["master_products"])


BARCODE_REPAIRS_SQL = rf"""{sql.WITH_LINES}, numbers AS (
    SELECT barcode, ltrim(split_part(barcode, '.', 1), '0') AS digits
    FROM (SELECT barcode FROM lines UNION SELECT barcode FROM master_products)
    WHERE regexp_full_match(barcode, '[0-9]+(\.0+)?') AND digits != ''
), unknown AS (
    SELECT barcode, digits, count(*) AS line_count
    FROM lines JOIN numbers USING (barcode) ANTI JOIN master_products USING (barcode) GROUP BY ALL
)
SELECT u.barcode, min(n.barcode) AS stored_barcode,
    if(u.barcode LIKE '%.%', 'float_suffix', 'leading_zeros') AS damage,
    count(*) AS candidates, line_count
FROM unknown u JOIN numbers n USING (digits)
WHERE n.barcode IN (SELECT barcode FROM master_products) GROUP BY u.barcode, line_count"""


def sale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale prices that are zero, not discounted or lack a regular price, by chain and day.

    Loaders disagree on whether such rows are on sale, so these counts show how comparable their
    sale flags are.
    """
    return quality.audit_sale_prices(Tables(spark, data_dir)["price_rows"])


SALE_PRICE_AUDIT_SQL = f"""{sql.WITH_LINES}
SELECT chain, price_date, count(*) AS observations, count(sale_price) AS with_sale_price,
    count(*) FILTER (sale_price > 0) AS on_sale,
    count(*) FILTER (sale_price = 0) AS zero_sale_price,
    count(*) FILTER (sale_price > 0 AND sale_price >= regular_price) AS not_below_regular,
    count(*) - count(regular_price) AS without_regular,
    count(*) FILTER (current_price = 0) AS free_of_charge
FROM observations GROUP BY chain, price_date"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each barcode's daily median across all shops.

    An outlier is more than five times the median or less than a fifth of it, given at least five
    observations. Most are caused by a missing decimal comma. The in-store barcode is excluded.
    """
    return quality.price_outliers(Tables(spark, data_dir)["price_rows"])


PRICE_OUTLIERS_SQL = f"""{sql.WITH_LINES}, medians AS (
    SELECT barcode, price_date, median(current_price::DECIMAL(19,5)) AS median_price
    FROM observations WHERE barcode != '2000000000008' GROUP BY ALL HAVING count(*) >= 5
)
SELECT file_id, line_no, chain, barcode, price_date, current_price, median_price,
    if(current_price > median_price, 'high', 'low') AS direction
FROM observations JOIN medians USING (barcode, price_date)
WHERE current_price > 5 * median_price OR 5 * current_price < median_price"""


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts by chain and day, by chain, by day, and overall.

    `grain` identifies the aggregation level. `chain` or `price_day` is empty when the row
    aggregates over that dimension. The relative error is about 1%.
    """
    return sketches.estimate_assortment_sizes(Tables(spark, data_dir)["price_rows"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shelf price quantiles by chain and category.

    `p10`, `p50` and `p90` are positive prices observed in the group, not interpolated values.
    Categories are lowercased before grouping.
    """
    return sketches.estimate_price_quantiles(Tables(spark, data_dir)["price_rows"])


def heavy_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that account for at least 1% of a chain's raw rows.

    These hot keys are usually in-store codes shared by many products. Duplicate rows are counted
    because the load still has to process them.
    """
    return sketches.find_frequent_barcodes(Tables(spark, data_dir)["price_rows"])


HEAVY_BARCODES_SQL = f"""WITH delivered AS (
    SELECT chain, regexp_replace(barcode, '{sql.SPACE}', '', 'g') AS barcode FROM price_rows
)
SELECT chain, barcode, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY chain))::BIGINT AS chain_rows
FROM delivered WHERE barcode NOT IN ('', 'nan') GROUP BY chain, barcode
QUALIFY 100 * estimated_rows >= chain_rows"""
