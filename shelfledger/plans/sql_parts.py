"""DuckDB SQL fragments shared across query definitions."""

from shelfledger.settings import EXPORT_DAY

TODAY_LITERAL = f"DATE '{EXPORT_DAY}'"

SPACE = r"[\t-\r \x{85}\p{Z}]"

PRICE_COLUMNS = """barcode, store, price_date, min_price, max_price, current_price, regular_price,
    sale_price, is_on_sale, locations_count"""


def trim_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that casts to decimal, or gives null unless fully numeric with magnitude < 1e9."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        AND abs(try_cast({expr} AS DOUBLE)) < 1e9 THEN try_cast({expr} AS DECIMAL(18,4)) END"""


def digits_only(expr: str) -> str:
    """Build SQL that parses a number after stripping all but digits and decimal separators."""
    return number(f"regexp_replace(replace({expr}, ',', '.'), '[^0-9.]', '', 'g')")


def first_number(expr: str) -> str:
    """Build SQL that extracts the first number from a string."""
    return number(
        rf"regexp_extract(replace({expr}, ',', '.'), '[-+]?[0-9]*\.[0-9]+|[0-9]+')"
    )


def words(expr: str) -> str:
    """Build SQL that splits a string into distinct lowercase alphanumeric tokens."""
    return rf"list_distinct(regexp_extract_all(lower({expr}), '[\p{{L}}\p{{N}}]+'))"


def verdict(barcode: str) -> str:
    """Build SQL that validates a barcode as a GTIN, giving 'valid' or the failure reason."""
    return f"""CASE WHEN regexp_matches({barcode}, '[^0-9]') THEN 'not_digits'
        WHEN length({barcode}) NOT IN (8, 12, 13, 14) THEN 'bad_length'
        WHEN list_sum([(ascii({barcode}[-i]) - 48) * (3 - i % 2 * 2)
            FOR i IN range(1, length({barcode}) + 1)]) % 10 != 0 THEN 'bad_check'
        ELSE 'valid' END"""


def rollup(source_sql: str) -> str:
    """Build a SELECT that aggregates observations to one row per barcode, chain and day."""
    return f"""SELECT barcode, chain AS store, price_date,
        round(min(current_price), 2)::DECIMAL(12,2) AS min_price,
        round(max(current_price), 2)::DECIMAL(12,2) AS max_price,
        (((sum(current_price) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))::DECIMAL(12,0)
            * 0.01 AS current_price,
        round(min(regular_price), 2)::DECIMAL(12,2) AS regular_price,
        round(min(sale_price), 2)::DECIMAL(12,2) AS sale_price,
        bool_or(is_on_sale) AS is_on_sale, count(*) AS locations_count
    FROM {source_sql} GROUP BY barcode, chain, price_date"""


def _clean_text(column: str) -> str:
    return f"nullif({trim_whitespace(column)}, '') AS {column}"


# `lines` holds cleaned, deduplicated rows; `observations` holds those with a barcode and a price.
WITH_LINES = f"""WITH fields AS (
    SELECT * REPLACE (
        nullif(nullif(regexp_replace(barcode, '{SPACE}', '', 'g'), ''), 'nan') AS barcode,
        {", ".join(map(_clean_text, ("name", "brand", "category", "unit", "quantity")))},
        {digits_only("regular_price")} AS regular_price,
        {digits_only("sale_price")} AS sale_price,
        {digits_only("lowest_30d_price")} AS lowest_30d_price,
        {digits_only("anchor_price")} AS anchor_price)
    FROM (SELECT DISTINCT * FROM price_rows)
), lines AS (
    SELECT *, coalesce(sale_price, regular_price) AS current_price,
        coalesce(sale_price > 0, false) AS is_on_sale
    FROM fields
), observations AS (
    SELECT * FROM lines WHERE barcode IS NOT NULL AND current_price IS NOT NULL
)"""

WITH_SCANS = f"""WITH scans AS (
    SELECT DISTINCT lookup_id, visit_id, asked_at, asked_at::DATE AS price_date,
        regexp_replace(barcode, '{SPACE}', '', 'g') AS barcode
    FROM app_lookups WHERE barcode IS NOT NULL
)"""

WITH_CURRENT_PAGES = """WITH RECURSIVE current_pages AS (
    SELECT * FROM site_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
        AND http_status = 200
)"""
