"""Clean raw price lines into observations.

An observation is a cleaned line with a valid barcode and a current price.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from shelfledger.functions import named
from shelfledger.functions.barcodes import clean_barcode
from shelfledger.functions.prices import (
    digits_only,
    first_number,
    keep_minus,
    plain_number,
)
from shelfledger.functions.text import clean_text
from shelfledger.operators.picking import filter_without_pushdown

LINE_KEY = ("file_id", "line_no")
TEXT_FIELDS = ("name", "brand", "category", "unit", "quantity")
PRICE_FIELDS = ("regular_price", "sale_price", "lowest_30d_price", "anchor_price")
CLEAN_FIELDS = ("barcode", *TEXT_FIELDS, *PRICE_FIELDS, "current_price", "is_on_sale")

IS_OBSERVATION = "barcode IS NOT NULL AND current_price IS NOT NULL"

# Bitmap of line numbers, with one long per file and 64-line block. Duplicates set the same bit.
LINE_BLOCK = "shiftright(line_no, 6)"
LINE_BIT = "shiftleft(1L, line_no & 63)"

# A function that parses a raw column, such as `digits_only` or `clean_barcode`.
CleaningRule = Callable[[Column | str], Column]


@lru_cache(maxsize=256)
def _apply_rule_cached(rule: CleaningRule, name: str) -> Column:
    """Apply `rule` to a column and cache the expression, as building it takes many JVM calls."""
    return rule(name)


def clean_standard_fields(
    lines: DataFrame,
    price_rule: CleaningRule = digits_only,
    barcode: CleaningRule = clean_barcode,
    zero_sale_is_price: bool = True,
) -> DataFrame:
    """Clean whichever standard fields are present, without dropping any rows.

    Also adds `current_price` (the effective price) and `is_on_sale` if the price columns exist.
    A zero sale price does not count as a sale, but is still used as the current price unless
    `zero_sale_is_price` is false.
    """
    rules = {"barcode": barcode}
    rules.update(dict.fromkeys(TEXT_FIELDS, clean_text))
    rules.update(dict.fromkeys(PRICE_FIELDS, price_rule))
    columns = lines.columns
    cleaned = {
        name: _apply_rule_cached(rules[name], name) for name in columns if name in rules
    }
    lines = lines.withColumns(cleaned)
    derived = {}
    if "sale_price" in columns:
        if "regular_price" in columns:
            sale_price_sql = (
                "sale_price" if zero_sale_is_price else "nullif(sale_price, 0)"
            )
            derived["current_price"] = f"coalesce({sale_price_sql}, regular_price)"
        derived["is_on_sale"] = "coalesce(sale_price > 0, false)"
    return lines.select("*", *named(**derived))


def deduplicate_lines(price_rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate raw lines, returning the line key and the given columns.

    Rows with the same key are exact duplicates, so comparing only the selected columns is enough.
    This reduces shuffle size and allows hash aggregation where `dropDuplicates` would sort. The
    shuffle is by line, so skew in files, chains or barcodes does not unbalance the partitions.
    """
    return price_rows.selectExpr(*dict.fromkeys((*LINE_KEY, *columns))).distinct()


def observations(price_rows: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated observations with their key, barcode, prices and the given columns."""
    lines = deduplicate_lines(
        price_rows, "barcode", "regular_price", "sale_price", *columns
    )
    return filter_without_pushdown(clean_standard_fields(lines), IS_OBSERVATION)


def get_observations_with_duplicates(price_rows: DataFrame, *columns: str) -> DataFrame:
    """Return observations without the deduplication shuffle, for when duplicates do not matter."""
    lines = price_rows.selectExpr("barcode", "regular_price", "sale_price", *columns)
    return filter_without_pushdown(clean_standard_fields(lines), IS_OBSERVATION)


def get_rejected_lines(price_rows: DataFrame) -> DataFrame:
    """Return lines missing a barcode, price or name, with the first reason and the raw values."""
    fields = ("barcode", "name", "regular_price", "sale_price")
    raw = {f"raw_{name}": name for name in fields}
    validated = clean_standard_fields(
        price_rows.select(*LINE_KEY, "chain", *fields, *named(**raw))
    ).selectExpr(
        *LINE_KEY,
        "chain",
        """CASE WHEN barcode IS NULL THEN 'no_barcode' WHEN current_price IS NULL THEN 'no_price'
           WHEN name IS NULL THEN 'no_name' END AS reason""",
        *raw,
    )
    return filter_without_pushdown(validated, "reason IS NOT NULL").distinct()


def compare_price_parsers(price_rows: DataFrame) -> DataFrame:
    """Return each distinct price string with its occurrence count and every parser's result."""
    text_counts = (
        deduplicate_lines(price_rows, *PRICE_FIELDS)
        .select(explode(array(*PRICE_FIELDS)).alias("price_text"))
        .filter("price_text IS NOT NULL")
        .groupBy("price_text")
        .agg(*named(occurrences="count(*)"))
    )
    parsers = (digits_only, keep_minus, first_number, plain_number)
    return text_counts.withColumns(
        {parser.__name__: parser("price_text") for parser in parsers}
    )
