"""Build one product record per barcode from the price lists of all chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfledger.functions.barcodes import clean_barcode
from shelfledger.functions.text import clean_text, truncate_text
from shelfledger.operators.picking import (
    first_per_key,
    last_per_key,
    filter_without_pushdown,
)

# Maximum column lengths in the product table, in characters.
MAX_TEXT_LENGTHS = {"name": 300, "brand": 200, "category": 200, "unit": 50}
DESCRIPTION_COLUMNS = tuple(MAX_TEXT_LENGTHS)

IS_PRODUCT = "barcode IS NOT NULL AND name IS NOT NULL"

# Prefer the latest file, then the product's first line within that file.
LATEST_DESCRIPTION_ORDER = ("landed_at", "file_id", "~line_no")


def get_product_candidates(price_rows: DataFrame) -> DataFrame:
    """Return the lines that have a usable barcode and a name.

    Duplicates are kept because they do not affect which line is selected. The other text columns
    are cleaned only after selection.
    """
    lines = price_rows.select(
        "barcode", *DESCRIPTION_COLUMNS, "chain", "file_id", "line_no", "landed_at"
    )
    cleaned = lines.withColumns(
        {"barcode": clean_barcode("barcode"), "name": clean_text("name")}
    )
    return filter_without_pushdown(cleaned, IS_PRODUCT)


def clean_and_truncate_texts(products: DataFrame) -> DataFrame:
    """Clean the text columns and truncate them to the product table's maximum lengths."""
    return products.withColumns(
        {
            name: truncate_text(clean_text(name), length)
            for name, length in MAX_TEXT_LENGTHS.items()
        }
    )


def get_latest_products(
    candidates: DataFrame, order_by: Sequence[str] = LATEST_DESCRIPTION_ORDER
) -> DataFrame:
    """Return each barcode's latest description. All values come from one line, including nulls."""
    return clean_and_truncate_texts(last_per_key(candidates, ["barcode"], order_by))


def get_earliest_products(candidates: DataFrame) -> DataFrame:
    """Return each barcode's earliest description."""
    order_by = ("landed_at", "file_id", "line_no")
    return clean_and_truncate_texts(first_per_key(candidates, ["barcode"], order_by))
