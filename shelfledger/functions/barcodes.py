"""Barcode cleaning and validation. Barcodes are kept as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rlike,
    split,
    substring_index,
    transform,
    when,
)

from shelfledger.functions import as_column
from shelfledger.functions.text import SPACE, null_if_empty, trim_whitespace

# The missing-value marker that spreadsheet exports write for empty cells.
EMPTY_CELL = "nan"

# Digit counts of GTIN-8, UPC-A, EAN-13 and GTIN-14.
GTIN_LENGTHS = (8, 12, 13, 14)


def _null_if_missing(text: Column) -> Column:
    return nullif(null_if_empty(text), lit(EMPTY_CELL))


def clean_barcode(text: Column | str) -> Column:
    """Remove all whitespace from a barcode, returning null if the result is empty or 'nan'."""
    text = as_column(text)
    # Fast path: nearly all barcodes are plain digits, and matching is far cheaper than replacing.
    return when(text.rlike(r"\A[0-9]+\z"), text).otherwise(
        _null_if_missing(remove_whitespace(text))
    )


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return regexp_replace(text, f"{SPACE}+", "")


def filled_cell(text: Column | str) -> Column:
    """Trim a cell, returning null if it is empty or 'nan'. Internal whitespace is preserved."""
    return _null_if_missing(trim_whitespace(text))


def clean_float_barcode(text: Column | str) -> Column:
    """Strip the decimals from a float-formatted barcode ('385.0'), returning null if missing."""
    return filled_cell(substring_index(text, ".", 1))


def significant_digits(barcode: Column | str) -> Column:
    """Normalise a barcode to the digits of its numeric value: '0385' and '385.0' give '385'."""
    return null_if_empty(regexp_extract(barcode, r"\A0*+([0-9]+)(?:\.0+)?\z", 1))


def classify_barcode(barcode: Column | str) -> Column:
    """Return 'valid' for a well-formed GTIN, else 'not_digits', 'bad_length' or 'bad_check'."""
    digits = split(reverse(barcode), "")
    weighted = transform(
        digits, lambda digit, index: digit.cast("int") * (1 + index % 2 * 2)
    )
    checksum = aggregate(weighted, lit(0), lambda acc, x: acc + x)
    return (
        when(rlike(barcode, lit("[^0-9]")), "not_digits")
        .when(~length(barcode).isin(*GTIN_LENGTHS), "bad_length")
        .when(checksum % 10 != 0, "bad_check")
        .otherwise("valid")
    )
