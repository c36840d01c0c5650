"""Parse amounts from source text and round them, without floating-point arithmetic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    when,
)

from shelfledger.functions.text import trim_whitespace

AMOUNT = "decimal(18,4)"
MONEY = "decimal(12,2)"

# Values at or above this limit are misplaced barcodes, not prices.
AMOUNT_LIMIT = 10**9

# Matches a whole string that is a decimal number with magnitude below AMOUNT_LIMIT.
_NUMBER = r"\A[-+]?(?:0*[0-9]{1,9}(?:\.[0-9]*)?|\.[0-9]+)\z"

# Fast path: nearly all values match this format and skip cleaning, which dominates parsing cost.
_ORDINARY_NUMBER = r"\A[0-9]{1,9}(?:[.,][0-9]+)?\z"

# Matches a number embedded in text. The sign is captured only if there is a fractional part.
_EMBEDDED_NUMBER = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"


def normalize_decimal_separator(text: Column | str) -> Column:
    """Replace every comma with a dot."""
    return replace(text, lit(","), lit("."))


def _parse_amount_lenient(
    text: Column | str, clean_fn: Callable[[Column], Column]
) -> Column:
    normalized = normalize_decimal_separator(text)
    cleaned = clean_fn(normalized)
    # Validating with a regex first is much cheaper than a failed cast on every malformed value.
    return (
        when(rlike(text, lit(_ORDINARY_NUMBER)), normalized)
        .when(rlike(cleaned, lit(_NUMBER)), cleaned)
        .cast(AMOUNT)
    )


def digits_only(text: Column | str) -> Column:
    """Parse an amount from its digits and decimal separator only: '1,99 €' becomes 1.99.

    This is the standard parser. Two separators, as in '1.234,50', are ambiguous and yield null.
    """
    return _parse_amount_lenient(
        text, lambda normalized: regexp_replace(normalized, "[^0-9.]+", "")
    )


def keep_minus(text: Column | str) -> Column:
    """Parse like `digits_only`, but preserve the minus sign: '-3,5' becomes -3.5."""
    return _parse_amount_lenient(
        text, lambda normalized: regexp_replace(normalized, "[^0-9.-]+", "")
    )


def first_number(text: Column | str) -> Column:
    """Parse the first number found in the text: 'od 2,50 do 3' becomes 2.5."""
    return _parse_amount_lenient(
        text, lambda normalized: regexp_extract(normalized, _EMBEDDED_NUMBER, 0)
    )


def plain_number(text: Column | str) -> Column:
    """Parse strictly: return null unless the trimmed text is a number in dot-decimal notation."""
    return regexp_substr(trim_whitespace(text), lit(_NUMBER)).cast(AMOUNT)


def grouped_number(text: Column | str) -> Column:
    """Parse like `digits_only`, with dots as thousands separators: '1.234,50' becomes 1234.5."""
    return digits_only(
        regexp_replace(text, r"(?<=[0-9])\.(?=[0-9]{3}(?:\.[0-9]{3})*,)", "")
    )


def round_to_cents_sql(amount: str) -> str:
    """Build SQL that rounds an amount to cents, with ties rounded away from zero."""
    return f"CAST({amount} AS {MONEY})"


def mean_cents_sql(total: str, count: str) -> str:
    """Build SQL that rounds the exact value of `total / count` to cents without double rounding."""
    whole_cents = f"(abs({total}) * 200 + {count}) div (2 * nullif({count}, 0))"
    return round_to_cents_sql(f"{whole_cents} * if({total} < 0, -0.01, 0.01)")
