"""Text cleaning functions that handle all Unicode whitespace, not just the ASCII space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    substring,
    translate,
    upper,
)

# Characters with the Unicode White_Space property, and the equivalent regex.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Croatian letters and the ASCII equivalents printed by point-of-sale systems.
CROATIAN_LETTERS = "čćđšž"
ASCII_EQUIVALENTS = "ccdsz"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and convert empty results to null."""
    return null_if_empty(trim_whitespace(text))


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate text to the target column's maximum length, then trim whitespace."""
    return trim_whitespace(substring(text, 1, max_length))


def capitalized(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def extract_distinct_words(text: Column | str) -> Column:
    """Return the sorted, distinct alphanumeric tokens of the lowercased text."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(words))


def strip_accents(text: Column | str) -> Column:
    """Lowercase the text and convert Croatian letters, precomposed or decomposed, to ASCII."""
    without_combining_marks = regexp_replace(lower(text), r"\p{M}+", "")
    return translate(without_combining_marks, CROATIAN_LETTERS, ASCII_EQUIVALENTS)
