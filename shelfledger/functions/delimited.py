"""Parse delimited text whose separator varies by row.

Spark's CSV reader takes one separator and one encoding per read, which would require a plan for
each combination. These expressions take the separator as a column, so all files share one scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shelfledger.functions import map_lookup

# Supported separators, in order of precedence for breaking ties.
SEPARATORS = {"semicolon": ";", "tab": "\t", "comma": ","}

# In these patterns, ~ is a placeholder for the separator. Possessive quantifiers keep matching
# linear in time and avoid stack growth, regardless of field length.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^~\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_IN_QUOTES}"?)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_IN_QUOTES}"|(?!")){_UNQUOTED}'
_RECORD = rf"({_FIELD}(?:~{_FIELD})*+)(?:\r?\n|\z)"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:~{_CLOSED_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_IN_QUOTES})"?(.*)'


def _with_separator(pattern: str, separator: Column | str) -> Column:
    """Substitute the escaped separator into the pattern. It may be any symbol, but not a letter."""
    return replace(lit(pattern.replace("~", r"\~")), lit("~"), separator)


def detect_separator(text: Column | str) -> Column:
    """Return the most frequent separator in the first line."""
    first_line = substring_index(text, "\n", 1)
    separator_counts = [
        struct(
            regexp_count(first_line, lit(separator)).alias("times"),
            lit(-index).alias("precedence"),
            lit(separator).alias("separator"),
        )
        for index, separator in enumerate(SEPARATORS.values())
    ]
    return greatest(*separator_counts)["separator"]


def separator_name(separator: Column | str) -> Column:
    """Map a separator character to 'semicolon', 'tab' or 'comma'."""
    return map_lookup(separator, {char: name for name, char in SEPARATORS.items()})


def strip_leading_spaces(text: Column | str, separator: Column | str) -> Column:
    """Strip leading spaces from each field, preserving spaces inside quotes."""
    pattern = _with_separator(rf" *+({_FIELD}(?:~|\r?\n|\z))", separator)
    return regexp_replace(text, pattern, lit("$1"))


def split_records(text: Column, separator: Column | str) -> Column:
    """Split text into records at LF or CRLF outside quotes, skipping empty lines."""
    records = when(
        text.contains('"'),
        regexp_extract_all(text, _with_separator(_RECORD, separator), 1),
    ).otherwise(split(replace(text, lit("\r\n"), lit("\n")), "\n"))
    return array_remove(records, "")


def has_unclosed_quote(records: Column | str, separator: Column | str) -> Column:
    """Check for an unterminated quoted field, which can only occur in the last record."""
    last_record = coalesce(try_element_at(records, lit(-1)), lit(""))
    return ~rlike(last_record, _with_separator(_CLOSED_RECORD, separator))


def field_pattern(separator: Column | str) -> Column:
    """Build the regex for `split_fields`. Compute it once per text rather than per record."""
    return _with_separator(f"~({_FIELD})", separator)


def _unquote_field(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_fields(record: Column, separator: Column, pattern: Column | str) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(separator, record), pattern, 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, concat(lit("\\"), separator))
    )
