"""Parse the format, shop location and date from file names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    substring,
    substring_index,
    to_date,
    transform,
    trim,
    when,
)

from shelfledger.functions.text import SPACE, capitalized, null_if_empty

# Date formats that chains use in file names, in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd_MM_yyyy", "dd.MM.yyyy", "yyyyMMdd", "ddMMyyyy")

LOCATION_WORDS = 4
SHORT_WORD_LENGTH = 2
FALLBACK_LOCATION_LENGTH = 60


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_format(file_name: Column | str) -> Column:
    """Infer 'zip' or 'xml' from the file extension (case-insensitive), defaulting to 'csv'."""
    return (
        when(rlike(file_name, lit(r"(?i)\.zip\z")), "zip")
        .when(rlike(file_name, lit(r"(?i)\.xml\z")), "xml")
        .otherwise("csv")
    )


def _extract_date_with_format(file_name: Column | str, date_format: str) -> Column:
    pattern = re.sub(
        "yyyy|MM|dd",
        lambda match: f"(?<{match[0]}>[0-9]{{{len(match[0])}}})",
        re.escape(date_format),
    )
    raw_date = regexp_extract(file_name, f"(?<![0-9]){pattern}(?![0-9])", 0)
    iso_date = regexp_replace(raw_date, pattern, "${yyyy}-${MM}-${dd}")
    return regexp_substr(iso_date, lit("^20.*")).try_cast("date")


def file_date(file_name: Column | str) -> Column:
    """Parse the file name's date with the first format that yields a valid 20xx date, else null."""
    return coalesce(
        *(_extract_date_with_format(file_name, fmt) for fmt in DATE_FORMATS)
    )


def resolve_price_date(file_name: Column | str, landed_at: Column | str) -> Column:
    """Return a price list's effective date from its file name, falling back to the landing date."""
    return coalesce(file_date(file_name), to_date(landed_at))


def strip_date_and_extension(file_name: Column | str) -> Column:
    """Remove the extension and any date-like substrings from the file name."""
    date_pattern = "|".join(
        re.sub("[yMd]", "[0-9]", re.escape(fmt)) for fmt in DATE_FORMATS
    )
    return regexp_replace(
        file_name, rf"(?<![0-9])(?:{date_pattern})(?![0-9])|\.[A-Za-z]+\z", ""
    )


def file_location(file_name: Column | str) -> Column:
    """Extract the shop location: the name's last words before the date, excluding long numbers."""
    text = base_name(file_name)
    for noise_pattern in (
        r"\.[^.]*\z",
        r"(?s)[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}.*",
        r"(?s)[0-9]{8}.*|[0-9]{5,}",
    ):
        text = regexp_replace(text, noise_pattern, "")
    text = trim(regexp_replace(text, f"[-_{SPACE}]+", " "))
    words = regexp_extract_all(text, lit(f"[^ ]{{{SHORT_WORD_LENGTH + 1},}}"), 0)
    capitalized_text = array_join(transform(words, capitalized), " ")
    location = substring_index(capitalized_text, " ", -LOCATION_WORDS)
    return coalesce(
        null_if_empty(location), substring(text, 1, FALLBACK_LOCATION_LENGTH)
    )


def city_slug(shop_label: Column | str) -> Column:
    """Extract the city from a 'City - Kind Street 12' label as the slug used in file names."""
    city = replace(substring_index(shop_label, " - ", 1), lit(" "), lit("-"))
    return regexp_replace(city, r"[^\p{L}\p{N}_-]+", "")
