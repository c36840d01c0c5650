"""Detect the encoding and separator of raw delimited files and parse their headers and cells."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, posexplode, transform

from shelfledger.functions import typed_literal, delimited, named
from shelfledger.functions.encodings import decoded, detect_encoding
from shelfledger.functions.headers import (
    STANDARD_FIELDS,
    find_missing_fields,
    places_by_hints,
    trimmed_header,
)

HAS_EXTRA_FIELDS = "exists(records, record -> size(record) > size(header))"


@cache
def _build_split_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the column expressions that split text into raw records, and records into fields."""
    separator = col("separator")

    def parse_record(record: Column) -> Column:
        return delimited.split_fields(record, separator, "field_pattern")

    raw_cols = {
        "written": delimited.split_records(col("text"), separator),
        "field_pattern": delimited.field_pattern(separator),
    }
    parsed_cols = {
        "unclosed": delimited.has_unclosed_quote("written", separator),
        "header": coalesce(parse_record(get("written", 0)), array()),
        "records": transform(
            expr("slice(written, 2, greatest(size(written), 0))"), parse_record
        ),
    }
    return raw_cols, parsed_cols


def with_records(df: DataFrame) -> DataFrame:
    """Parse each row's `text` into a `header` and data `records` using its `separator`.

    `unclosed` flags an unterminated quote.
    """
    raw_cols, parsed_cols = _build_split_columns()
    return df.withColumns(raw_cols).withColumns(parsed_cols).drop("text", *raw_cols)


def parse_delimited_files(
    files: DataFrame,
    separator: Column | None = None,
    cleaned_text: Column | None = None,
) -> DataFrame:
    """Decode each file's `content` using its detected `encoding` and parse it via `with_records`.

    `separator` may reference the decoded `text`. By default it is sniffed from the first line.
    `cleaned_text`, if given, is parsed instead and may reference both `text` and `separator`.
    """
    content = col("content")
    if separator is None:
        separator = delimited.detect_separator("text")
    decoded_files = (
        files.withColumn("encoding", detect_encoding(content))
        .withColumn("text", decoded(content, col("encoding")))
        .withColumn("separator", separator)
        .drop("content")
    )
    return with_records(
        decoded_files
        if cleaned_text is None
        else decoded_files.withColumn("text", cleaned_text)
    )


def detect_file_dialects(files: DataFrame) -> DataFrame:
    """Return each file's encoding, separator, header field count and record count."""
    return parse_delimited_files(files).select(
        "file_id",
        "chain",
        "encoding",
        delimited.separator_name("separator").alias("separator"),
        *named(header_fields="size(header)", records="bigint(size(records))"),
    )


def map_headers(files: DataFrame) -> DataFrame:
    """Map each standard field to its matching header in each file, if there is one."""
    headers = parse_delimited_files(files).select(
        "file_id", trimmed_header("header").alias("headers")
    )
    positions = headers.select(
        "*", posexplode(places_by_hints("headers")).alias("index", "place")
    )
    return positions.select(
        "file_id",
        get(typed_literal(list(STANDARD_FIELDS), "array<string>"), "index").alias(
            "field"
        ),
        *named(header="get(headers, place - 1)", column_no="nullif(place, 0)"),
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Summarize each chain's file layouts, when they landed, and their missing standard fields.

    A new or rare layout is the first sign of schema drift in a chain's export.
    """
    return (
        parse_delimited_files(files)
        .select(
            "chain",
            "encoding",
            delimited.separator_name("separator").alias("separator"),
            trimmed_header("header").alias("header"),
            "landed_at",
        )
        .groupBy("chain", "encoding", "separator", "header")
        .agg(
            *named(
                files="count(*)",
                first_landed="min(landed_at)",
                last_landed="max(landed_at)",
            )
        )
        .withColumn("places", places_by_hints("header"))
        .withColumn("missing_fields", find_missing_fields("places"))
        .drop("places")
    )


def extract_raw_cells(files: DataFrame) -> DataFrame:
    """Return the raw value and header of every non-empty cell in each well-formed file."""
    passthrough_cols = [name for name in files.columns if name != "content"]
    # Zip cells with headers before exploding, to avoid copying the header array to every row.
    zipped_cells_sql = "transform(records, cell -> arrays_zip(header, cell))"
    records = parse_delimited_files(files).selectExpr(
        *passthrough_cols,
        f"posexplode(if(unclosed OR {HAS_EXTRA_FIELDS}, NULL, {zipped_cells_sql})) AS (line, cells)",
    )
    return (
        records.selectExpr(
            *passthrough_cols, "line", "posexplode_outer(cells) AS (place, pair)"
        )
        .filter("pair.cell != ''")
        .selectExpr(
            *passthrough_cols, "line + 1 AS line_no", "place + 1 AS column_no", "pair.*"
        )
    )
