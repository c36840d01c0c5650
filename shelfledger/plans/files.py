"""Queries that inspect and parse landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from shelfledger.functions.file_names import file_date, file_location
from shelfledger.jobs import file_scans
from shelfledger.jobs.uploads import DECLARED_FORMATS
from shelfledger.operators.cleaning import IS_OBSERVATION, TEXT_FIELDS
from shelfledger.operators.comparison import compare_across_locations
from shelfledger.plans import sql_parts as sql
from shelfledger.sources import delimited_files, price_lists
from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse

_NON_OFFER_FIELDS = (*TEXT_FIELDS, "lowest_30d_price", "anchor_price")


def _files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    files = Tables(spark, data_dir).spread("price_files").drop("site", "url")
    return price_lists.filter_by_format(files, file_format)


def file_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, delimiter, field count and record count of each delimited file.

    Check this first when a price list fails to load. Files without a .zip or .xml extension are
    treated as delimited, regardless of content.
    """
    return delimited_files.detect_file_dialects(_files(spark, data_dir, "csv"))


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each delimited file to the ten standard fields.

    Returns ten rows per file, with a null `header` for missing fields. Fields are matched in a
    fixed order to the leftmost unassigned header containing one of their hints, so column order
    can matter.
    """
    return delimited_files.map_headers(_files(spark, data_dir, "csv"))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the encodings, delimiters and headers each chain has used, to detect schema drift.

    Returns one row per chain and layout, with its files, first and last landing, and missing
    standard fields.
    """
    return delimited_files.summarize_header_layouts(_files(spark, data_dir, "csv"))


def csv_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price observations from delimited files with any encoding, delimiter and header.

    A file yields no rows if it has no barcode column, an unclosed quote or a record longer than its
    header. Failure reasons and every file's missing fields are written to `document_log`.
    """
    lines = price_lists.read_delimited(_files(spark, data_dir, "csv"))
    return file_scans.log_and_extract_observations(lines, Warehouse.scratch(spark))


def xml_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price observations from nested and flat XML files.

    Tags vary by chain, so each field uses its first non-empty candidate tag. A file that is
    malformed or has no items yields no rows, and the reason is written to `document_log`.
    """
    lines = price_lists.read_xml(_files(spark, data_dir, "xml"))
    return file_scans.log_and_extract_observations(lines, Warehouse.scratch(spark))


def untyped_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw cells with their original headers for chains without a declared schema.

    Useful for inspecting a new chain before declaring its dialect. Values are not trimmed or cast,
    and empty cells are omitted.
    """
    files = _files(spark, data_dir, "csv").filter(~col("chain").isin(*DECLARED_FORMATS))
    files_with_metadata = files.selectExpr(
        "file_id", "chain AS store", "date(landed_at) AS ingested_date", "content"
    )
    return delimited_files.extract_raw_cells(files_with_metadata).select(
        "file_id", "line_no", "column_no", "header", "cell", "store", "ingested_date"
    )


def zip_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse outcome of each selected ZIP member; an unreadable archive is member 0.

    XML members are selected for chains that publish XML, and CSV members for all other chains.
    A failed member does not affect the rest of the archive.
    """
    tables = Tables(spark, data_dir)
    archives = price_lists.filter_by_format(tables["price_files"], "zip").drop(
        "site", "url"
    )
    lines = price_lists.read_any(
        archives.withColumn("file_format", lit("zip")),
        tables.xml_chains,
        stage=price_lists.without(_NON_OFFER_FIELDS),
    )
    return (
        price_lists.summarize_document_outcomes(lines)
        .filter("member_no > 0 OR error IS NOT NULL")
        .withColumn("failed", isnotnull("error"))
        .select(
            "file_id", "member_no", "member", "size_bytes", "failed", "observations"
        )
    )


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into one observations table and return the file log.

    Returns one row per file, reporting the documents `processed` and those with `errors`. The file
    extension determines which parser is used.
    """
    tables = Tables(spark, data_dir)
    return file_scans.scan_files(
        tables["price_files"], Warehouse.scratch(spark), tables.xml_chains
    )


def location_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's cheapest and most expensive store per chain and day from landed files.

    The chain-wide mean hides these differences. Store locations are parsed from file or archive
    member names. A corrected price list fully replaces the earlier version. Zero prices and loose
    goods are excluded.
    """
    tables = Tables(spark, data_dir)
    files = file_scans.get_latest_files(tables["price_files"])
    lines = file_scans.read_lines_with_location(
        files, tables.xml_chains, price_lists.without(_NON_OFFER_FIELDS)
    )
    return compare_across_locations(lines.filter(IS_OBSERVATION))


def file_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store location and date from each landed file's name.

    File contents rarely include either. `file_date` is null if the name contains no valid date.
    """
    return Tables(spark, data_dir)["price_files"].select(
        "file_id",
        file_location("file_name").alias("location"),
        file_date("file_name").alias("file_date"),
    )


def _date_sql(pattern: str, date_format: str) -> str:
    date_text = rf"regexp_extract(file_name, '(?:^|\D)({pattern})(?:\D|$)', 1)"
    parsed_date = f"try_strptime({date_text}, '{date_format}')"
    return f"if(year({parsed_date}) BETWEEN 2000 AND 2099, {parsed_date}::DATE, NULL)"


FILE_NAME_FIELDS_SQL = rf"""WITH texts AS (
    SELECT file_id, file_name,
        trim(regexp_extract(file_name, '[^/]*$')
            .regexp_replace('\.[^.]*$', '')
            .regexp_replace('(?s)\d{{4}}[-_]\d\d[-_]\d\d.*', '')
            .regexp_replace('(?s)\d{{8}}.*', '')
            .regexp_replace('\d{{5,}}', '', 'g')
            .regexp_replace('(?:[-_]|{sql.SPACE})+', ' ', 'g')) AS text,
        [upper(w[1]) || lower(w[2:]) FOR w IN string_split(text, ' ') IF length(w) > 2] AS words
    FROM price_files
)
SELECT file_id,
    if(len(words) > 0, array_to_string(words[greatest(len(words) - 3, 1):], ' '), text[:60])
        AS location,
    coalesce(
        {_date_sql(r"\d{4}-\d\d-\d\d", "%Y-%m-%d")},
        {_date_sql(r"\d\d_\d\d_\d{4}", "%d_%m_%Y")},
        {_date_sql(r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y")},
        {_date_sql(r"\d{8}", "%Y%m%d")},
        {_date_sql(r"\d{8}", "%d%m%Y")}) AS file_date
FROM texts"""
