"""Readers for archives with one folder per chain, each holding product, store and price CSVs."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfledger.functions import named
from shelfledger.functions.encodings import decode_utf8_lossy
from shelfledger.sources.delimited_files import with_records
from shelfledger.sources.zip_members import make_chunked_unpacker, extract_zip_members

# The files required in each folder, and the columns read from each.
FOLDER_FILES = {
    "prices.csv": ("store_id", "product_id", "price", "anchor_price", "special_price"),
    "products.csv": (
        "product_id",
        "barcode",
        "name",
        "brand",
        "category",
        "unit",
        "quantity",
    ),
    "stores.csv": ("store_id", "city"),
}

FOLDER = ("archive_id", "folder")

# One file holds the prices of all of a chain's shops, so it is parsed in chunks of about this size.
PART_BYTES = 2 * 2**20


def read_archive_members(
    archives: DataFrame, unpack: tuple[str, ...] = ()
) -> DataFrame:
    """List archive members inside a `folder`, extracting the content of the files in `unpack`.

    An unreadable archive yields one row with a null folder and an `error`.
    """
    unpack_pattern = (
        rf"\A[^/]*/(?:{'|'.join(map(re.escape, unpack))})\Z" if unpack else None
    )
    members = extract_zip_members(
        archives,
        "archive_id",
        lit("/"),
        make_chunked_unpacker(PART_BYTES),
        unpack_pattern,
    )
    return members.selectExpr(
        "*",
        "substring_index(member, '/', 1) AS folder",
        "substr(member, instr(member, '/') + 1) AS file",
    )


def read_archive_lines(
    archives: DataFrame, files: tuple[str, ...] = tuple(FOLDER_FILES)
) -> DataFrame:
    """Parse `files` from every folder into a single DataFrame, so each archive is read only once.

    Columns are matched by name and empty fields become null. `line_no` increases within a member
    but has gaps between chunks. A member or chunk with no lines yields one row with null `line_no`.
    """
    columns = list(
        dict.fromkeys(column for file in files for column in FOLDER_FILES[file])
    )
    decoded_members = read_archive_members(archives, files).withColumns(
        {"text": decode_utf8_lossy(col("content")), "separator": lit(",")}
    )
    passthrough_cols = (
        *FOLDER,
        "file_name",
        "uploaded_at",
        "file",
        "member_no",
        "error",
    )
    positions_sql = ", ".join(
        f"int(array_position(header, '{column}'))" for column in columns
    )
    records = (
        with_records(decoded_members)
        .selectExpr(
            *passthrough_cols, "part_no", "records", f"array({positions_sql}) AS places"
        )
        .selectExpr(
            *passthrough_cols,
            "part_no",
            "places",
            "posexplode_outer(records) AS (place, record)",
        )
    )
    return records.selectExpr(
        *passthrough_cols,
        "shiftleft(bigint(part_no), 32) + place + 1 AS line_no",
        *(
            f"nullif(get(record, places[{index}] - 1), '') AS {column}"
            for index, column in enumerate(columns)
        ),
    )


def select_file_lines(lines: DataFrame, file: str) -> DataFrame:
    """Select the lines and columns for `file` from the output of `read_archive_lines`."""
    return lines.filter(f"file = '{file}' AND line_no IS NOT NULL").select(
        *FOLDER, "uploaded_at", "member_no", "line_no", *FOLDER_FILES[file]
    )


def missing_files_sql() -> str:
    """Build a SQL aggregate over a folder's members or lines that lists its missing files."""
    missing_sql = ", ".join(
        f"if(bool_or(file = '{file}'), NULL, '{file}')" for file in FOLDER_FILES
    )
    return f"array_compact(array({missing_sql}))"


def check_folder_completeness(members: DataFrame) -> DataFrame:
    """Number each archive's folders in name order and report their missing required files."""
    return (
        members.filter("folder IS NOT NULL")
        .groupBy(*FOLDER)
        .agg(*named(missing=missing_files_sql()))
        .selectExpr(
            *FOLDER,
            "row_number() OVER (PARTITION BY archive_id ORDER BY folder) AS folder_no",
            "missing",
            "size(missing) = 0 AS complete",
        )
    )
