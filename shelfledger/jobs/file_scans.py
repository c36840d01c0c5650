"""Scan landed files once to extract observations and log each file's outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, isnull, struct, when

from shelfledger.functions.file_names import (
    file_location,
    resolve_price_date,
    strip_date_and_extension,
)
from shelfledger.operators.cleaning import CLEAN_FIELDS, IS_OBSERVATION
from shelfledger.operators.picking import last_per_key
from shelfledger.sources import price_lists
from shelfledger.storage.scratch import Stage, materialize, staging
from shelfledger.storage.warehouse import Warehouse


def log_and_extract_observations(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write `document_log` for the parsed lines and return their observations.

    The log records each document's failure reason and missing standard fields.
    """
    warehouse.save(
        "document_log",
        price_lists.summarize_document_outcomes(lines, "chain", "file_name"),
    )
    return lines.filter(IS_OBSERVATION).select(
        "file_id", "line_no", "chain", *CLEAN_FIELDS
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Keep the latest file per URL or, for uploads, per chain, file name and price date."""
    upload_key = struct(
        "chain", "file_name", resolve_price_date("file_name", "landed_at")
    )
    file_versions = files.select(
        "url", when(isnull("url"), upload_key).alias("upload"), "landed_at", "file_id"
    )
    latest = last_per_key(file_versions, ["url", "upload"], ["landed_at", "file_id"])
    return files.join(latest.select("file_id"), "file_id", "left_semi")


def read_lines_with_location(
    files: DataFrame, xml_chains: Sequence[str], stage: Stage = materialize
) -> DataFrame:
    """Read lines from files of any format, adding `price_date`, `shop` and `location`.

    `shop` combines the site with the full price list name, minus its date and extension.
    `location` is a short label and is not necessarily unique across shops.
    """
    document_name = coalesce("member", "file_name")
    derived_columns = {
        "shop": concat_ws("/", "site", strip_date_and_extension(document_name)),
        "location": file_location(document_name),
        "price_date": resolve_price_date("file_name", "landed_at"),
    }
    return price_lists.read_any(
        files.drop("url"), xml_chains, stage=stage, per_document=derived_columns
    )


def scan_files(
    files: DataFrame, warehouse: Warehouse, xml_chains: Sequence[str]
) -> DataFrame:
    """Load files of any format into the `observations` table, then write and return `file_log`.

    Detailed outcomes, including one per archive member, are written to `document_log`.
    """
    lineage_columns = (
        "file_id",
        "member_no",
        "line_no",
        "chain",
        "location",
        "price_date",
    )
    with staging(warehouse.spark) as stage:
        lines = read_lines_with_location(files, xml_chains, stage)
        warehouse.save(
            "observations",
            lines.filter(IS_OBSERVATION).select(*lineage_columns, *CLEAN_FIELDS),
        )
        outcomes = price_lists.summarize_document_outcomes(
            lines, "chain", "file_name", "file_format"
        )
        document_log = warehouse.save("document_log", outcomes)
    return warehouse.save("file_log", price_lists.file_outcomes(document_log))
