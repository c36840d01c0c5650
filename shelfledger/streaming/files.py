"""Streaming ingestion of raw price files in all supported formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfledger.discovery.availability import get_latest_downloads
from shelfledger.functions.file_names import resolve_price_date
from shelfledger.operators.cleaning import IS_OBSERVATION, TEXT_FIELDS
from shelfledger.operators.days import collect_distinct_dates
from shelfledger.operators.rollup import (
    TOTALS_SCHEMA,
    merge_partial_totals,
    prices_from_totals,
    totals,
)
from shelfledger.sources.price_lists import (
    summarize_document_outcomes,
    file_outcomes,
    read_any,
    without,
)
from shelfledger.storage.scratch import Stage
from shelfledger.storage.table import MicroBatch, TableSpec
from shelfledger.storage.warehouse import Warehouse
from shelfledger.streaming.runner import run_available_now

FILE_TOTALS = TableSpec(
    "file_totals", f"{TOTALS_SCHEMA}, file_id bigint", day_column="price_date"
)

INGESTED_FILES = TableSpec(
    "ingested_files",
    """file_id bigint, chain string, url string, file_name string, landed_at timestamp_ntz,
    price_date date, file_format string, processed bigint, errors bigint, observations bigint,
    status string, message string""",
    day_column="price_date",
)

_FILE_COLUMNS = ("url", "file_name", "landed_at", "price_date")


def ingest_files(
    files_df: DataFrame, warehouse: Warehouse, xml_chains: Sequence[str]
) -> None:
    """Parse and log each incoming file, and upsert its prices into the price table.

    Partial totals are stored per file and barcode. Prices for a chain and day are recomputed from
    them whenever one of its files lands or is superseded by a newer download of the same URL. Each
    file is read only once, and the result does not depend on arrival order.
    """
    file_totals = warehouse.table(FILE_TOTALS)
    file_log = warehouse.table(INGESTED_FILES)

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        unused_cols = (*TEXT_FIELDS, "lowest_30d_price", "anchor_price")
        lines_df = read_any(batch_df, xml_chains, stage=without(unused_cols, stage))
        documents_df = summarize_document_outcomes(
            lines_df, "chain", "file_format", *_FILE_COLUMNS
        )
        new_files_df = stage(file_outcomes(documents_df, *_FILE_COLUMNS))
        file_totals.append(
            totals(lines_df.filter(IS_OBSERVATION), also_by=["file_id"]), batch
        )
        file_log.append(new_files_df, batch)

        affected_df = stage(_find_affected_store_days(file_log.read(), new_files_df))
        days = collect_distinct_dates(affected_df)
        partial_totals_df = file_totals.read(days).join(
            affected_df, ["store", "price_date"], "left_semi"
        )
        superseded_df = stage(
            _find_superseded_files(file_log.read(), file_log.read(days))
        )
        warehouse.prices.upsert(
            prices_from_totals(
                merge_partial_totals(
                    partial_totals_df.join(superseded_df, "file_id", "left_anti")
                )
            ),
            days=days,
            withdrawn=partial_totals_df.join(superseded_df, "file_id", "left_semi"),
            batch=batch,
        )

    stream_df = files_df.drop("site").withColumn(
        "price_date", resolve_price_date("file_name", "landed_at")
    )
    run_available_now(stream_df, warehouse, "files", process_batch)


def _find_affected_store_days(
    file_log_df: DataFrame, new_files_df: DataFrame
) -> DataFrame:
    """Return the distinct (store, day) pairs of new files and of all downloads of their URLs."""
    columns = ("chain AS store", "price_date")
    same_url_df = file_log_df.join(new_files_df, "url", "left_semi")
    return (
        same_url_df.selectExpr(*columns)
        .union(new_files_df.selectExpr(*columns))
        .distinct()
    )


def _find_superseded_files(
    file_log_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the IDs of candidate files whose URL has a newer download anywhere in the log."""
    downloads_df = file_log_df.select("url", "landed_at", "file_id").join(
        candidates_df, "url", "left_semi"
    )
    latest_df = get_latest_downloads(downloads_df)
    return (
        candidates_df.filter("url IS NOT NULL")
        .join(latest_df, "file_id", "left_anti")
        .select("file_id")
    )
