"""Preview and profile price list files as a dry run before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from shelfledger.functions import named
from shelfledger.functions.barcodes import clean_barcode
from shelfledger.operators.cleaning import (
    LINE_BIT,
    LINE_BLOCK,
    LINE_KEY,
    clean_standard_fields,
)

PREVIEW_LINES = 5
PREVIEW_FIELDS = (
    "name",
    "brand",
    "barcode",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
    "category",
)


def get_first_lines(lines: DataFrame, limit: int = PREVIEW_LINES) -> DataFrame:
    """Return the first `limit` lines of each file, deduplicated.

    Spark applies the rank limit before the shuffle, so only the leading lines are shuffled.
    Limiting within each input split first means a file's task receives at most `limit` lines per
    split, regardless of file size or duplicate deliveries.
    """

    def limit_per_group(df: DataFrame, partition_by: str) -> DataFrame:
        rank = expr(f"dense_rank() OVER (PARTITION BY {partition_by} ORDER BY line_no)")
        return (
            df.withColumn("place", rank)
            .filter(f"place <= {limit}")
            .drop("place")
            .distinct()
        )

    per_split = limit_per_group(
        lines.withColumn("split", spark_partition_id()), "file_id, split"
    )
    return limit_per_group(per_split.drop("split"), "file_id")


def preview_files(price_rows: DataFrame) -> DataFrame:
    """Return each file's first lines with a usable barcode, cleaning only those lines."""
    available_columns = [name for name in PREVIEW_FIELDS if name in price_rows.columns]
    usable_rows = price_rows.filter(clean_barcode("barcode").isNotNull()).select(
        *LINE_KEY, *available_columns
    )
    return clean_standard_fields(get_first_lines(usable_rows)).select(
        *LINE_KEY, *PREVIEW_FIELDS
    )


def profile_files(clean_lines: DataFrame) -> DataFrame:
    """Count each file's cleaned lines: total, on sale, and with or without a barcode.

    Lines are counted with bitmaps, so duplicates count once without a deduplication shuffle.
    """

    def count_lines_sql(condition: str) -> str:
        return f"bit_count(bit_or(if({condition}, {LINE_BIT}, 0L)))"

    block_counts = clean_lines.groupBy(
        "file_id", "chain", *named(block=LINE_BLOCK)
    ).agg(
        *named(
            total_rows=count_lines_sql("true"),
            on_sale=count_lines_sql("is_on_sale"),
            with_barcode=count_lines_sql("barcode IS NOT NULL"),
        )
    )
    barcodes = clean_lines.select("file_id", "chain", "barcode").distinct()
    return (
        block_counts.unionByName(barcodes, allowMissingColumns=True)
        .groupBy("file_id", "chain")
        .agg(
            *named(
                total_rows="sum(total_rows)",
                on_sale="sum(on_sale)",
                with_barcode="sum(with_barcode)",
                missing_barcode="sum(total_rows - with_barcode)",
                distinct_barcodes="count(barcode)",
            )
        )
    )
