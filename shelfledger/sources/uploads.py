"""Read manually uploaded files by path into the landed table schemas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from shelfledger.functions.file_names import base_name


def _files(
    spark: SparkSession, paths: Sequence[str], uploaded_at: datetime
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .select(
            xxhash64("path").alias("id"),
            base_name("path").alias("file_name"),
            lit(uploaded_at.isoformat()).cast("timestamp_ntz").alias("at"),
            "content",
        )
    )


def read_uploaded_files(
    spark: SparkSession, chain: str, paths: Sequence[str], uploaded_at: datetime
) -> DataFrame:
    """Read one chain's price lists as `price_files` rows. Paths may be files, folders or globs."""
    return (
        _files(spark, paths, uploaded_at)
        .withColumn("chain", lit(chain))
        .selectExpr(
            "id AS file_id",
            "chain",
            "string(NULL) AS site",
            "string(NULL) AS url",
            "file_name",
            "at AS landed_at",
            "content",
        )
    )


def read_uploaded_archives(
    spark: SparkSession, paths: Sequence[str], uploaded_at: datetime
) -> DataFrame:
    """Read multi-chain archives as `master_archives` rows."""
    return _files(spark, paths, uploaded_at).toDF(
        "archive_id", "file_name", "uploaded_at", "content"
    )
