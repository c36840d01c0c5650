"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Writing to Parquet protects against executor loss, truncates the lineage, and gives the planner
accurate size statistics, so a result is broadcast only if it is below the session's threshold.
"""

import atexit
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfledger.storage.files import OwnedFolder

Stage = Callable[[DataFrame], DataFrame]

_scratch_root: ContextVar[str | None] = ContextVar("own_root", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Where that is unset, it is a new one under `spark.sql.warehouse.dir` until the process ends.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    return folder.rstrip("/") if folder else _create_temp_warehouse_folder(context)


@cache
def _create_temp_warehouse_folder(context: SparkContext) -> str:
    spark = SparkSession.active()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = OwnedFolder(
        spark, f"{warehouse_dir}/scratch-{context.applicationId}-{uuid.uuid4().hex}"
    )

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            folder.remove()

    return folder.path


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    root = _scratch_root.get() or f"{get_shared_folder(spark)}/shelfledger"
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Write all scratch data in this context to a dedicated folder that is deleted on exit.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    folder = OwnedFolder(spark, new_scratch_path(spark, "run"))
    token = _scratch_root.set(folder.path)
    try:
        yield
    finally:
        _scratch_root.reset(token)
        folder.remove()


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back. Files are cleaned up only under `own_scratch`."""
    spark = rows.sparkSession
    return _materialize_to_parquet(spark, rows, new_scratch_path(spark, "result"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "staging"))
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{folder.path}/{uuid.uuid4().hex}"
        )
    finally:
        folder.remove()
