"""Write streams to warehouse tables with exactly-once semantics.

The checkpoint tracks processed files and replays an incomplete batch on restart. Each table records
its last committed batch and skips replays, so no rows are lost or duplicated wherever a failure
occurs. Tables reject batches from a different checkpoint, because batch IDs are not comparable
across checkpoints.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfledger.session import STREAM_DEFAULTS, with_defaults
from shelfledger.storage.files import Folder
from shelfledger.storage.scratch import Stage, staging
from shelfledger.storage.table import MicroBatch, TableSpec
from shelfledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, MicroBatch, Stage], None]


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all available micro-batches with `handler`, blocking until they are done.

    For stateful streams, `handler` must stage the batch so that state is updated exactly once.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.root}/checkpoints/{name}")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with staging(warehouse.spark) as stage:
            handler(batch_df, MicroBatch(name, batch_id, query_id), stage)

    with with_defaults(warehouse.spark, STREAM_DEFAULTS):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    for progress in query.recentProgress:
        log.info(
            "%s: batch %s took %s ms", name, progress.batchId, progress.batchDuration
        )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> None:
    """Upsert the changed rows of a streaming aggregate after each micro-batch."""
    table = warehouse.table(spec)

    def process_batch(batch_df: DataFrame, batch: MicroBatch, stage: Stage) -> None:
        table.upsert(stage(batch_df), batch=batch)

    run_available_now(
        aggregate_df, warehouse, spec.name, process_batch, output_mode="update"
    )
