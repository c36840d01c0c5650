"""Run logging for load jobs: one entry per run, plus the outcome of each input it read.

While in progress, a run also emits this information as events in the landed `run_events` schema,
for the run ledger and the progress streams to consume.
"""

import json
import logging
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from shelfledger.functions import named
from shelfledger.operators import runs
from shelfledger.operators.picking import last_per_key
from shelfledger.sources.tables import SCHEMAS
from shelfledger.storage.files import Folder
from shelfledger.storage.table import TableSpec
from shelfledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LEDGER = TableSpec(
    "run_ledger",
    """run_id bigint, run_at timestamp_ntz, stores array<string>, notes string, status string,
    files bigint, rows_read bigint, errors bigint, duration_s bigint""",
    key=("run_id",),
)

RUN_OUTCOMES = TableSpec(
    "run_outcomes",
    """run_id bigint, run_date date, kind string, chain string, file_name string, rows_read bigint,
    message string""",
    day_column="run_date",
)

_RUN_LOG_TABLE = "run_log"
_RUN_EVENTS_TABLE = "run_events"


class Run:
    """Context manager that tracks a single job run.

    The run is logged as 'started' on entry. On exit it is logged with its totals and duration as
    'done', 'partial' if any file or chain failed, or 'failed' if the job raised. A killed run stays
    'started'. Each status is written to a separate JSON file to avoid write contention between runs.
    If `stores` is empty, it is populated on exit with the chains from the recorded outcomes.
    """

    def __init__(self, warehouse: Warehouse, stores: Sequence[str], triggered_by: str):
        self.id = time.time_ns()
        self._warehouse = warehouse
        self._started_at = datetime.now()
        self._totals = dict.fromkeys(runs.RUN_AGGREGATES, 0)
        self._chains: set[str] = set()
        self._entry = {
            "run_id": self.id,
            "run_at": self._started_at.isoformat(),
            "stores": list(stores),
            "notes": f"triggered_by={triggered_by}",
        }

    def __enter__(self) -> "Run":
        self._publish("started")
        self._report(
            "started", stores=self._entry["stores"], notes=self._entry["notes"]
        )
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        status = (
            "failed" if error_type else "partial" if self._totals["errors"] else "done"
        )
        if error_type:
            self._report(
                "chain_error", message=f"the run failed with {error_type.__name__}"
            )
        self._report("finished")
        self._entry["stores"] = self._entry["stores"] or sorted(self._chains)
        self._publish(
            status, **self._totals, duration_s=(time.time_ns() - self.id) // 10**9
        )

    def record(self, outcomes_df: DataFrame) -> None:
        """Append `as_outcomes` rows to `run_outcomes`, emit them as events and update the totals."""
        run_columns = named(
            run_id=f"{self.id}L", run_date=f"DATE '{self._started_at.date()}'"
        )
        written_df = self._warehouse.table(RUN_OUTCOMES).append(
            outcomes_df.select("*", *run_columns)
        )
        timestamp_ns = time.time_ns()
        observation = Observation()
        events_df = written_df.observe(
            observation, *named(chains="collect_set(chain)", **runs.RUN_AGGREGATES)
        )
        events_df.selectExpr(
            f"xxhash64({timestamp_ns}L, monotonically_increasing_id()) AS event_id",
            f"'{datetime.now().isoformat()}' AS event_at",
            "* EXCEPT (run_date)",
        ).write.json(self._event_folder(timestamp_ns).path)
        self._chains.update(observation.get["chains"])
        for metric in self._totals:
            self._totals[metric] += observation.get[metric]

    def _event_folder(self, timestamp_ns: int) -> Folder:
        return Folder(
            self._warehouse.spark,
            f"{self._warehouse.root}/{_RUN_EVENTS_TABLE}/{self.id}-{timestamp_ns}",
        )

    def _report(self, kind: str, **fields: object) -> None:
        timestamp_ns = time.time_ns()
        event_at = datetime.now().isoformat()
        event = {
            "event_id": timestamp_ns,
            "run_id": self.id,
            "kind": kind,
            "event_at": event_at,
            **fields,
        }
        self._event_folder(timestamp_ns).publish_text(f"{kind}.json", json.dumps(event))

    def _publish(self, status: str, **metrics: int) -> None:
        log_folder = Folder(
            self._warehouse.spark, f"{self._warehouse.root}/{_RUN_LOG_TABLE}"
        )
        entry = {**self._entry, "status": status, **metrics}
        log_folder.publish_text(f"{self.id}-{status}.json", json.dumps(entry))
        log.info("run %s %s %s", self.id, status, metrics or entry["stores"])


def as_outcomes(
    rows: DataFrame,
    *,
    chain: str = "chain",
    file_name: str = "NULL",
    rows_read: str = "NULL",
    error: str = "error",
    error_kind: str = "file_error",
) -> DataFrame:
    """Convert rows to run outcomes of kind `file_ok`, or `error_kind` where `error` is not null.

    `chain`, `file_name`, `rows_read` and `error` are SQL expressions evaluated against `rows`.
    """
    return rows.selectExpr(
        f"if({error} IS NULL, 'file_ok', '{error_kind}') AS kind",
        f"string({chain}) AS chain",
        f"string({file_name}) AS file_name",
        f"if({error} IS NULL, bigint({rows_read}), NULL) AS rows_read",
        f"string({error}) AS message",
    )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each run in this warehouse."""
    if not Folder(warehouse.spark, warehouse.root).has(_RUN_LOG_TABLE):
        return warehouse.spark.createDataFrame([], RUN_LEDGER.schema)
    entries_df = warehouse.spark.read.schema(RUN_LEDGER.schema).json(
        f"{warehouse.root}/{_RUN_LOG_TABLE}"
    )
    return last_per_key(entries_df, ["run_id"], ["status != 'started'"])


def read_run_events(warehouse: Warehouse, as_stream: bool = False) -> DataFrame:
    """Read this warehouse's run events as a batch or a stream. At least one event must exist."""
    reader = warehouse.spark.readStream if as_stream else warehouse.spark.read
    reader = reader.schema(SCHEMAS["run_events"]).option("recursiveFileLookup", True)
    return reader.json(f"{warehouse.root}/{_RUN_EVENTS_TABLE}")


def progress_by_chain(warehouse: Warehouse) -> DataFrame:
    """Return the file, row and error counts per run and chain in this warehouse."""
    outcomes_df = warehouse.table(RUN_OUTCOMES).read()
    return outcomes_df.groupBy("run_id", "chain").agg(*named(**runs.RUN_AGGREGATES))


def update_run_ledger(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Upsert the runs in `events_df` into `run_ledger` and return the updated table.

    `events_df` must contain every event emitted so far by those runs. In-progress entries are
    updated in place. Entries for other runs are preserved, so old events can safely expire.
    """
    table = warehouse.table(RUN_LEDGER)
    table.upsert(runs.build_run_ledger(events_df))
    return table.read()
