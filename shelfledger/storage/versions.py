"""JSON manifests that list the Parquet folders in each table version."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from shelfledger.storage.files import Folder


@dataclass
class Version:
    """Metadata for one table snapshot.

    Partitions are named `day/bucket`, with the day formatted as yyyy-MM-dd. The day is omitted if
    the table has no day column, and the bucket is omitted if there is only one.

    folders: the table's own Parquet folders, by partition
    batches: the last committed batch number, by stream
    queries: the ID of the streaming query that committed those batches, by stream
    export:  the Parquet table used as seed data. Its rows are visible from `export_first_day`
             onward, excluding the partitions in `export_days_replaced`.
    """

    schema: str
    day_column: str | None
    bucket_by: str | None = None
    buckets: int = 1
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    queries: dict[str, str] = field(default_factory=dict)
    export: str | None = None
    export_first_day: str | None = None
    export_days_replaced: list[str] = field(default_factory=list)

    def partition_sql(self) -> dict[str, str]:
        """Map each partition column to the SQL expression that computes it."""
        day_exprs = {self.day_column: self.day_column} if self.day_column else {}
        bucket_expr = f"pmod(xxhash64({self.bucket_by}), {self.buckets})"
        return day_exprs | ({"bucket": bucket_expr} if self.buckets > 1 else {})

    def name_sql(self) -> str:
        """Return the SQL expression for a row's partition name."""
        concat_args = "".join(
            f", string({sql})" for sql in self.partition_sql().values()
        )
        return f"concat_ws('/'{concat_args})"

    def partitions_on(self, days: Iterable[date] | None) -> set[str] | None:
        """Return all partition names for the given days. None means the whole table."""
        suffixes = (
            [f"/{bucket}" for bucket in range(self.buckets)]
            if self.buckets > 1
            else [""]
        )
        return (
            None
            if days is None
            else {f"{day}{suffix}" for day in days for suffix in suffixes}
        )

    def folders_of(self, partitions: set[str] | None = None) -> list[str]:
        """Return the folders of the given partitions, or all folders if None."""
        selected = [
            name for name in self.folders if partitions is None or name in partitions
        ]
        return [folder for name in selected for folder in self.folders[name]]

    def drop(self, partitions: set[str] | None = None) -> None:
        """Drop the given partitions from this version, or all data if None."""
        if partitions is None:
            self.folders, self.export = {}, None
            return
        self.folders = {
            name: dirs for name, dirs in self.folders.items() if name not in partitions
        }
        if self.export:
            self.export_days_replaced = sorted(
                partitions.union(self.export_days_replaced)
            )

    def drop_before(self, cutoff_date: str) -> None:
        """Drop all partitions before `cutoff_date` from this version."""
        self.folders = {
            name: dirs for name, dirs in self.folders.items() if name >= cutoff_date
        }
        self.export_first_day = max(cutoff_date, self.export_first_day or cutoff_date)
        self.export_days_replaced = [
            day for day in self.export_days_replaced if day >= cutoff_date
        ]


def find_latest_version(folder: Folder) -> Version | None:
    """Return the latest version, if any. Numbers are consecutive, so no file listing is needed."""
    number, step = 0, 1
    while step:
        if folder.has(f"{number + step}.json"):
            number, step = number + step, step * 2
        else:
            step //= 2
    return Version(**json.loads(folder.read_text(f"{number}.json"))) if number else None


def publish_next_version(folder: Folder, version: Version) -> None:
    """Commit `version` as the next version. Raises FileExistsError on a write conflict."""
    version.number += 1
    folder.publish_text(f"{version.number}.json", json.dumps(asdict(version)))
