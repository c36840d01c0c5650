"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if a job fails midway. Instead, each commit writes the
affected partitions to a new folder with a regular Spark write, then publishes a small version file
listing the current folders. Nothing is overwritten, so a failed job is safe to rerun, and a
DataFrame keeps reading the snapshot it was created from. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfledger.operators.days import build_date_filter
from shelfledger.operators.merge import merge
from shelfledger.storage.files import Folder, OwnedFolder
from shelfledger.storage.versions import (
    Version,
    find_latest_version,
    publish_next_version,
)

# Default bucket count for tables that set `bucket_by`.
NUM_BUCKETS = 8


@dataclass(frozen=True)
class TableSpec:
    """Table definition. `defaults` holds SQL expressions for columns missing from new rows.

    With `bucket_by`, rows are also hash-partitioned on that key column, so small updates rewrite
    less data. The bucketing is fixed at the table's first write.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day_column: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    changed_at_column: str | None = None
    bucket_by: str | None = None
    buckets: int = NUM_BUCKETS


class MicroBatch(NamedTuple):
    """Identifier of a streaming micro-batch. A table accepts at most one commit per batch."""

    stream: str
    number: int
    query_id: str = ""


@cache
def _parse_column_types(schema: str) -> dict[str, str]:
    return {col.name: col.dataType.simpleString() for col in StructType.fromDDL(schema)}


def _get_partition_day(partition: str) -> str:
    return partition.partition("/")[0]


def _collect_partition_names(df: DataFrame, version: Version) -> set[str] | None:
    if not version.partition_sql():
        return None
    return {name for (name,) in df.selectExpr(version.name_sql()).distinct().collect()}


class Table:
    """A versioned table at `path`, optionally partitioned by day and bucket according to its spec.

    If `export` is given, a new table is seeded from that Parquet table. The export is read-only,
    and its partitions are copy-on-write.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, export: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self._export = export
        self._data = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._own_writes: dict[str, OwnedFolder] = {}

    @classmethod
    def as_written(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table for reading, using the schema of its latest version."""
        version = find_latest_version(Folder(spark, f"{path}/versions"))
        if version is None:
            raise FileNotFoundError(f"There is no table at {path}")
        return cls(spark, path, TableSpec(path, version.schema, (), version.day_column))

    def exists(self) -> bool:
        """Return whether the table has a committed version or a seed export."""
        return self._export is not None or self._current().number > 0

    def written_days(self) -> list[date]:
        """Return the sorted days that have rows in the table's folders, excluding the export."""
        return sorted(
            {
                date.fromisoformat(_get_partition_day(name))
                for name in self._current().folders
            }
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given days."""
        version = self._current()
        return self._read(version, version.partitions_on(days))

    def read_matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the rows matching `df` on `join_keys`, which must determine the partition."""
        version = self._current()
        pruned_df = self._read(version, _collect_partition_names(df, version))
        return pruned_df.join(
            df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Append rows and return them as written. Missing columns get defaults or nulls."""
        version, new_folders = self._current(), []
        if not self._is_replay(version, batch):
            new_folders = self._write(version, self._completed(df))
            self._publish(version, batch)
        return self._scan(new_folders, self.spec.schema)

    def replace(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions for the given days."""
        version = self._current()
        if not self._is_replay(version, batch):
            version.drop(version.partitions_on(days))
            self._write(version, self._completed(df))
            self._publish(version, batch)

    def upsert(
        self,
        df: DataFrame,
        *,
        days: Iterable[date] | None = None,
        withdrawn: DataFrame | None = None,
        expire_before: date | None = None,
        batch: MicroBatch | None = None,
    ) -> DataFrame:
        """Upsert rows with unique keys, rewriting only the affected partitions.

        Returns every row in those partitions with its `outcome`: inserted, updated or kept. Unless
        `days` is given, `df` is evaluated an extra time to find the partitions. The same commit
        deletes from them any keys in `withdrawn` that have no new row, and drops all days before
        `expire_before` from the table.
        """
        spec, version = self.spec, self._current()
        result_schema = f"{spec.schema}, outcome string"
        if self._is_replay(version, batch):
            return self._scan([], result_schema)
        partitions = (
            _collect_partition_names(df, version)
            if days is None
            else version.partitions_on(days)
        )
        target_df = self._read(version, partitions)
        merged_df = merge(
            target_df, df, spec.key, spec.defaults, spec.changed_at_column
        )
        if withdrawn is not None:
            deletes_df = withdrawn.selectExpr(*spec.key, "'kept' AS outcome")
            merged_df = merged_df.join(deletes_df, [*spec.key, "outcome"], "left_anti")
        version.drop(partitions)
        new_folders = self._write(version, merged_df)
        if expire_before:
            version.drop_before(expire_before.isoformat())
        self._publish(version, batch)
        return self._scan(new_folders, result_schema)

    def expire(self, cutoff_date: date) -> None:
        """Drop all days before `cutoff_date`. This is a metadata-only operation."""
        version = self._current()
        version.drop_before(cutoff_date.isoformat())
        self._publish(version, None)

    def purge(self) -> None:
        """Delete folders written by this instance that the current version no longer references.

        DataFrames based on earlier versions become unreadable. Folders from previous runs are never
        deleted; use `unused_folders` to list them.
        """
        version = self._current()
        for write_dir, owned_folder in self._own_writes.items():
            for folder in set(self._folders_of(write_dir, version)).difference(
                version.folders_of()
            ):
                owned_folder.remove(folder.partition("/")[2])

    def unused_folders(self) -> list[str]:
        """List folders that the current version does not reference, for external cleanup."""
        version = self._current()
        write_dirs = Folder(self.spark, self._data).names()
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir, version)
        }
        unused = all_folders.difference(version.folders_of())
        return sorted(f"{self._data}/{folder}" for folder in unused)

    def _current(self) -> Version:
        spec = self.spec
        num_buckets = spec.buckets if spec.bucket_by else 1
        initial_version = Version(
            spec.schema,
            spec.day_column,
            spec.bucket_by,
            num_buckets,
            export=self._export,
        )
        return find_latest_version(self._versions) or initial_version

    def _is_replay(self, version: Version, batch: MicroBatch | None) -> bool:
        if batch is None:
            return False
        if version.queries.get(batch.stream, batch.query_id) != batch.query_id:
            raise RuntimeError(
                f"{self.spec.name} was filled from another checkpoint of the stream "
                f"{batch.stream}. Restore that checkpoint, or stream into a new warehouse."
            )
        return version.batches.get(batch.stream, -1) >= batch.number

    def _publish(self, version: Version, batch: MicroBatch | None) -> None:
        version.schema = self.spec.schema
        if batch:
            version.batches[batch.stream] = batch.number
            version.queries[batch.stream] = batch.query_id
        publish_next_version(self._versions, version)

    def _completed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, filling missing columns with defaults or nulls."""
        exprs = {**self.spec.defaults, **{name: name for name in df.columns}}
        types = _parse_column_types(self.spec.schema)
        return df.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {types[name]}) AS {name}"
                for name in types
            )
        )

    def _write(self, version: Version, df: DataFrame) -> list[str]:
        """Write `df` to new folders, register them in `version`, and return their names."""
        write_dir = f"write=v{version.number + 1}-{uuid.uuid4().hex}"
        if partition_cols := version.partition_sql():
            output_df = df.withColumns(
                {name: expr(sql) for name, sql in partition_cols.items()}
            )
            if version.buckets > 1:
                # Rebalance so that each task does not write a small file to every bucket.
                output_df = output_df.hint("rebalance", *partition_cols)
            # Sort by key so that single-barcode lookups can skip Parquet row groups.
            sort_cols = dict.fromkeys((*partition_cols, *self.spec.key))
            writer = output_df.sortWithinPartitions(*sort_cols).write.partitionBy(
                *partition_cols
            )
        else:
            writer = df.write
        self._own_writes[write_dir] = OwnedFolder(
            self.spark, f"{self._data}/{write_dir}"
        )
        writer.parquet(self._own_writes[write_dir].path, mode="append")
        new_folders = self._folders_of(write_dir, version)
        for folder in new_folders:
            partition = "/".join(
                segment.partition("=")[2] for segment in folder.split("/")[1:]
            )
            version.folders.setdefault(partition, []).append(folder)
        return new_folders

    def _folders_of(self, write_dir: str, version: Version) -> list[str]:
        """List the partition folders created by a single write."""
        folders = [write_dir]
        for column in version.partition_sql():
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self._data}/{folder}").names()
                if name.startswith(f"{column}=")
            ]
        return folders

    def _scan(self, folders: list[str], schema: str) -> DataFrame:
        types = _parse_column_types(schema)
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {types[name]}) AS {name}" for name in types
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(
            *(f"{self._data}/{folder}" for folder in folders)
        ).selectExpr(*types)

    def _read(self, version: Version, partitions: set[str] | None) -> DataFrame:
        table_df = self._scan(version.folders_of(partitions), self.spec.schema)
        if version.export is None:
            return table_df
        day_column = self.spec.day_column

        def build_partition_filter(names: Collection[str]) -> Column:
            date_filter = build_date_filter(
                set(map(_get_partition_day, names)), day_column
            )
            bucket_filter = expr(version.name_sql()).isin(list(names))
            return date_filter & bucket_filter if version.buckets > 1 else date_filter

        export_df = self.spark.read.schema(self.spec.schema).parquet(version.export)
        if partitions is not None:
            export_df = export_df.filter(build_partition_filter(partitions))
        if version.export_days_replaced:
            export_df = export_df.filter(
                ~build_partition_filter(version.export_days_replaced)
            )
        if version.export_first_day:
            export_df = export_df.filter(
                f"{day_column} >= DATE '{version.export_first_day}'"
            )
        return table_df.unionByName(export_df)
