"""Partitioned Parquet tables that follow the write-audit-publish pattern.

Spark writes every change to a new folder. A small JSON manifest then lists the folders that make up
the table. Commits are atomic for readers, a job that fails midway loses no data, and a job can
overwrite the same partitions it is reading::

    payments/_published/0000000002.json
    payments/write=rows-20251128T...-3fa1/day=2025-11-27/part-....parquet
    payments/write=compact-20251128T...-77c0/day=2025-11-01/part-....parquet

A rewrite replaces only the folders that it read, so concurrent appends are preserved.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from settlebook.errors import ConcurrentWriteError
from settlebook.functions import ColumnOrName
from settlebook.functions.times import utc_day
from settlebook.instants import DAY, EPOCH, MINUTE, TICK, UTC, midnight, now
from settlebook.model import DATE, TEXT, build_schema
from settlebook.operators.ranges import (
    PARTITION_OF,
    Span,
    filter_time_range,
    filter_by_spans,
    newest,
)
from settlebook.session import apply_defaults, map_concurrently
from settlebook.sources.folders import Folder, OwnedFolder, create_scratch_folder
from settlebook.sources.inputs import conform_to_schema, create_literal_df, read_table

MANIFEST_DIR = "_published"
_MAX_TIMESTAMP_KEY = "newest"
# Number of its own manifests that a long-running job retains.
LISTS_KEPT = 50
# How long such a job retains replaced files, for readers that are still scanning them.
READER_GRACE_PERIOD = 15 * MINUTE
# Must be true to write to storage that cannot detect concurrent commits, such as object stores.
SINGLE_WRITER_SETTING = "spark.settlebook.singleWriter"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout, optionally partitioned by UTC day or month of `time_column`.

    If `anchors_reports` is set, each write records its max timestamp so readers can avoid a scan.
    """

    name: str
    schema: StructType
    period: Literal["day", "month"] | None = None
    time_column: str = "created_at"
    sort_by: tuple[str, ...] = ()
    anchors_reports: bool = False

    def day(self) -> Column:
        """Return an expression for a row's UTC date."""
        is_date = self.schema[self.time_column].dataType == DATE
        return col(self.time_column) if is_date else utc_day(self.time_column)

    def partition(self) -> Column:
        """Return an expression for the start date of a row's partition."""
        return self.day() if self.period == "day" else trunc(self.day(), "month")

    def partition_of(self, day: date) -> date:
        """Return the start date of the partition that contains `day`."""
        return day if self.period == "day" else day.replace(day=1)

    def partitions_between(self, start: datetime, end: datetime) -> set[date]:
        """Return the partitions that overlap [start, end)."""
        first_day = start.astimezone(UTC).date()
        last_day = (end - TICK).astimezone(UTC).date()
        return {
            self.partition_of(first_day + n * DAY)
            for n in range((last_day - first_day).days + 1)
        }


@dataclass(frozen=True)
class TableSnapshot:
    """An immutable set of a table's folders and their metadata, unaffected by later writes."""

    table: Table
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def only(self, partitions: Iterable[date]) -> TableSnapshot:
        """Return a snapshot restricted to the given partitions."""
        partition_values = {partition.isoformat() for partition in partitions}
        folders = [
            name
            for name in self.folders
            if _parse_partition_value(name) in partition_values
        ]
        return TableSnapshot(self.table, folders, self.notes)

    def around(self, spans: Sequence[Span]) -> DataFrame:
        """Read a superset of the rows in the given time spans, pruning as much as possible."""
        spec = self.table.spec
        partitions = {
            p
            for first, last in spans
            for p in spec.partitions_between(first, last + TICK)
        }
        return filter_by_spans(self.only(partitions).rows(), spans, spec.time_column)

    def read(self) -> DataFrame:
        """Read the snapshot with the partition column last, so time filters can prune partitions."""
        table, spec = self.table, self.table.spec
        schema = (
            build_schema(spec.schema, **{spec.period: DATE})
            if spec.period
            else spec.schema
        )
        if self.folders:
            reader = table.spark.read.schema(build_schema(schema, write=TEXT))
            df = reader.load(self.paths(), "parquet", basePath=table.folder.path).drop(
                "write"
            )
        else:
            df = create_literal_df(table.spark, [], schema)
        if spec.period:
            df = df.withMetadata(spec.period, {PARTITION_OF: spec.time_column})
        return df

    def rows(self) -> DataFrame:
        """Read the snapshot without the partition column."""
        period = self.table.spec.period
        return self.read().drop(period) if period else self.read()

    def paths(self) -> list[str]:
        """Return the full path of each folder."""
        return [(self.table.folder / name).path for name in self.folders]

    def partitions(self) -> list[date]:
        """Return the non-empty partitions, oldest first."""
        return sorted(
            {date.fromisoformat(_parse_partition_value(name)) for name in self.folders}
        )

    def replace(self, df: DataFrame) -> None:
        """Replace this snapshot's rows in the table with `df`."""
        self.table.publish(self.table.draft(df), replacing=self)

    def drop(self) -> None:
        """Remove this snapshot's rows from the table."""
        self.table.publish(TableSnapshot(self.table), replacing=self)


@dataclass(frozen=True)
class TableWrite:
    """A pending write: the target table, its rows, an optional snapshot to replace, and metadata."""

    table: Table
    rows: DataFrame
    replacing: TableSnapshot | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)


def commit(*writes: TableWrite) -> list[TableSnapshot]:
    """Stage the writes concurrently and, only if all succeed, publish them in the given order."""
    if not writes:
        return []
    staged = map_concurrently(
        writes[0].table.spark, lambda write: write.table.draft(write.rows), writes
    )
    for write, snapshot in zip(writes, staged):
        write.table.publish(snapshot, write.replacing, write.notes)
    return staged


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table_dir: Folder) -> _Manifest:
        filenames = [
            name
            for name in (table_dir / MANIFEST_DIR).names()
            if name.endswith(".json")
        ]
        if not filenames:
            return cls()
        payload = json.loads((table_dir / MANIFEST_DIR).read_text(filenames[-1]))
        return cls(int(filenames[-1].removesuffix(".json")), **payload)

    def store(self, table_dir: Folder) -> Callable[[], None]:
        text = json.dumps({"folders": self.folders, "notes": self.notes}, indent=0)
        return (table_dir / MANIFEST_DIR).create_text(f"{self.number:010d}.json", text)


class Table:
    """A warehouse table. Before the first write it reads as empty, with its declared schema."""

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self._written_here: dict[str, OwnedFolder] = {}
        self._unused_since: dict[str, datetime] = {}
        self._own_lists: list[Callable[[], None]] = []

    def extent(self, partitions: Iterable[date] | None = None) -> TableSnapshot:
        """Return the current snapshot, optionally restricted to the given partitions."""
        manifest = _Manifest.of(self.folder)
        snapshot = TableSnapshot(self, manifest.folders, manifest.notes)
        return snapshot if partitions is None else snapshot.only(partitions)

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, including the partition column."""
        return self.extent(partitions).read()

    def rows(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot without the partition column."""
        return self.extent(partitions).rows()

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in [start, end) without listing files in other partitions."""
        df = self.rows(self.spec.partitions_between(start, end))
        return filter_time_range(df, start, end, self.spec.time_column)

    def partitions(self) -> list[date]:
        """Return the non-empty partitions, oldest first."""
        return self.extent().partitions()

    def partitions_not(self, label: str) -> list[date]:
        """Return the partitions that contain rows written with a label other than `label`."""
        other_folders = [
            name
            for name in self.extent().folders
            if not name.startswith(f"write={label}-")
        ]
        return TableSnapshot(self, other_folders).partitions()

    def fragmented(self) -> list[date]:
        """Return the partitions that contain data from more than one write."""
        write_counts = Counter(map(_parse_partition_value, self.extent().folders))
        return sorted(
            date.fromisoformat(value)
            for value, count in write_counts.items()
            if count > 1
        )

    def partitions_of(self, df: DataFrame) -> list[date]:
        """Return the partitions that `df` maps to. At most one per date, so safe to collect."""
        return sorted(self.spread_of(df))

    def spread_of(self, df: DataFrame) -> dict[date, int]:
        """Count the rows of `df` per table partition."""
        return dict(df.groupBy(self.spec.partition()).count().collect())

    def newest(self, until: datetime | None = None) -> datetime:
        """Return the max timestamp in the time column, ignoring values after `until` if given.

        Uses manifest metadata when possible, otherwise scans the latest partition with a match.
        """
        snapshot = self.extent()
        column = self.spec.time_column
        if not self.spec.period:
            return newest(
                filter_time_range(
                    snapshot.read(), None, until and until + TICK, column
                ),
                column,
            )
        max_ts_by_folder = snapshot.notes.get(_MAX_TIMESTAMP_KEY, {})
        partitions = [
            p for p in snapshot.partitions() if until is None or midnight(p) <= until
        ]
        for candidate in (
            snapshot.only([partition]) for partition in reversed(partitions)
        ):
            if max_ts_by_folder.keys() >= set(candidate.folders):
                max_ts = max(
                    datetime.fromisoformat(max_ts_by_folder[name])
                    for name in candidate.folders
                )
                if until is None or max_ts <= until:
                    return max_ts
            max_ts = newest(
                filter_time_range(
                    candidate.read(), None, until and until + TICK, column
                ),
                column,
            )
            if max_ts != EPOCH:
                return max_ts
        return EPOCH

    def note(self, key: str) -> Any:
        """Return the metadata value for `key` in the latest manifest, or None."""
        return _Manifest.of(self.folder).notes.get(key)

    def append(self, df: DataFrame) -> TableSnapshot:
        """Append `df` without rewriting existing data and return a snapshot of the new rows."""
        staged = self.draft(df)
        self.publish(staged)
        return staged

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the whole table with `df`."""
        self.extent().replace(df)
        return self

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> Table:
        """Replace the rows in [start, end) with `df`, rewriting only the affected partitions."""
        affected = self.extent(self.spec.partitions_between(start, end))
        existing_df = affected.rows()
        column = self.spec.time_column
        retained_df = filter_time_range(existing_df, None, start, column).unionByName(
            filter_time_range(existing_df, end, None, column)
        )
        affected.replace(
            retained_df.unionByName(conform_to_schema(df, self.spec.schema))
        )
        return self

    def drop(self, partitions: Iterable[date] | None = None) -> None:
        """Drop the given partitions, or all of them by default."""
        self.extent(partitions).drop()

    def draft(
        self,
        df: DataFrame,
        label: str = "rows",
        sort_by: Sequence[ColumnOrName] | None = None,
        compression: str = "snappy",
        rebalance: bool = True,
    ) -> TableSnapshot:
        """Stage `df` in the table's layout without making it visible to readers.

        Rebalancing coalesces a small partition into one file and splits a large one, such as a
        peak day, across as many tasks as its size requires. Data read from the table's own files
        without a shuffle is already well distributed and can skip it.
        """
        spec = self.spec
        partition_cols = [spec.period] if spec.period else []
        df = conform_to_schema(df, spec.schema)
        if spec.period:
            df = df.withColumn(spec.period, spec.partition())
        if spec.period and rebalance:
            df = df.hint("rebalance", spec.period)
        sort_cols = [*partition_cols, *(spec.sort_by if sort_by is None else sort_by)]
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        write_dir = self.folder.new_child(f"write={label}")
        df.write.parquet(
            write_dir.path, partitionBy=partition_cols, compression=compression
        )
        partition_dirs = (
            [name for name in write_dir.names() if "=" in name] if spec.period else [""]
        )
        folders = tuple(
            f"{write_dir.name}/{partition_dir}" for partition_dir in partition_dirs
        )
        self._written_here.update(dict.fromkeys(folders, write_dir))
        if not folders:
            write_dir.remove()
        elif spec.anchors_reports:
            max_ts = newest(TableSnapshot(self, folders[-1:]).read(), spec.time_column)
            return TableSnapshot(
                self, folders, {_MAX_TIMESTAMP_KEY: {folders[-1]: max_ts.isoformat()}}
            )
        return TableSnapshot(self, folders)

    def publish(
        self,
        staged: TableSnapshot,
        replacing: TableSnapshot | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically add staged data, drop what it replaces and record metadata such as a batch ID.

        A value in `notes` may be a callable that receives the previous value. Raises
        ConcurrentWriteError if another job has already replaced any of the same rows.
        """
        is_single_writer = self.spark.conf.get(SINGLE_WRITER_SETTING, "false") == "true"
        if not (is_single_writer or self.folder.has_exclusive_create()):
            raise ConcurrentWriteError(
                f"{self.folder.path} cannot keep concurrent writers apart; run one job at a time"
                f" and set {SINGLE_WRITER_SETTING}=true"
            )
        replaced_folders = set(replacing.folders if replacing else ())
        while True:
            manifest = _Manifest.of(self.folder)
            if not replaced_folders.issubset(manifest.folders):
                raise ConcurrentWriteError(
                    f"another job has rewritten {self.spec.name}"
                )
            folders = [
                *(name for name in manifest.folders if name not in replaced_folders),
                *staged.folders,
            ]
            max_ts_by_folder = {
                **manifest.notes.get(_MAX_TIMESTAMP_KEY, {}),
                **staged.notes.get(_MAX_TIMESTAMP_KEY, {}),
            }
            metadata = {
                **manifest.notes,
                _MAX_TIMESTAMP_KEY: {
                    name: max_ts_by_folder[name]
                    for name in folders
                    if name in max_ts_by_folder
                },
            }
            for key, value in (notes or {}).items():
                metadata[key] = value(metadata.get(key)) if callable(value) else value
            next_manifest = _Manifest(manifest.number + 1, folders, metadata)
            with suppress(FileExistsError):
                self._own_lists.append(next_manifest.store(self.folder))
                break
        if len(self._own_lists) > LISTS_KEPT:
            remove_oldest_manifest = self._own_lists.pop(0)
            remove_oldest_manifest()

    def reclaim(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete folders written by this run, `grace_period` after first finding them unreferenced.

        This invalidates DataFrames that still point to those folders. Folders from earlier runs
        are never deleted; `Warehouse.unused_folders` lists them.
        """
        current_time = now()
        for name in self._written_here.keys() - self.extent().folders:
            if (
                self._unused_since.setdefault(name, current_time) + grace_period
                <= current_time
            ):
                del self._unused_since[name]
                write_dir = self._written_here.pop(name)
                has_other_partitions = write_dir in self._written_here.values()
                write_dir.remove(name.partition("/")[2] if has_other_partitions else "")


class Warehouse:
    """A folder of tables. Max timestamps are recorded only if it is `served` to readers."""

    def __init__(self, spark: SparkSession, path: str, served: bool = True) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self._served = served
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, served: bool = False) -> Warehouse:
        """Create an empty, temporary warehouse that lasts as long as the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, served)

    def reopened(self) -> Warehouse:
        """Reopen the warehouse with no in-memory state, as a later run would."""
        return Warehouse(self.spark, self.folder.path, self._served)

    def __getitem__(self, spec: TableSpec) -> Table:
        spec = spec if self._served else replace(spec, anchors_reports=False)
        return self._tables.setdefault(spec.name, Table(self.folder / spec.name, spec))

    def __contains__(self, spec: TableSpec) -> bool:
        return bool((self.folder / spec.name / MANIFEST_DIR).names())

    def load(self, data_dir: str, *specs: TableSpec) -> Warehouse:
        """Overwrite each table with the input table of the same name."""

        def load_table(spec: TableSpec) -> None:
            self[spec].replace(read_table(self.spark, data_dir, spec.name))

        map_concurrently(self.spark, load_table, specs)
        return self

    def reclaim(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete the unreferenced folders written by this run, across all tables."""
        for table in self._tables.values():
            table.reclaim(grace_period)

    def unused_folders(self) -> list[str]:
        """List orphaned paths (replaced, dropped or unpublished) for the storage owner to clean up.

        They are safe to delete only if no job was writing while the list was built.
        """
        orphaned_paths = []
        for table_dir in (self.folder / name for name in self.folder.names()):
            referenced = set(_Manifest.of(table_dir).folders)
            for write_dir in (
                table_dir / name
                for name in table_dir.names()
                if name.startswith("write=")
            ):
                partition_dirs = [
                    name for name in write_dir.names() if "=" in name
                ] or [""]
                orphaned_paths += [
                    (write_dir / p).path
                    for p in partition_dirs
                    if f"{write_dir.name}/{p}" not in referenced
                ]
        return orphaned_paths


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
