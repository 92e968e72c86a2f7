"""Streaming job runner with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlebook.errors import VerificationError
from settlebook.functions.times import format_interval
from settlebook.instants import SECOND
from settlebook.session import using
from settlebook.sources.folders import Folder, short_lived_scratch
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.warehouse import (
    READER_GRACE_PERIOD,
    Table,
    TableSpec,
    Warehouse,
    TableWrite,
    commit,
)

POLL_INTERVAL = 10 * SECOND
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def make_column_selector(*columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `prepare` function that selects the given columns from a stream."""
    return lambda stream: stream.select(*columns)


def make_append_step(spec: TableSpec) -> Callable[[MicroBatch], None]:
    """Return a `step` function that appends every batch to a table."""
    return lambda batch: batch.commit(TableWrite(batch.warehouse[spec], batch.rows))


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. On restart, Spark replays an interrupted batch with the same ID."""

    job: str
    number: int
    rows: DataFrame
    warehouse: Warehouse

    def commit(self, *writes: TableWrite) -> None:
        """Commit the writes idempotently and in order, skipping tables that already have this batch.

        The batch ID is committed atomically with the rows. Jobs must list their outputs before the
        state they were computed from, so a replayed batch sees that state unchanged. Small appends
        are compacted as they accumulate, keeping each partition to a few folders.
        """
        batch_metadata = {self._note(): self.number}
        pending_writes = [write for write in writes if not self.is_in(write.table)]
        if not pending_writes:
            # Spark commits streaming state only when the batch is consumed, so consume replays too.
            self.rows.write.save(format="noop", mode="append")
        commit(
            *(
                replace(write, notes={**write.notes, **batch_metadata})
                for write in pending_writes
            )
        )
        for write in pending_writes:
            if write.replacing:
                write.table.reclaim(READER_GRACE_PERIOD)
            else:
                compact_small_writes(write.table)

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to `table`."""
        last_batch_id = table.note(self._note())
        if last_batch_id is not None and last_batch_id > self.number:
            raise VerificationError(
                f"{table.spec.name} is ahead of the progress of {self.job}"
            )
        return last_batch_id == self.number

    def _note(self) -> str:
        return f"last_batch_of_{self.job}"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over one or more input tables, checkpointed under its name.

    `prepare` transforms the input streams into a single stream whose batches are passed to `step`.
    Drop unused columns in `prepare`, as Spark cannot prune them from inside `foreachBatch`. Set
    `stateful` if `prepare` uses Spark's state store.
    """

    name: str
    inputs: tuple[str, ...]
    step: Callable[[MicroBatch], None]
    prepare: Callable[..., DataFrame] = make_column_selector("*")
    stateful: bool = False
    output_mode: str = "append"

    def progress(self, warehouse: Warehouse) -> Folder:
        """Return the checkpoint location for the job's offsets and state."""
        return warehouse.folder / "_progress" / self.name

    def start(
        self,
        warehouse: Warehouse,
        *streams: DataFrame,
        poll: timedelta | None = POLL_INTERVAL,
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering every `poll`, or with `availableNow` if it is None."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(warehouse.spark):
                self.step(MicroBatch(self.name, batch_id, batch_df, warehouse))

        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        writer.foreachBatch(process_batch).option(
            "checkpointLocation", self.progress(warehouse).path
        )
        trigger = (
            {"availableNow": True}
            if poll is None
            else {"processingTime": format_interval(poll)}
        )
        with using(
            warehouse.spark,
            _get_state_store_settings(warehouse.spark) if self.stateful else {},
        ):
            return writer.trigger(**trigger).start()

    def drain(self, warehouse: Warehouse, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(warehouse, *streams, poll=None).awaitTermination()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state in RocksDB on executor disks, with changelog checkpointing.

    The number of state partitions is fixed when a job first starts. Each one adds a task and a
    file to every batch, so the count is capped at the number of cores in the cluster.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(
            min(num_partitions, spark.sparkContext.defaultParallelism)
        ),
    }
