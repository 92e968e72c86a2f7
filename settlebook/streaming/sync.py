"""Payment sync as a long-running streaming job."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, count_if, unix_micros, when

from settlebook.instants import TICK, from_micros, now
from settlebook.model import PAYMENT_CORE
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.sync.dead_letters import is_valid
from settlebook.plans.sync.drain import route_payments
from settlebook.plans.sync.runlog import FACT_SYNC, logged_failure
from settlebook.plans.sync.summaries import update_summaries
from settlebook.sources.feeds import Feed
from settlebook.sources.folders import Folder
from settlebook.sources.warehouse import Warehouse, TableWrite
from settlebook.streaming.service import MicroBatch, StreamJob
from settlebook.tables import JOB_RUNS

_FILE_MTIME_COLUMN = "_metadata.file_modification_time"


def with_origin(payments: DataFrame) -> DataFrame:
    """Select the core payment columns plus the source file's path and modification time."""
    return payments.select(
        *PAYMENT_CORE.names,
        "_metadata.file_path",
        col(_FILE_MTIME_COLUMN).alias("landed_at"),
    )


def copy_payments(batch: MicroBatch) -> None:
    """Append valid payments to the analytical table and invalid ones to the dead-letter table.

    Also updates the summaries and logs the run with its lag behind the landing folder.
    """
    payments, warehouse = batch.rows, batch.warehouse
    with logged_failure(warehouse, FACT_SYNC) as run:
        non_future_micros = when(
            col("created_at") <= run.started_at, unix_micros("created_at")
        )
        batch_stats = payments.agg(
            count("*").alias("rows"),
            count_if(is_valid()).alias("valid"),
            F.max(non_future_micros).alias("reached"),
            F.max(unix_micros("landed_at")).alias("landed_at"),
            any_value("file_path").alias("file_path"),
        ).first()
        batch.commit(
            *route_payments(payments, batch_stats.rows, batch_stats.valid, warehouse)
        )
        update_summaries(warehouse)
        run.rows_read, run.rows_written = batch_stats.rows, batch_stats.valid
        run.lag_seconds = (
            0.0
            if batch_stats.reached is None
            else _compute_lag_seconds(warehouse, batch_stats)
        )
    if run.rows_read:
        batch.commit(TableWrite(warehouse[JOB_RUNS], run.record(warehouse.spark)))


def _compute_lag_seconds(warehouse: Warehouse, batch_stats: Row) -> float:
    """Return the batch's event-time lag behind the latest pending payment, skipping older files."""
    feed = Feed(
        Folder(warehouse.spark, unquote(batch_stats.file_path)).parent, PAYMENT_CORE
    )
    backlog_df = feed.delivered().filter(
        col(_FILE_MTIME_COLUMN) >= from_micros(batch_stats.landed_at)
    )
    batch_max_ts = from_micros(batch_stats.reached)
    return max(
        0.0,
        (
            newest(filter_time_range(backlog_df, batch_max_ts + TICK, now()))
            - batch_max_ts
        ).total_seconds(),
    )


CONTINUOUS_SYNC = StreamJob("sync", ("payments",), copy_payments, with_origin)
