"""Finalized hourly volume, published once for consumers that cannot handle corrections.

An hourly window closes once a payment's event time passes the window end by the allowed lateness.
Spark's built-in watermark would drop later arrivals, and one far-future payment would close every
window at once. This job stores late payments, and future timestamps never advance its watermark.
The closed hours, the open hours and the late payments always add up to the input.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from settlebook.functions.exact import count_sum, money_sum
from settlebook.instants import HOUR, UTC, floor_instant, now
from settlebook.model import PAYMENT_KEY, SCHEMAS, select_fields
from settlebook.operators.combine import union_by_name
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.rollups.definitions import HOURLY_VOLUME
from settlebook.plans.rollups.refresh import HOURLY_POLICY
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import Table, TableSpec, Warehouse, TableWrite
from settlebook.streaming.service import MicroBatch, StreamJob, make_column_selector

ALLOWED_LATENESS = HOURLY_POLICY.start_offset
WATERMARK_KEY = "closed_before"
_INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)

CLOSED_HOURS = TableSpec(
    "closed_hours", HOURLY_VOLUME.spec.schema, "month", "bucket", HOURLY_VOLUME.key
)
OPEN_HOURS = TableSpec("open_hours", HOURLY_VOLUME.spec.schema)
LATE_PAYMENTS = TableSpec(
    "late_payments",
    select_fields(SCHEMAS["payments"], *PAYMENT_KEY, "type", "status", "amount"),
    "month",
)


def close_hours(batch: MicroBatch, lateness: timedelta = ALLOWED_LATENESS) -> None:
    """Merge a batch into the open hours, publish those it closes, and store late payments separately."""
    closed_table, late_table, open_table = (
        batch.warehouse[spec] for spec in (CLOSED_HOURS, LATE_PAYMENTS, OPEN_HOURS)
    )
    prev_watermark = _get_watermark(open_table)
    open_snapshot = open_table.extent()
    if batch.is_in(closed_table):
        # On replay, reuse the committed watermark so a later wall clock cannot close extra hours.
        new_watermark = _get_watermark(closed_table)
    else:
        new_watermark = max(
            prev_watermark,
            floor_instant(
                newest(filter_time_range(batch.rows, end=now())) - lateness, HOUR
            ),
        )
    hourly_df = (
        open_snapshot.rows()
        .unionByName(
            HOURLY_VOLUME.aggregate(filter_time_range(batch.rows, prev_watermark))
        )
        .groupBy(*HOURLY_VOLUME.key)
        .agg(*(F.sum(name).alias(name) for name in ("tx_count", "total_amount")))
    )
    hourly_df = materialize(hourly_df, "hours")
    metadata = {WATERMARK_KEY: new_watermark.isoformat()}
    batch.commit(
        TableWrite(
            closed_table,
            filter_time_range(hourly_df, None, new_watermark, "bucket"),
            notes=metadata,
        ),
        TableWrite(late_table, filter_time_range(batch.rows, end=prev_watermark)),
        TableWrite(
            open_table,
            filter_time_range(hourly_df, new_watermark, None, "bucket"),
            open_snapshot,
            metadata,
        ),
    )


def read_all_hours(warehouse: Warehouse) -> DataFrame:
    """Return hourly totals including late payments, with a closed flag and a late payment count."""
    late_df = HOURLY_VOLUME.aggregate(warehouse[LATE_PAYMENTS].rows())
    on_time_dfs = [warehouse[spec].rows() for spec in (CLOSED_HOURS, OPEN_HOURS)]
    return (
        union_by_name([*on_time_dfs, late_df.withColumn("late_count", col("tx_count"))])
        .groupBy(*HOURLY_VOLUME.key)
        .agg(
            count_sum("tx_count").alias("tx_count"),
            money_sum("total_amount").alias("total_amount"),
            (col("bucket") < _get_watermark(warehouse[OPEN_HOURS])).alias("closed"),
            count_sum("late_count").alias("late_count"),
        )
    )


def _get_watermark(table: Table) -> datetime:
    stored_watermark = table.note(WATERMARK_KEY)
    return (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else _INITIAL_WATERMARK
    )


PUBLISH_CLOSED_HOURS = StreamJob(
    "closed_hours",
    ("payments",),
    close_hours,
    make_column_selector(*LATE_PAYMENTS.schema.names),
)
