"""Queries that run the streaming jobs by replaying a folder of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from settlebook.model import PAYMENT_KEY, SCHEMAS
from settlebook.operators.combine import union_by_name
from settlebook.operators.ranges import split_by_arrival
from settlebook.plans.rollups.definitions import HOURLY_VOLUME
from settlebook.plans.rollups.readers import funnel_trend
from settlebook.plans.sync.dead_letters import parse_payload
from settlebook.session import run_concurrently
from settlebook.sources.feeds import Feed
from settlebook.sources.folders import create_scratch_folder
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming import (
    duplicates,
    reconciliation,
    rollups,
    sync,
    versions,
    windows,
)
from settlebook.streaming.service import StreamJob
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS

NUM_DELIVERIES = 3


def replay(job: StreamJob, spark: SparkSession, data_dir: str) -> Warehouse:
    """Replay the input tables through a job in chunks and return the resulting warehouse.

    Rows are delivered in file order, which preserves late arrivals. The job stops after each
    delivery and resumes from its checkpoint for the next.
    """
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_scratch_folder(spark, "feeds")
    feeds = [Feed(landing_dir / name, SCHEMAS[name]) for name in job.inputs]
    chunks_per_input = [
        split_by_arrival(read_table(spark, data_dir, name), NUM_DELIVERIES)
        for name in job.inputs
    ]
    for chunks in zip(*chunks_per_input):
        run_concurrently(
            spark, *(partial(feed.deliver, df) for feed, df in zip(feeds, chunks))
        )
        job.drain(warehouse, *(feed.stream() for feed in feeds))
    landing_dir.remove()
    warehouse.reclaim()
    return warehouse


def sync_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's sync outcome: written to the analytical table or dead-lettered."""
    warehouse = replay(sync.CONTINUOUS_SYNC, spark, data_dir)
    written_df = (
        warehouse[PAYMENT_VERSIONS].rows().withColumn("outcome", lit("written"))
    )
    dead_letters_df = (
        warehouse[DEAD_LETTERS].rows().select(parse_payload().alias("payment"))
    )
    rejected_df = dead_letters_df.select(
        "payment.*", lit("dead_letter").alias("outcome")
    )
    return union_by_name([written_df, rejected_df]).select(
        *PAYMENT_KEY, "outcome", "amount", "status", "type", "version"
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rollup of the payment stream, including the open hour."""
    warehouse = replay(rollups.LIVE_HOURLY_VOLUME, spark, data_dir)
    return warehouse[HOURLY_VOLUME.spec].rows()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's volume, whether its window is closed, and its late payment count."""
    return windows.read_all_hours(replay(windows.PUBLISH_CLOSED_HOURS, spark, data_dir))


def stream_funnel_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel of all inserted versions, merged from per-batch aggregates."""
    warehouse = replay(rollups.LIVE_FUNNEL, spark, data_dir)
    return funnel_trend(warehouse[rollups.FUNNEL_TREND].rows())


def stream_pix_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly Pix success metrics per institution, corrected for status changes."""
    warehouse = replay(rollups.LIVE_PIX_SUCCESS, spark, data_dir)
    return rollups.pix_success(warehouse, read_table(spark, data_dir, "institutions"))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated changes from the payment version stream."""
    warehouse = replay(versions.DROP_REDELIVERIES, spark, data_dir)
    changes_df = warehouse[versions.PAYMENT_CHANGES].rows()
    return changes_df.select(*versions.CHANGE_KEY, "amount", "loaded_at")


def stream_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current payments after upserting the payment version stream."""
    return versions.current_payments(replay(versions.UPSERT_CURRENT, spark, data_dir))


def stream_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments flagged as suspected duplicates during ingestion."""
    warehouse = replay(duplicates.FLAG_DUPLICATES, spark, data_dir)
    return warehouse[duplicates.DUPLICATE_FLAGS].rows()


def stream_intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmations made within a day of their payment, with the amount difference."""
    warehouse = replay(reconciliation.INTRADAY_RECONCILIATION, spark, data_dir)
    return (
        warehouse[reconciliation.INTRADAY_MATCHES].rows().drop("transaction_created_at")
    )
