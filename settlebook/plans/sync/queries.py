"""Sync jobs that run on a directory of input tables."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, struct, when

from settlebook.functions.exact import money_sum
from settlebook.functions.times import utc_day
from settlebook.instants import DAY, TICK
from settlebook.model import PAYMENT_KEY, VERSION_ORDER
from settlebook.operators.combine import outer_join_by_key, union_by_name
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.monitoring.runs import summarize_dead_letters
from settlebook.plans.rollups.definitions import DAILY_SUMMARY, STATUS_FUNNEL
from settlebook.plans.rollups.readers import funnel_trend, merge_summaries
from settlebook.plans.sync.dead_letters import (
    deduplicate_dead_letters,
    replay_dead_letters,
    to_dead_letters,
)
from settlebook.plans.sync.drain import (
    has_converged,
    get_next_batch,
    sync_once,
    write_batch,
)
from settlebook.plans.sync.institutions import refresh_institutions
from settlebook.plans.sync.repair import LOOKBACK, OUTCOME, repair, repair_recent
from settlebook.plans.sync.runlog import FACT_SYNC, REPAIR, REPLAY, logged_run
from settlebook.plans.sync.summaries import rebuild_summaries
from settlebook.plans.sync.watermarks import MUTATE_PASS
from settlebook.plans.versions.history import get_current_versions
from settlebook.plans.versions.store import get_last_load_time
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS, SYNC_WATERMARKS

log = logging.getLogger(__name__)


def sync_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse and return the analytical table."""
    warehouse = Warehouse.scratch(spark)
    sync_once(read_table(spark, data_dir, "payments"), warehouse)
    return warehouse[PAYMENT_VERSIONS].rows().drop("loaded_at")


def sync_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead letters produced by the initial sync."""
    warehouse = Warehouse.scratch(spark)
    sync_once(read_table(spark, data_dir, "payments"), warehouse)
    return warehouse[DEAD_LETTERS].rows()


def sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the sync from its stored watermarks and return the current payment versions."""
    source = read_table(spark, data_dir, "payments")
    warehouse = Warehouse.scratch(spark).load(
        data_dir, PAYMENT_VERSIONS, SYNC_WATERMARKS
    )
    sync_once(source, warehouse)
    if not has_converged(source, warehouse[PAYMENT_VERSIONS]):
        log.warning(
            "the newest payments lie behind the insert watermark; run the look-back repair"
        )
    return get_current_versions(warehouse[PAYMENT_VERSIONS].rows()).drop("loaded_at")


def sync_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements upserted by the mutate pass, with their target status before and after."""
    warehouse = Warehouse.scratch(spark).load(
        data_dir, PAYMENT_VERSIONS, SYNC_WATERMARKS
    )
    appended = sync_once(
        read_table(spark, data_dir, "payments"), warehouse, [MUTATE_PASS]
    ).appended
    target = warehouse[PAYMENT_VERSIONS]
    is_new = col("loaded_at") == get_last_load_time(target)
    version_order = struct(*VERSION_ORDER)
    return (
        target.rows(appended.partitions())
        .join(appended.rows(), list(PAYMENT_KEY), "left_semi")
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.max(when(is_new, col("version"))).alias("version"),
            max_by("status", when(~is_new, version_order)).alias("status_before"),
            max_by("status", version_order).alias("status_after"),
        )
        .dropna(subset="version")
    )


def sync_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the watermark commit, sync twice more, and reconcile daily counts."""
    source = read_table(spark, data_dir, "payments")
    warehouse = Warehouse.scratch(spark)
    with suppress(InterruptedError), logged_run(warehouse, FACT_SYNC):
        write_batch(
            get_next_batch(
                filter_time_range(source, end=newest(source) - DAY), warehouse
            ),
            warehouse,
        )
        raise InterruptedError("the drill stopped this run before its commit")
    sync_once(source, warehouse.reopened())
    last_run = sync_once(source, warehouse.reopened())

    day = utc_day("created_at").alias("day")
    count = F.count("*")
    target = get_current_versions(warehouse[PAYMENT_VERSIONS].rows())
    return outer_join_by_key(
        ["day"],
        source.groupBy(day).agg(count.alias("source_rows")),
        target.groupBy(day).agg(
            count.alias("target_rows"), money_sum("amount").alias("target_amount")
        ),
        deduplicate_dead_letters(warehouse[DEAD_LETTERS].rows())
        .groupBy(day)
        .agg(count.alias("dead_letters")),
        last_run.batch.payments.groupBy(day).agg(count.alias("last_run_rows")),
        absent=0,
    )


def sync_lookback_repair(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Run a lookback repair and return the repaired payments with their updated target state."""
    source = read_table(spark, data_dir, "payments")
    warehouse = Warehouse.scratch(spark).load(data_dir, PAYMENT_VERSIONS)
    as_of = newest(source)
    repairs = repair_recent(source, warehouse, lookback, as_of, OUTCOME)
    current_versions = get_current_versions(
        warehouse[PAYMENT_VERSIONS].between(as_of - lookback, as_of + TICK)
    )
    return repairs.join(
        current_versions.select(*PAYMENT_KEY, "status", "settled_at"), list(PAYMENT_KEY)
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and replay the dead letters, and return the outcome of each."""
    warehouse = Warehouse.scratch(spark)
    warehouse[DEAD_LETTERS].append(
        to_dead_letters(read_table(spark, data_dir, "payments"))
    )
    replayed_df = replay_dead_letters(warehouse)
    return replayed_df.select(
        *PAYMENT_KEY, "amount", "status", "type", "outcome", "error"
    )


def sync_feed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily summary and funnel after a sync, full repair and dead-letter replay."""
    source = read_table(spark, data_dir, "payments")
    warehouse = Warehouse.scratch(spark).load(
        data_dir, PAYMENT_VERSIONS, SYNC_WATERMARKS
    )
    rebuild_summaries(warehouse)
    lag_seconds = sync_once(source, warehouse).lag_seconds
    with logged_run(warehouse, REPAIR) as run:
        run.rows_read = run.rows_written = repair(source, warehouse).count()
        run.lag_seconds = lag_seconds
    with logged_run(warehouse, REPLAY) as run:
        replay_counts = replay_dead_letters(warehouse).agg(
            F.count("*"), count_if(isnull("error"))
        )
        run.rows_read, run.rows_written, run.lag_seconds = (
            *replay_counts.first(),
            lag_seconds,
        )
    error_counts = (
        summarize_dead_letters(warehouse[DEAD_LETTERS].rows())
        .groupBy("error")
        .sum("letters")
    )
    log.info(
        "dead letters still waiting, by broken rule: %s", dict(error_counts.collect())
    )

    summary = merge_summaries(warehouse[DAILY_SUMMARY.spec].rows(), DAILY_SUMMARY.key)
    funnel = funnel_trend(warehouse[STATUS_FUNNEL.spec].rows())
    rollup_dfs = {
        DAILY_SUMMARY.name: summary.withColumnRenamed("source_institution", "member"),
        STATUS_FUNNEL.name: funnel.withColumnsRenamed(
            {"status": "member", "row_count": "tx_count"}
        ),
    }
    combined_df = union_by_name(
        df.withColumn("rollup_name", lit(name)) for name, df in rollup_dfs.items()
    )
    return combined_df.select(
        "rollup_name",
        "day",
        "type",
        "member",
        "tx_count",
        "total_amount",
        "avg_settle_seconds",
    )


def refresh_institution_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the institution lookup table after two refreshes; the second overwrites the first."""
    institutions = read_table(spark, data_dir, "institutions")
    warehouse = Warehouse.scratch(spark)
    refresh_institutions(institutions, warehouse)
    snapshot = refresh_institutions(institutions, warehouse)
    warehouse.reclaim()
    return snapshot
