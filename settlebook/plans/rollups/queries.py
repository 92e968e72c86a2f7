"""Rollup jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from settlebook.instants import DAY
from settlebook.operators.ranges import newest
from settlebook.plans.maintenance.retention import get_purge_cutoff
from settlebook.plans.rollups import audits, readers
from settlebook.plans.rollups.definitions import (
    DAILY_SETTLEMENT,
    DAILY_SUMMARY,
    FACT_ROLLUPS,
    HOURLY_VOLUME,
    LATENCY_SKETCHES,
    PAYER_SKETCHES,
    STATUS_FUNNEL,
    Rollup,
)
from settlebook.plans.rollups.refresh import (
    DAILY_POLICY,
    HOURLY_POLICY,
    RefreshPolicy,
    rebuild_rollup,
    rebuild_rollups,
    refresh_changed_days,
    refresh_recent,
)
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse


def materialize_rollup(rollup: Rollup, payments: DataFrame) -> DataFrame:
    """Write a rollup of the payments to a scratch warehouse and read it back."""
    return rebuild_rollup(
        Warehouse.scratch(payments.sparkSession), rollup, payments
    ).rows()


def rollup_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize payment count and total amount per hour, type and status."""
    return materialize_rollup(HOURLY_VOLUME, read_table(spark, data_dir, "payments"))


def rollup_daily_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize status counts, total amount and settlement latency per day and institution."""
    return materialize_rollup(DAILY_SETTLEMENT, read_table(spark, data_dir, "payments"))


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = HOURLY_POLICY
) -> DataFrame:
    """Build the hourly rollup as of one day before the last load, then refresh it once."""
    versions = read_table(spark, data_dir, "payment_versions")
    return _build_and_refresh(HOURLY_VOLUME, versions, policy, age=DAY)


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = DAILY_POLICY
) -> DataFrame:
    """Build the daily settlement rollup as of three days before the last load, then refresh it."""
    versions = read_table(spark, data_dir, "payment_versions")
    return _build_and_refresh(DAILY_SETTLEMENT, versions, policy, age=3 * DAY)


def refresh_rollup_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a day-old hourly rollup, then bring it up to date by recomputing the changed days."""
    versions = read_table(spark, data_dir, "payment_versions")
    warehouse = Warehouse.scratch(spark)
    built_at = newest(versions, "loaded_at") - DAY
    table = rebuild_rollup(
        warehouse, HOURLY_VOLUME, get_current_versions(versions, loaded_by=built_at)
    )
    refresh_changed_days(warehouse, HOURLY_VOLUME, versions, loaded_after=built_at)
    return table.rows()


def rollup_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean and 95th percentile of amounts per day, institution and type."""
    return readers.daily_figures(
        materialize_rollup(DAILY_SUMMARY, _read_current_payments(spark, data_dir))
    )


def summary_top_institution_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten institution and type pairs by count, from the stored daily summaries."""
    summaries = materialize_rollup(
        DAILY_SUMMARY, _read_current_payments(spark, data_dir)
    )
    return readers.busiest_pairs(summaries, read_table(spark, data_dir, "institutions"))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and mean settlement latency per type and status, from the stored funnel."""
    return readers.compute_funnel_totals(
        materialize_rollup(STATUS_FUNNEL, _read_current_payments(spark, data_dir))
    )


def latency_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly settlement latency percentiles per institution from daily sketches."""
    payments = read_table(spark, data_dir, "payments")
    return readers.monthly_latency(materialize_rollup(LATENCY_SKETCHES, payments))


def active_payers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payer accounts per month and institution from daily sketches."""
    return readers.monthly_payers(
        materialize_rollup(PAYER_SKETCHES, read_table(spark, data_dir, "payments"))
    )


def rollup_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rollups built from raw inserts overstate the deduplicated totals."""
    return audits.measure_double_counting(
        read_table(spark, data_dir, "payment_versions")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving changes that fall outside the refresh windows."""
    return audits.measure_arrival_delays(
        read_table(spark, data_dir, "payment_versions")
    )


def rollup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the stored rollups cover the days of raw data that a purge would drop."""
    payments = read_table(spark, data_dir, "payments")
    warehouse = Warehouse.scratch(spark)
    rebuild_rollups(warehouse, FACT_ROLLUPS, payments)
    return audits.check_rollup_coverage(
        warehouse, payments, before=get_purge_cutoff(newest(payments))
    )


def _read_current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_versions(read_table(spark, data_dir, "payment_versions"))


def _build_and_refresh(
    rollup: Rollup, versions: DataFrame, policy: RefreshPolicy, age: timedelta
) -> DataFrame:
    warehouse = Warehouse.scratch(versions.sparkSession)
    last_loaded_at = newest(versions, "loaded_at")
    table = rebuild_rollup(
        warehouse,
        rollup,
        get_current_versions(versions, loaded_by=last_loaded_at - age),
    )
    refresh_recent(
        warehouse, rollup, get_current_versions(versions), last_loaded_at, policy
    )
    return table.rows()
