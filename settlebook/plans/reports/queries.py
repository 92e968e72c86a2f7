"""Reports that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators.ranges import (
    filter_time_range,
    newest,
    filter_trailing_window,
)
from settlebook.plans.reports import accounts, fees, live, settlement, volume
from settlebook.plans.rollups.definitions import DAILY_SETTLEMENT, HOURLY_VOLUME
from settlebook.plans.rollups.queries import materialize_rollup
from settlebook.sources.inputs import read_table


def monthly_volume(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Return count and amount per month, type and status from the materialized hourly rollup."""
    payments = read_table(spark, data_dir, "payments")
    as_of = newest(payments)
    rollup = materialize_rollup(
        HOURLY_VOLUME,
        filter_time_range(payments, volume.get_report_start(as_of, months)),
    )
    return volume.compute_monthly_volume(rollup, months, as_of)


def top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 institutions by amount over 90 days from the materialized daily rollup."""
    payments = read_table(spark, data_dir, "payments")
    as_of = newest(payments)
    rollup = materialize_rollup(
        DAILY_SETTLEMENT,
        filter_trailing_window(payments, settlement.RANKING_WINDOW, as_of),
    )
    return settlement.rank_institutions(
        rollup, read_table(spark, data_dir, "institutions"), as_of
    )


def gapfill_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series for the last 48 complete hours."""
    return volume.build_hourly_series(read_table(spark, data_dir, "payments"))


def gapfill_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series per institution for the last 30 days."""
    return volume.build_hourly_series_by_institution(
        read_table(spark, data_dir, "payments")
    )


def settlement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact settlement latency percentiles per institution over 90 days."""
    return settlement.compute_latency_percentiles(
        read_table(spark, data_dir, "payments")
    )


def daily_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact settlement latency percentiles per day and institution."""
    return settlement.compute_daily_percentiles(read_table(spark, data_dir, "payments"))


def latency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean settlement latency per payment type."""
    return settlement.compute_mean_latency_by_type(
        read_table(spark, data_dir, "payments")
    )


def settlement_window_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each institution's compliance with its settlement window."""
    return settlement.count_window_breaches(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "institutions"),
    )


def institution_setting_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments sent over the daily cap, on an unsupported rail or by an inactive institution."""
    return settlement.find_setting_breaches(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "institutions"),
    )


def pix_success_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly Pix success rate per institution and its day-over-day change."""
    return live.compare_success_to_yesterday(
        read_table(spark, data_dir, "payment_versions"),
        read_table(spark, data_dir, "institutions"),
    )


def realtime_volume(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Return payment count and amount per type over the last `minutes` of the analytical table."""
    return live.get_recent_volume(
        read_table(spark, data_dir, "payment_versions"), minutes
    )


def institution_health(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 60,
    institution: str | None = None,
) -> DataFrame:
    """Return success/failure rates per institution over the last `minutes` of the analytical table."""
    versions = read_table(spark, data_dir, "payment_versions")
    return live.get_health_metrics(
        versions, read_table(spark, data_dir, "institutions"), minutes, institution
    )


def pix_top_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 institutions by number of Pix payments sent."""
    return live.get_top_senders(
        read_table(spark, data_dir, "payment_versions"),
        read_table(spark, data_dir, "institutions"),
    )


def active_accounts_report(
    spark: SparkSession, data_dir: str, institution: str | None = None
) -> DataFrame:
    """Summarize active legacy accounts and their balances per institution and account type."""
    return accounts.summarize_active_balances(
        read_table(spark, data_dir, "legacy_accounts"),
        read_table(spark, data_dir, "institutions"),
        institution,
    )


def accounts_over_limit(
    spark: SparkSession, data_dir: str, institution: str | None = None
) -> DataFrame:
    """Return the 100 highest-balance accounts over their daily limit at active D+1 institutions."""
    return accounts.find_accounts_over_daily_limit(
        read_table(spark, data_dir, "legacy_accounts"),
        read_table(spark, data_dir, "legacy_users"),
        read_table(spark, data_dir, "account_limits"),
        read_table(spark, data_dir, "institutions"),
        read_table(spark, data_dir, "institution_partners"),
        institution=institution,
    )


def monthly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fees per month, institution and type, with the active partners' share."""
    return fees.compute_monthly_fees(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "institutions"),
        read_table(spark, data_dir, "institution_partners"),
    )
