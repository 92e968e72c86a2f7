"""Entry points that run the monitoring reports on a directory of input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from settlebook.instants import DAY, HOUR
from settlebook.model import PAYMENT_KEY
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.monitoring import (
    alerts,
    forecast,
    freshness,
    risk,
    runs,
    watchdog,
)
from settlebook.plans.sync.dead_letters import to_dead_letters
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import DEAD_LETTERS


def job_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's last successful run, current lag, errors and rejected rows."""
    return runs.build_status_board(read_table(spark, data_dir, "job_runs"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently started runs."""
    return runs.get_recent_runs(read_table(spark, data_dir, "job_runs"))


def sync_lag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag and row count of each successful run of the main sync."""
    return runs.get_lag_series(read_table(spark, data_dir, "job_runs"))


def sync_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main sync's row count, duration and lag per minute."""
    return runs.compute_throughput_per_minute(read_table(spark, data_dir, "job_runs"))


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments rejected by the sync, by sender and validation rule."""
    table = Warehouse.scratch(spark)[DEAD_LETTERS]
    table.append(to_dead_letters(read_table(spark, data_dir, "payments")))
    return runs.summarize_dead_letters(table.rows())


def freshness_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytical table's lag behind the source and the status of the last sync run."""
    return freshness.gap(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "payment_versions"),
        read_table(spark, data_dir, "job_runs"),
    )


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark, lag and backlog for each sync pass."""
    return freshness.compute_watermark_lag(
        read_table(spark, data_dir, "sync_watermarks"),
        read_table(spark, data_dir, "payments"),
    )


def lag_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which the lag alert would have fired."""
    return alerts.find_lag_episodes(read_table(spark, data_dir, "job_runs"))


def zero_volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business-hour gaps of over ten minutes with no payments in the analytical table."""
    return alerts.silences(
        read_table(spark, data_dir, "payment_versions"),
        read_table(spark, data_dir, "payments"),
    )


def failure_rate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which an institution's failure rate spiked above its baseline."""
    return alerts.detect_failure_spikes(read_table(spark, data_dir, "payment_versions"))


def backup_age_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store has a successful backup from the last 24 hours."""
    return alerts.get_backup_statuses(read_table(spark, data_dir, "job_runs"))


def firing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently firing alerts across all four rules."""
    return alerts.get_firing_alerts(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "payment_versions"),
        read_table(spark, data_dir, "job_runs"),
    )


def alert_watchdog(
    spark: SparkSession, data_dir: str, horizon: timedelta = 72 * HOUR
) -> DataFrame:
    """Report when zero-volume and backup alerts fire and resolve, up to `horizon` past the data."""
    versions, job_runs = (
        read_table(spark, data_dir, n) for n in ("payment_versions", "job_runs")
    )
    data_end = max(newest(versions, "loaded_at"), newest(job_runs, "finished_at"))
    warehouse = Warehouse.scratch(spark)
    for end_time in (data_end, data_end + horizon):
        watchdog.watch(versions, job_runs, warehouse.reopened(), end_time)
    return watchdog.build_alert_episodes(warehouse[watchdog.ALERT_LOG].rows())


def volume_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume with its forecast and prediction interval for the last 28 full days."""
    return forecast.forecast_hourly_volume(read_table(spark, data_dir, "payments"))


def failure_risk_model(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Predict each recent payment's failure probability with a model trained on earlier payments."""
    return _score_recent_payments(spark, data_dir, days).select(
        *PAYMENT_KEY, "failed", "risk"
    )


def risk_adjusted_failures(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare recent failures per institution and hour with the failure model's predictions."""
    return risk.compare_failures_to_expected(
        _score_recent_payments(spark, data_dir, days)
    )


def _score_recent_payments(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    payments = read_table(spark, data_dir, "payments")
    train_cutoff = newest(payments) - days * DAY
    features = risk.build_features(payments, read_table(spark, data_dir, "accounts"))
    model = risk.fit(filter_time_range(features, end=train_cutoff))
    return model.score(filter_time_range(features, train_cutoff))
