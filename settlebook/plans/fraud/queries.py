"""Entry points that run the fraud jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.instants import DAY
from settlebook.operators.ranges import (
    filter_time_range,
    newest,
    filter_trailing_window,
)
from settlebook.plans.fraud import anomalies, duplicates, limits, tracing
from settlebook.sources.inputs import read_table


def near_duplicate_payments(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return recent payments that repeat another's amount and institutions within five minutes."""
    return duplicates.find_repeated_payments(
        filter_trailing_window(read_table(spark, data_dir, "payments"), days * DAY)
    )


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical payment pairs with equal amount and institutions within five minutes."""
    return duplicates.find_duplicate_pairs(read_table(spark, data_dir, "payments"))


def account_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that exceeded their per-payment, daily or monthly limit."""
    account_limits = limits.limits_by_account(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "legacy_accounts"),
        read_table(spark, data_dir, "account_limits"),
    )
    return limits.find_limit_breaches(
        read_table(spark, data_dir, "payments"), account_limits
    )


def trace_blocked_funds(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Return accounts that funds recently sent from blocked accounts could have reached."""
    payments = read_table(spark, data_dir, "payments")
    return tracing.trace_from_blocked_accounts(
        payments, read_table(spark, data_dir, "accounts"), days * DAY
    )


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Score recent payments against account profiles fitted on earlier payments."""
    payments = read_table(spark, data_dir, "payments")
    cutoff = newest(payments) - days * DAY
    profiles = anomalies.fit_account_profiles(filter_time_range(payments, end=cutoff))
    accounts = read_table(spark, data_dir, "accounts")
    return anomalies.score_payments(
        filter_time_range(payments, cutoff), profiles, accounts
    )


def anomaly_review_yield(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute precision and recall against confirmed fraud at each anomaly score threshold."""
    scored = payment_anomaly_scores(spark, data_dir, days)
    return anomalies.compute_review_metrics(
        scored, read_table(spark, data_dir, "fraud_reports")
    )
