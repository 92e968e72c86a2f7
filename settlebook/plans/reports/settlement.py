"""Reports on institutions' settlement latency and reliability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from settlebook.functions.exact import (
    count_sum,
    exact_seconds,
    money_sum,
    percent,
    rounded_ratio,
    wide_sum,
)
from settlebook.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from settlebook.instants import DAY
from settlebook.model import SETTLEMENT_WINDOWS
from settlebook.operators.percentiles import exact_percentiles
from settlebook.operators.ranges import newest, filter_trailing_window
from settlebook.operators.sizes import coalesce_if_small
from settlebook.plans.reports.names import with_institution

RANKING_WINDOW = 90 * DAY
LATENCY_PERCENTILES = {"p95_latency_s": 0.95, "p99_latency_s": 0.99}
ONE_DECIMAL_TYPE = DecimalType(20, 1)


def rank_institutions(
    daily_settlement: DataFrame,
    institutions: DataFrame,
    as_of: datetime,
    lookback: timedelta = RANKING_WINDOW,
    top: int = 20,
) -> DataFrame:
    """Return the top institutions by amount sent in the lookback window, using the daily rollup."""
    mean_latency = rounded_ratio(
        F.sum("sum_latency_s"), F.sum("settled_count"), ONE_DECIMAL_TYPE
    )
    totals = (
        filter_trailing_window(
            coalesce_if_small(daily_settlement), lookback, as_of, "day"
        )
        .groupBy("source_institution")
        .agg(
            money_sum("total_amount").alias("volume"),
            mean_latency.alias("avg_latency_s"),
            percent(F.sum("failed_count"), F.sum("tx_count")).alias("failure_rate_pct"),
        )
    )
    return (
        with_institution(totals, institutions, "short_name")
        .select(
            "source_institution",
            "short_name",
            "volume",
            "avg_latency_s",
            "failure_rate_pct",
        )
        .orderBy(desc("volume"), "source_institution")
        .limit(top)
    )


def compute_latency_percentiles(
    payments: DataFrame,
    lookback: timedelta = RANKING_WINDOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute exact p95 and p99 settlement latency per institution over the lookback window."""
    group_cols = ["source_institution"]
    settled = filter_trailing_window(payments, lookback, as_of).filter(
        col("status") == "settled"
    )
    percentiles_micros = exact_percentiles(
        settled, group_cols, _latency_micros(), LATENCY_PERCENTILES
    )
    micros_per_second = lit(MICROS_PER_SECOND)
    return percentiles_micros.select(
        *group_cols,
        col("row_count").alias("settled_count"),
        *(
            rounded_ratio(name, micros_per_second, ONE_DECIMAL_TYPE).alias(name)
            for name in LATENCY_PERCENTILES
        ),
    )


def compute_daily_percentiles(payments: DataFrame) -> DataFrame:
    """Compute exact p95 and p99 settlement latency per day and institution."""
    group_cols = ["day", "source_institution"]
    settled = payments.filter(_is_settled_with_timestamp()).withColumn(
        "day", utc_day("created_at")
    )
    return exact_percentiles(
        settled, group_cols, _latency_micros(), LATENCY_PERCENTILES
    ).select(
        *group_cols,
        col("value_count").alias("settled_count"),
        *(
            (col(name).cast("double") / MICROS_PER_SECOND).alias(name)
            for name in LATENCY_PERCENTILES
        ),
    )


def compute_mean_latency_by_type(payments: DataFrame) -> DataFrame:
    """Compute mean settlement latency per type over all payments with a non-null `settled_at`."""
    settled_count = count("settled_at")
    return payments.groupBy("type").agg(
        settled_count.alias("settled_count"),
        rounded_ratio(
            exact_seconds(wide_sum(_latency_micros())), settled_count, ONE_DECIMAL_TYPE
        ).alias("avg_latency_s"),
    )


def count_window_breaches(
    payments: DataFrame, institutions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count on-time, late and overdue payments against each institution's D+n settlement window.

    Payments are pre-aggregated by days to settle or days pending, so only the aggregates are
    joined to the institutions.
    """
    as_of_date = (as_of or newest(payments)).date()
    is_pending = col("status") == "pending"
    end_date = when(is_pending, lit(as_of_date)).otherwise(utc_day("settled_at"))
    totals_by_age = (
        payments.filter(is_pending | _is_settled_with_timestamp())
        .groupBy(
            col("source_institution").alias("institution_code"),
            "status",
            datediff(end_date, utc_day("created_at")).alias("days"),
        )
        .agg(count("*").alias("tx_count"), F.sum("amount").alias("amount"))
    )
    is_past_due = col("days") > substring("settlement_window", 3, 1).try_cast("int")
    late_count = count_sum("tx_count", ~is_pending & is_past_due)
    return (
        institutions.filter(col("settlement_window").isin(*SETTLEMENT_WINDOWS))
        .join(totals_by_age, "institution_code", "left")
        .groupBy("institution_code", "settlement_window")
        .agg(
            count_sum("tx_count", ~is_pending & ~is_past_due).alias("on_time_count"),
            late_count.alias("late_count"),
            try_divide(late_count * 100, count_sum("tx_count", ~is_pending)).alias(
                "late_pct"
            ),
            count_sum("tx_count", is_pending & is_past_due).alias("overdue_count"),
            money_sum("amount", is_pending & is_past_due).alias("overdue_amount"),
        )
    )


def find_setting_breaches(payments: DataFrame, institutions: DataFrame) -> DataFrame:
    """Find the days on which an institution sent payments that violate its settings."""
    daily_counts = payments.groupBy(
        col("source_institution").alias("institution_code"),
        utc_day("created_at").alias("day"),
    ).agg(
        count("*").alias("tx_count"), count_if(col("type") == "pix").alias("pix_count")
    )
    breach_cols = {
        "over_daily_cap": greatest(col("tx_count") - col("max_tx_per_day"), lit(0)),
        "unsupported_pix": when(col("supports_pix"), 0).otherwise(col("pix_count")),
        "sent_while_inactive": when(col("active"), 0).otherwise(col("tx_count")),
    }
    return (
        daily_counts.join(institutions, "institution_code")
        .withColumns(breach_cols)
        .filter(greatest(*breach_cols) > 0)
        .select("institution_code", "day", "tx_count", *breach_cols)
    )


def _is_settled_with_timestamp() -> Column:
    return (col("status") == "settled") & isnotnull("settled_at")


def _latency_micros() -> Column:
    return micros_between("created_at", "settled_at")
