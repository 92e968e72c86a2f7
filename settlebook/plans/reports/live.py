"""Dashboard metrics from the analytical table, deduplicated to each payment's current version."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, nullif, when
from pyspark.sql.types import DecimalType

from settlebook.functions.exact import money_sum, percent, rounded_ratio
from settlebook.functions.times import shift_timestamp, time_bucket
from settlebook.instants import DAY, HOUR, MINUTE
from settlebook.model import MONEY_TOTAL, PAYMENT_KEY, VERSION_ORDER
from settlebook.operators.ranges import newest, filter_trailing_window
from settlebook.operators.sizes import coalesce_if_small
from settlebook.plans.reports.names import with_institution
from settlebook.plans.versions.history import get_current_versions

MAX_VOLUME_MINUTES = 1_440
MAX_HEALTH_MINUTES = 10_080
RATE_TYPE = DecimalType(5, 4)


def compare_success_to_yesterday(
    versions: DataFrame,
    institutions: DataFrame,
    payment_type: str = "pix",
    as_of: datetime | None = None,
) -> DataFrame:
    """Compare each institution's hourly success rate over 24 hours with the same hour a day earlier.

    Yesterday's timestamps are shifted forward by a day so that both days aggregate into the same
    buckets, which needs only one scan and avoids a self-join.
    """
    as_of = as_of or newest(versions)
    is_today = col("created_at") > as_of - DAY
    is_settled = col("status") == "settled"
    aligned_ts = when(is_today, col("created_at")).otherwise(
        shift_timestamp("created_at", DAY)
    )
    hourly_counts = (
        _get_recent_payments(versions, 2 * DAY, as_of)
        .filter(col("type") == payment_type)
        .groupBy("source_institution", time_bucket(aligned_ts, HOUR).alias("bucket"))
        .agg(
            count_if(is_today).alias("tx_today"),
            count_if(is_today & is_settled).alias("settled_today"),
            count_if(~is_today).alias("tx_yesterday"),
            count_if(~is_today & is_settled).alias("settled_yesterday"),
        )
        .filter(col("tx_today") > 0)
    )
    # Scale both rates to a common denominator so that the relative change is an exact ratio.
    today_numerator = col("settled_today").cast("decimal(14,0)") * col("tx_yesterday")
    yesterday_numerator = col("settled_yesterday").cast("decimal(14,0)") * col(
        "tx_today"
    )
    return with_institution(
        hourly_counts, institutions, "institution_name", default=""
    ).select(
        "source_institution",
        "bucket",
        "institution_name",
        "tx_today",
        percent("settled_today", "tx_today").alias("success_pct_today"),
        percent("settled_yesterday", "tx_yesterday").alias("success_pct_yesterday"),
        rounded_ratio(
            (today_numerator - yesterday_numerator) * 100,
            yesterday_numerator,
            DecimalType(20, 1),
        ).alias("delta_pct"),
    )


def get_recent_volume(
    versions: DataFrame, minutes: int = 5, as_of: datetime | None = None
) -> DataFrame:
    """Return payment count and amount per type over the last `minutes`, with grand totals."""
    lookback = _validate_minutes(minutes, MAX_VOLUME_MINUTES)
    as_of = as_of or newest(versions)
    totals_by_type = (
        _get_recent_payments(versions, lookback, as_of)
        .groupBy("type")
        .agg(count("*").alias("tx_count"), money_sum("amount").alias("sum_amount"))
    )
    global_window = Window.partitionBy()
    return totals_by_type.withColumns(
        {
            "total_count": F.sum("tx_count").over(global_window),
            "total_amount": F.sum("sum_amount").over(global_window).cast(MONEY_TOTAL),
            "as_of": lit(as_of),
        }
    )


def get_health_metrics(
    versions: DataFrame,
    institutions: DataFrame,
    minutes: int = 60,
    institution: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return counts and success/failure rates over the last `minutes`, for one or all institutions."""
    lookback = _validate_minutes(minutes, MAX_HEALTH_MINUTES)
    recent_payments = _get_recent_payments(versions, lookback, as_of)
    if institution is not None:
        recent_payments = recent_payments.filter(
            col("source_institution") == institution
        )
    totals = recent_payments.groupBy("source_institution").agg(
        count("*").alias("tx_count"),
        count_if(col("status") == "settled").alias("settled_count"),
        count_if(col("status") == "failed").alias("failed_count"),
    )
    return with_institution(totals, institutions, "institution_name").select(
        "source_institution",
        nullif("institution_name", lit("")).alias("institution_name"),
        "tx_count",
        "settled_count",
        "failed_count",
        rounded_ratio("settled_count", "tx_count", RATE_TYPE).alias("success_rate"),
        rounded_ratio("failed_count", "tx_count", RATE_TYPE).alias("failure_rate"),
    )


def get_top_senders(
    versions: DataFrame,
    institutions: DataFrame,
    payment_type: str = "pix",
    top: int = 10,
) -> DataFrame:
    """Return the top source institutions by count of `payment_type` payments (`<type>_tx`)."""
    count_col = f"{payment_type}_tx"
    senders = (
        get_current_versions(versions)
        .filter(col("type") == payment_type)
        .groupBy("source_institution")
        .agg(count("*").alias(count_col))
    )
    institution_cols = ["institution_name", "settlement_window"]
    return (
        with_institution(
            senders,
            institutions,
            *institution_cols,
            institution_type="type",
            default="",
        )
        .select("source_institution", *institution_cols, "institution_type", count_col)
        .orderBy(desc(count_col), "source_institution")
        .limit(top)
    )


def _get_recent_payments(
    versions: DataFrame, lookback: timedelta, as_of: datetime | None
) -> DataFrame:
    recent_versions = filter_trailing_window(
        versions, lookback, as_of, include_start=False
    )
    report_cols = ("source_institution", "type", "status", "amount")
    return get_current_versions(
        coalesce_if_small(
            recent_versions.select(*PAYMENT_KEY, *VERSION_ORDER, *report_cols)
        )
    )


def _validate_minutes(minutes: int, max_minutes: int) -> timedelta:
    if not 1 <= minutes <= max_minutes:
        raise ValueError(
            f"the window must be 1 to {max_minutes} minutes, not {minutes}"
        )
    return minutes * MINUTE
