"""Payment volume over time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from settlebook.functions.exact import mean_of, money_sum
from settlebook.functions.times import time_bucket, utc_month
from settlebook.instants import DAY, HOUR, floor_instant, midnight, months_before
from settlebook.operators.gapfill import gapfill
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.operators.sizes import coalesce_if_small


def get_report_start(as_of: datetime, months: int = 6) -> datetime:
    """Return the start of a report covering the current month and the previous `months` months."""
    return midnight(months_before(as_of.date().replace(day=1), months))


def compute_monthly_volume(
    hourly_volume: DataFrame, months: int = 6, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the hourly rollup into payment count and amount per month, type and status."""
    as_of = as_of or newest(hourly_volume, "bucket")
    end = floor_instant(as_of, HOUR) + HOUR
    return (
        filter_time_range(
            coalesce_if_small(hourly_volume),
            get_report_start(as_of, months),
            end,
            "bucket",
        )
        .groupBy(utc_month("bucket").alias("month"), "type", "status")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def build_hourly_series(
    payments: DataFrame, lookback: timedelta = 48 * HOUR, as_of: datetime | None = None
) -> DataFrame:
    """Build a series of complete hours with zero-filled, forward-filled and interpolated counts."""
    start, end = _get_hour_aligned_range(payments, lookback, as_of)
    hourly_totals = _aggregate_by_hour(filter_time_range(payments, start, end))
    count_cols = ["tx_count"]
    filled = gapfill(
        hourly_totals,
        start,
        end,
        HOUR,
        zero=[*count_cols, "total_amount"],
        carry=count_cols,
        interpolate=count_cols,
    )
    return filled.select(
        "bucket",
        col("tx_count").alias("tx_count_zero"),
        "tx_count_locf",
        "tx_count_interp",
        "total_amount",
    )


def build_hourly_series_by_institution(
    payments: DataFrame, lookback: timedelta = 30 * DAY, as_of: datetime | None = None
) -> DataFrame:
    """Build a gap-filled series of complete hours per institution over the lookback window.

    The count is a per-interval total, so empty hours are zero-filled. The mean amount is a gauge,
    so it is forward-filled and interpolated.
    """
    start, end = _get_hour_aligned_range(payments, lookback, as_of)
    group_cols = ["source_institution"]
    mean_cols = ["avg_amount"]
    hourly_totals = _aggregate_by_hour(
        filter_time_range(payments, start, end), *group_cols
    ).withColumn("avg_amount", mean_of("total_amount", "tx_count"))
    return gapfill(
        hourly_totals,
        start,
        end,
        HOUR,
        group_cols,
        zero=["tx_count"],
        carry=mean_cols,
        interpolate=mean_cols,
    )


def _get_hour_aligned_range(
    payments: DataFrame, lookback: timedelta, as_of: datetime | None
) -> tuple[datetime, datetime]:
    end = floor_instant(as_of or newest(payments), HOUR)
    return end - lookback, end


def _aggregate_by_hour(payments: DataFrame, *group_cols: str) -> DataFrame:
    return payments.groupBy(
        *group_cols, time_bucket("created_at", HOUR).alias("bucket")
    ).agg(count("*").alias("tx_count"), money_sum("amount").alias("total_amount"))
