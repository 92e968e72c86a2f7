"""Hourly payment volume forecast with a prediction interval for anomaly detection.

Each hour's forecast is the product of three factors estimated from prior days: the recent daily
level, a weekday weight and the hour's share of daily volume. All three estimates are robust to
outliers, so a single outage or spike does not become the next day's baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    nullif,
    percentile,
    sqrt,
    try_divide,
    weekday,
)

from settlebook.functions.times import time_bucket, utc_day, utc_hour
from settlebook.instants import DAY, HOUR, floor_instant
from settlebook.operators.gapfill import gapfill
from settlebook.operators.ranges import filter_time_range, newest

PATTERN_WEEKS = 8
# Number of prior days in the rolling median for the baseline level.
LEVEL_DAYS = 3
# Approximate relative uncertainty of the underlying rate, in addition to Poisson noise.
RATE_UNCERTAINTY = 0.35
BAND_DEVIATIONS = 2


def forecast_hourly_volume(
    payments: DataFrame, days: int = 28, as_of: datetime | None = None
) -> DataFrame:
    """Compare hourly volume over the last `days` full days with a forecast from prior days only."""
    end = floor_instant(as_of or newest(payments), DAY)
    start = end - (days + LEVEL_DAYS + 7 * PATTERN_WEEKS) * DAY
    hourly_counts = (
        filter_time_range(payments, start, end)
        .groupBy(time_bucket("created_at", HOUR).alias("bucket"))
        .agg(count("*").alias("actual"))
    )
    hourly_forecast = (
        gapfill(hourly_counts, start, end, HOUR, zero=["actual"])
        .withColumns({"day": utc_day("bucket"), "hour": utc_hour("bucket")})
        .withColumn("day_total", F.sum("actual").over(Window.partitionBy("day")))
        .withColumns({"hour_share": _hour_share(), "weekday_weight": _weekday_weight()})
        .withColumn(
            "expected", _baseline_level() * col("weekday_weight") * col("hour_share")
        )
    )
    expected = col("expected")
    margin = BAND_DEVIATIONS * sqrt(expected + (RATE_UNCERTAINTY * expected) ** 2)
    low = greatest(expected - margin, lit(0.0))
    high = expected + margin
    return filter_time_range(hourly_forecast, end - days * DAY, end, "bucket").select(
        "bucket",
        "actual",
        "expected",
        low.alias("band_low"),
        high.alias("band_high"),
        (~col("actual").between(low, high)).alias("unusual"),
    )


def _prior_days_window(days: int, *partition_cols: Column) -> WindowSpec:
    """Return a window over the same hour on prior days. Assumes one row per day and hour."""
    return (
        Window.partitionBy("hour", *partition_cols)
        .orderBy("day")
        .rowsBetween(-days, -1)
    )


def _hour_share() -> Column:
    """Return the hour's mean share over days with payments, smoothed by a one-day uniform prior."""
    share = try_divide("actual", "day_total")
    window = _prior_days_window(7 * PATTERN_WEEKS)
    share_sum = coalesce(F.sum(share).over(window), lit(0))
    return (share_sum + 1 / 24) / (count(share).over(window) + 1)


def _weekday_weight() -> Column:
    """Return the weekday's geometric mean volume relative to that of all days with payments."""
    log_volume = log(nullif("day_total", lit(0)))
    weekday_mean = avg(log_volume).over(
        _prior_days_window(PATTERN_WEEKS, weekday("day"))
    )
    return coalesce(
        exp(weekday_mean - avg(log_volume).over(_prior_days_window(7 * PATTERN_WEEKS))),
        lit(1),
    )


def _baseline_level() -> Column:
    """Return the median daily volume of recent days, adjusted for weekday seasonality."""
    adjusted_volume = col("day_total") / col("weekday_weight")
    return percentile(adjusted_volume, 0.5).over(_prior_days_window(LEVEL_DAYS))
