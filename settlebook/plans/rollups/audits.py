"""Read-only data quality checks for the rollups."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from settlebook.functions.exact import count_sum, money_sum
from settlebook.functions.times import (
    MICROS_PER_SECOND,
    day_start,
    micros_between,
    utc_day,
    utc_month,
)
from settlebook.instants import DAY, HOUR, TICK, midnight
from settlebook.model import MONEY_TOTAL, PAYMENT_KEY
from settlebook.operators.combine import union_by_name
from settlebook.operators.ranges import filter_time_range
from settlebook.plans.rollups.definitions import FACT_ROLLUPS, Rollup
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.warehouse import Warehouse

DELAY_THRESHOLDS = {"over_1_hour": HOUR, "over_3_days": 3 * DAY, "over_7_days": 7 * DAY}


def measure_double_counting(versions: DataFrame) -> DataFrame:
    """Compare totals of all inserted rows with totals of current versions, per day and type."""
    combined_df = versions.withColumn("inserted", lit(True)).unionByName(
        get_current_versions(versions).withColumn("inserted", lit(False))
    )
    is_inserted = col("inserted")
    sign = when(is_inserted, 1).otherwise(-1)
    return combined_df.groupBy(utc_day("created_at").alias("day"), "type").agg(
        count_if(is_inserted).alias("inserted_rows"),
        money_sum("amount", is_inserted).alias("inserted_amount"),
        count_if(~is_inserted).alias("current_rows"),
        money_sum("amount", ~is_inserted).alias("current_amount"),
        F.sum(sign).alias("excess_rows"),
        F.sum(col("amount") * sign).cast(MONEY_TOTAL).alias("excess_amount"),
    )


def measure_arrival_delays(versions: DataFrame) -> DataFrame:
    """Compare the arrival delays of changes with the refresh windows, per month and type."""
    changes = versions.groupBy(*PAYMENT_KEY, "type", "version", "status").agg(
        F.min("loaded_at").alias("arrived_at")
    )
    delay = micros_between("created_at", "arrived_at")
    return changes.groupBy(utc_month("created_at").alias("month"), "type").agg(
        count("*").alias("changes"),
        *(
            count_if(delay > threshold // TICK).alias(name)
            for name, threshold in DELAY_THRESHOLDS.items()
        ),
        (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_s"),
    )


def check_rollup_coverage(
    warehouse: Warehouse,
    payments: DataFrame,
    before: date,
    rollups: Iterable[Rollup] = FACT_ROLLUPS,
) -> DataFrame:
    """Return each rollup's time range and whether it counts all payments older than `before`."""
    daily_counts = (
        filter_time_range(payments, end=midnight(before))
        .groupBy(utc_day("created_at"))
        .count()
    )
    old_days, old_rows = daily_counts.agg(count("*"), count_sum("count")).first()

    def compute_coverage(rollup: Rollup) -> DataFrame:
        time_column = rollup.spec.time_column
        bucket = day_start(time_column) if rollup.width == DAY else col(time_column)
        covered_rows = count_sum("tx_count", rollup.spec.day() < before)
        return (
            warehouse[rollup.spec]
            .rows()
            .agg(
                lit(rollup.name).alias("rollup_name"),
                F.min(bucket).alias("bucket_min"),
                F.max(bucket).alias("bucket_max"),
                count("*").alias("rollup_rows"),
                lit(old_days).cast("long").alias("old_days"),
                lit(old_rows).cast("long").alias("old_rows"),
                covered_rows.alias("old_rows_covered"),
                (covered_rows == old_rows).alias("covered"),
            )
        )

    return union_by_name(map(compute_coverage, rollups))
