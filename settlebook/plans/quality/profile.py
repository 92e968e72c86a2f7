"""Payment profiling statistics for a quick sanity check after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayname, dayofweek, lit

from settlebook.functions.exact import from_cents, percent, rounded_ratio, to_cents
from settlebook.functions.times import utc_day, utc_hour
from settlebook.model import MONEY
from settlebook.operators.percentiles import exact_percentiles


def compute_value_distribution(payments: DataFrame, *dimensions: str) -> DataFrame:
    """Compute the count and percentage of every value of each dimension in one scan."""
    counts = (
        payments.groupBy(*dimensions)
        .count()
        .unpivot("count", list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("tx_count"))
        .withColumn("total", F.sum("tx_count").over(Window.partitionBy("dimension")))
    )
    return counts.withColumn("pct", percent("tx_count", "total")).drop("total")


def count_by_weekday(payments: DataFrame) -> DataFrame:
    """Count payments per UTC day of the week, where 0 is Sunday."""
    daily_counts = payments.groupBy(utc_day("created_at").alias("day")).count()
    return daily_counts.groupBy(
        (dayofweek("day") - 1).alias("dow"), dayname("day").alias("weekday")
    ).agg(F.sum("count").alias("tx_count"))


def count_by_hour(payments: DataFrame) -> DataFrame:
    """Count payments per UTC hour of the day."""
    by_hour = payments.groupBy(utc_hour("created_at").alias("hour_of_day"))
    return by_hour.agg(count("*").alias("tx_count"))


def compute_amount_stats(payments: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, exact median and exact 95th percentile of all amounts."""
    stats_in_cents = exact_percentiles(
        payments, [], to_cents("amount"), {"median": 0.5, "p95": 0.95}
    )
    cents_per_unit = lit(100)
    return stats_in_cents.select(
        col("row_count").alias("tx_count"),
        from_cents("least").alias("min_amount"),
        rounded_ratio("median", cents_per_unit, MONEY).alias("median_amount"),
        rounded_ratio("total", cents_per_unit * col("value_count"), MONEY).alias(
            "avg_amount"
        ),
        rounded_ratio("p95", cents_per_unit, MONEY).alias("p95_amount"),
        from_cents("greatest").alias("max_amount"),
    )
