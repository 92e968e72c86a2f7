"""Compute final metrics from mergeable rollups, at the stored grain or any coarser one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
)
from pyspark.sql.types import DecimalType

from settlebook.functions.exact import from_cents, mean_of, money_sum, rounded_ratio
from settlebook.functions.times import MICROS_PER_SECOND
from settlebook.model import MONEY
from settlebook.plans.reports.names import with_institution


def merge_summaries(summaries: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge daily summaries into the count, total and approximate p95 of amounts per group."""
    p95_cents = _quantile(kll_merge_agg_bigint("amount_sketch"), 0.95)
    return summaries.groupBy(*group_columns).agg(
        F.sum("tx_count").alias("tx_count"),
        money_sum("total_amount").alias("total_amount"),
        from_cents(p95_cents).alias("p95_amount"),
    )


def daily_figures(summaries: DataFrame) -> DataFrame:
    """Return the daily summary metrics at their stored grain, including the mean amount."""
    group_columns = ["day", "source_institution", "type"]
    return merge_summaries(summaries, group_columns).select(
        *group_columns,
        "tx_count",
        "total_amount",
        mean_of("total_amount", "tx_count").alias("avg_amount"),
        col("p95_amount").cast("double"),
    )


def busiest_pairs(
    summaries: DataFrame, institutions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top institution and type pairs by payment count across all days."""
    group_columns = ["source_institution", "type"]
    top_pairs = (
        merge_summaries(summaries, group_columns)
        .orderBy(desc("tx_count"), *group_columns)
        .limit(top_n)
    )
    return with_institution(
        top_pairs, institutions, "institution_name", default=""
    ).select(
        *group_columns,
        "institution_name",
        "tx_count",
        "total_amount",
        rounded_ratio("total_amount", "tx_count", MONEY).alias("avg_amount"),
        "p95_amount",
    )


def compute_funnel_totals(funnel: DataFrame) -> DataFrame:
    """Return payment count and mean settlement latency per type and status across all days."""
    avg_latency = rounded_ratio(
        F.sum("sum_settle_seconds"), F.sum("timed_count"), DecimalType(20, 1)
    )
    totals = funnel.groupBy("type", "status").agg(
        F.sum("tx_count").alias("tx_count"), avg_latency.alias("avg_settle_seconds")
    )
    return totals.filter(col("tx_count") > 0)


def funnel_trend(funnel: DataFrame) -> DataFrame:
    """Return the daily funnel, merging partial aggregates and corrections from all batches."""
    daily_totals = funnel.groupBy("day", "type", "status").agg(
        F.sum("tx_count").alias("row_count"),
        F.sum("timed_count").alias("timed_count"),
        mean_of(F.sum("sum_settle_seconds"), F.sum("timed_count")).alias(
            "avg_settle_seconds"
        ),
    )
    return daily_totals.filter(col("row_count") > 0)


def monthly_latency(sketches: DataFrame) -> DataFrame:
    """Estimate p95 and p99 settlement latency per month and institution."""
    merged_sketch = kll_merge_agg_bigint("latency_sketch")
    return _group_by_month(sketches).agg(
        F.sum("settled_count").alias("settled_count"),
        _distinct_days().alias("day_count"),
        F.max("max_latency_s").cast("double").alias("max_latency_s"),
        (_quantile(merged_sketch, 0.95) / MICROS_PER_SECOND).alias("p95_latency_s"),
        (_quantile(merged_sketch, 0.99) / MICROS_PER_SECOND).alias("p99_latency_s"),
    )


def monthly_payers(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct payer accounts per month and institution."""
    return _group_by_month(sketches).agg(
        F.sum("tx_count").alias("tx_count"),
        hll_sketch_estimate(hll_union_agg("payer_sketch")).alias("payers"),
    )


def _group_by_month(daily_df: DataFrame) -> GroupedData:
    return daily_df.groupBy(trunc("day", "month").alias("month"), "source_institution")


def _distinct_days() -> Column:
    """Count the distinct days within a month, aggregating a bitmask to avoid a second shuffle."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("day"))
    return bit_count(bit_or(day_bit)).cast("long")


def _quantile(sketch: Column, probability: float) -> Column:
    return kll_sketch_get_quantile_bigint(sketch, lit(probability))
