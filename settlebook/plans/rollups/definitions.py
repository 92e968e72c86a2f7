"""Rollup schemas and aggregations.

Every measure is mergeable: counts, sums, maxima and sketches, never means or percentiles. Rows from
different batches and days can therefore be combined at read time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    kll_sketch_agg_bigint,
    when,
)
from pyspark.sql.types import DataType

from settlebook.functions.exact import exact_seconds, money_sum, to_cents, wide_sum
from settlebook.functions.times import (
    micros_between,
    time_bucket,
    utc_day,
    whole_seconds_between,
)
from settlebook.instants import DAY, HOUR
from settlebook.model import (
    BINARY,
    DATE,
    INSTANT,
    LONG,
    MONEY_TOTAL,
    SECONDS,
    TEXT,
    build_schema,
)
from settlebook.sources.warehouse import TableSpec

# A KLL sketch of this size has a rank error of about 0.3% and stays below 25 kB.
QUANTILE_SKETCH_SIZE = 1_000
# An HLL sketch with 2^15 registers has a standard error of about 0.6% and uses at most 16 kB.
DISTINCT_SKETCH_BITS = 15


@dataclass(frozen=True)
class Rollup:
    """A materialized aggregate of payments: its table spec, time bucket width and aggregation."""

    spec: TableSpec
    width: timedelta
    aggregate: Callable[[DataFrame], DataFrame]

    @property
    def name(self) -> str:
        """The name of the rollup's table."""
        return self.spec.name

    @property
    def key(self) -> tuple[str, ...]:
        """The grouping columns, time column first. They are also the table's sort key."""
        return self.spec.sort_by

    @property
    def counter(self) -> str:
        """The name of the first measure, which counts the payments aggregated into a row."""
        return self.spec.schema.names[len(self.key)]


def hourly_volume(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and total amount per hour, type and status."""
    return payments.groupBy(
        time_bucket("created_at", HOUR).alias("bucket"), "type", "status"
    ).agg(count("*").alias("tx_count"), money_sum("amount").alias("total_amount"))


def daily_settlement(payments: DataFrame) -> DataFrame:
    """Aggregate counts, amount and latency per day and institution. Latency excludes reversals."""
    is_settled = col("status") == "settled"
    latency = when(is_settled, micros_between("created_at", "settled_at"))
    return _group_by_day(payments, "source_institution").agg(
        count("*").alias("tx_count"),
        count_if(is_settled).alias("settled_count"),
        count_if(col("status") == "failed").alias("failed_count"),
        money_sum("amount").alias("total_amount"),
        exact_seconds(wide_sum(latency)).alias("sum_latency_s"),
        exact_seconds(F.max(latency)).alias("max_latency_s"),
    )


def daily_summary(payments: DataFrame) -> DataFrame:
    """Aggregate count, total and a KLL sketch of amounts in cents per day, institution and type."""
    return _group_by_day(payments, "source_institution", "type").agg(
        count("*").alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        kll_sketch_agg_bigint(to_cents("amount"), QUANTILE_SKETCH_SIZE).alias(
            "amount_sketch"
        ),
    )


def status_funnel(payments: DataFrame) -> DataFrame:
    """Aggregate count, total amount and settlement latency per day, type and status.

    Unlike in `daily_settlement`, latency is measured in whole seconds and covers every payment
    with a settlement timestamp, including reversals.
    """
    return _group_by_day(payments, "type", "status").agg(
        count("*").alias("tx_count"),
        money_sum("amount").alias("total_amount"),
        count("settled_at").alias("timed_count"),
        wide_sum(whole_seconds_between("created_at", "settled_at")).alias(
            "sum_settle_seconds"
        ),
    )


def latency_sketches(payments: DataFrame) -> DataFrame:
    """Build a KLL sketch of settlement latency in microseconds per day and institution."""
    latency = micros_between("created_at", "settled_at")
    settled_df = payments.filter(
        (col("status") == "settled") & col("settled_at").isNotNull()
    )
    return _group_by_day(settled_df, "source_institution").agg(
        count("*").alias("settled_count"),
        exact_seconds(F.max(latency)).alias("max_latency_s"),
        kll_sketch_agg_bigint(latency, QUANTILE_SKETCH_SIZE).alias("latency_sketch"),
    )


def payer_sketches(payments: DataFrame) -> DataFrame:
    """Build an HLL sketch of payer accounts per day and institution. No account IDs are stored."""
    return _group_by_day(payments, "source_institution").agg(
        count("*").alias("tx_count"),
        hll_sketch_agg("source_account_id", DISTINCT_SKETCH_BITS).alias("payer_sketch"),
    )


def _group_by_day(payments: DataFrame, *columns: str) -> GroupedData:
    return payments.groupBy(utc_day("created_at").alias("day"), *columns)


def _define_rollup(
    aggregate: Callable[[DataFrame], DataFrame],
    key: tuple[str, ...],
    **measures: DataType,
) -> Rollup:
    """Define a rollup named after its aggregation, partitioned by month as daily data is small."""
    time_column, *dimensions = key
    time_type, width = (DATE, DAY) if time_column == "day" else (INSTANT, HOUR)
    schema = build_schema(
        **{time_column: time_type}, **dict.fromkeys(dimensions, TEXT), **measures
    )
    spec = TableSpec(
        aggregate.__name__,
        schema,
        "month",
        time_column,
        key,
        anchors_reports=width == HOUR,
    )
    return Rollup(spec, width, aggregate)


HOURLY_VOLUME = _define_rollup(
    hourly_volume, ("bucket", "type", "status"), tx_count=LONG, total_amount=MONEY_TOTAL
)
DAILY_SETTLEMENT = _define_rollup(
    daily_settlement,
    ("day", "source_institution"),
    tx_count=LONG,
    settled_count=LONG,
    failed_count=LONG,
    total_amount=MONEY_TOTAL,
    sum_latency_s=SECONDS,
    max_latency_s=SECONDS,
)
DAILY_SUMMARY = _define_rollup(
    daily_summary,
    ("day", "source_institution", "type"),
    tx_count=LONG,
    total_amount=MONEY_TOTAL,
    amount_sketch=BINARY,
)
STATUS_FUNNEL = _define_rollup(
    status_funnel,
    ("day", "type", "status"),
    tx_count=LONG,
    total_amount=MONEY_TOTAL,
    timed_count=LONG,
    sum_settle_seconds=SECONDS,
)
LATENCY_SKETCHES = _define_rollup(
    latency_sketches,
    ("day", "source_institution"),
    settled_count=LONG,
    max_latency_s=SECONDS,
    latency_sketch=BINARY,
)
PAYER_SKETCHES = _define_rollup(
    payer_sketches, ("day", "source_institution"), tx_count=LONG, payer_sketch=BINARY
)

# Rollups maintained for the fact table and for its analytical copy, respectively.
FACT_ROLLUPS = (HOURLY_VOLUME, DAILY_SETTLEMENT)
ANALYTICS_ROLLUPS = (DAILY_SUMMARY, STATUS_FUNNEL)
# Additional fact table rollups that provide percentiles and distinct counts after raw data expires.
SKETCH_ROLLUPS = (LATENCY_SKETCHES, PAYER_SKETCHES)
