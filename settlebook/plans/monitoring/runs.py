"""Dashboard queries over the run log and the dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from settlebook.functions.exact import count_sum, money_sum
from settlebook.functions.times import time_bucket
from settlebook.instants import MINUTE
from settlebook.plans.sync.dead_letters import deduplicate_dead_letters, parse_payload
from settlebook.plans.sync.runlog import FACT_SYNC


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Drop the error text and deduplicate runs, since a record may be delivered twice."""
    return runs.drop("error").distinct()


def build_status_board(runs: DataFrame) -> DataFrame:
    """Summarize each job's run and error counts, last success, current state and rejected rows."""
    is_ok = col("status") == "ok"
    latest_run = max_by(struct("status", "lag_seconds"), struct("started_at", "run_id"))
    return (
        deduplicate_runs(runs)
        .groupBy("job")
        .agg(
            count("*").alias("run_count"),
            count_if(col("status") == "error").alias("error_count"),
            F.max(when(is_ok, col("finished_at"))).alias("last_ok_at"),
            latest_run["status"].alias("current_status"),
            latest_run["lag_seconds"].alias("current_lag_seconds"),
            count_sum(col("rows_read") - col("rows_written"), is_ok).alias(
                "rows_rejected"
            ),
        )
    )


def get_recent_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently started runs, ranked newest first."""
    newest_first = [desc("started_at"), desc("run_id")]
    return (
        deduplicate_runs(runs)
        .orderBy(*newest_first)
        .limit(limit)
        .select(
            "run_id",
            row_number().over(Window.orderBy(*newest_first)).alias("recency"),
            "job",
            "started_at",
            "rows_read",
            "rows_written",
            "lag_seconds",
            "duration_ms",
            "status",
        )
    )


def get_lag_series(runs: DataFrame, job: str = FACT_SYNC) -> DataFrame:
    """Return a job's lag and row counts per run. Failed runs record neither and are excluded."""
    successful_runs = runs.filter((col("job") == job) & (col("status") == "ok"))
    columns = ["run_id", "started_at", "lag_seconds", "rows_read", "rows_written"]
    return successful_runs.select(columns).distinct()


def compute_throughput_per_minute(runs: DataFrame, job: str = FACT_SYNC) -> DataFrame:
    """Aggregate a job's throughput, average duration and maximum lag by run start minute."""
    return (
        deduplicate_runs(runs.filter(col("job") == job))
        .groupBy(time_bucket("started_at", MINUTE).alias("bucket"))
        .agg(
            count("*").alias("run_count"),
            F.sum("rows_read").alias("rows_read"),
            F.sum("rows_written").alias("rows_written"),
            avg("duration_ms").alias("avg_duration_ms"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Summarize dead-lettered payments by source institution and validation error."""
    parsed = deduplicate_dead_letters(dead_letters).withColumn(
        "payment", parse_payload()
    )
    return parsed.groupBy("payment.source_institution", "error").agg(
        count("*").alias("letters"),
        money_sum("payment.amount").alias("total_amount"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("retries").alias("max_retries"),
    )
