"""Data freshness metrics: how far the analytical table lags behind its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from settlebook.functions.times import seconds_between
from settlebook.operators.combine import outer_join_by_key
from settlebook.plans.sync.runlog import FACT_SYNC
from settlebook.plans.sync.watermarks import (
    INSERT_PASS,
    MUTATE_PASS,
    Watermark,
    get_latest_watermarks,
)

WATERMARK_COLUMNS = {INSERT_PASS: "created_at", MUTATE_PASS: "settled_at"}


def gap(payments: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row with the latest source and target timestamps, lag, backlog and last sync run."""
    (target_micros,) = versions.agg(unix_micros(F.max("created_at"))).first()
    target_max = timestamp_micros(lit(target_micros).cast("long"))
    source_max = F.max("created_at")
    rows_behind = count_if(col("created_at") > target_max)
    last_run = F.max(struct("finished_at", "run_id", "status", "lag_seconds"))
    return outer_join_by_key(
        [],
        payments.agg(
            source_max.alias("source_max"),
            target_max.alias("target_max"),
            seconds_between(target_max, source_max).alias("gap_seconds"),
            (source_max == target_max).alias("converged"),
            when(target_max.isNotNull(), rows_behind).alias("rows_behind"),
        ),
        runs.filter(col("job") == FACT_SYNC).agg(
            last_run["finished_at"].alias("last_run_at"),
            last_run["status"].alias("last_status"),
            last_run["lag_seconds"].alias("last_lag_seconds"),
        ),
    )


def compute_watermark_lag(watermarks: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the committed watermark, lag and pending row count for each sync pass."""
    latest_watermarks = get_latest_watermarks(watermarks)

    def build_metrics(sync_pass: str) -> Column:
        watermark = latest_watermarks.get(sync_pass, Watermark(sync_pass))
        source_max = F.max(WATERMARK_COLUMNS[sync_pass])
        lag = seconds_between(lit(watermark.last_value), source_max)
        return struct(
            lit(sync_pass).alias("sync_pass"),
            lit(watermark.last_value).alias("mark_value"),
            lit(watermark.last_id).alias("mark_id"),
            source_max.alias("source_max"),
            greatest(lag, lit(0.0)).alias("lag_seconds"),
            count_if(watermark.unread()).alias("rows_waiting"),
        )

    pass_metrics = array(*map(build_metrics, WATERMARK_COLUMNS))
    return payments.agg(pass_metrics.alias("passes")).select(inline("passes"))
