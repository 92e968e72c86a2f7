"""Alert rules evaluated over the full history.

Each rule first aggregates its input into time buckets, so the input to later window functions is
bounded by the number of buckets, regardless of the number of payments or runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnan,
    least,
    lit,
    max_by,
    sequence,
    session_window,
    stddev_samp,
    struct,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from settlebook.functions.times import (
    day_start,
    format_interval,
    micros_between,
    seconds_between,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from settlebook.instants import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    TICK,
    floor_instant,
    from_micros,
)
from settlebook.model import TEXT, build_schema
from settlebook.operators.combine import outer_join_by_key, union_by_name
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.sync.runlog import FACT_SYNC
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.folders import materialize
from settlebook.sources.inputs import create_literal_df
from settlebook.tables import STORES

BACKUP_JOBS = tuple(f"backup_{store}" for store in STORES)
# Business hours in UTC, Monday to Friday.
OPENS, CLOSES = 8 * HOUR, 18 * HOUR
FAILURE_BASELINE = 7 * DAY
# Floating-point tolerance, so a rate equal to its baseline does not trigger an alert.
RATE_MARGIN = 1e-9


def find_lag_episodes(
    runs: DataFrame,
    threshold_seconds: float = 300,
    lookback: timedelta = HOUR,
    pending_period: timedelta = 5 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find periods when the maximum sync lag over the lookback window stayed above the threshold.

    The rule is evaluated at each minute boundary. A lagging run breaches it for `lookback` from the
    next boundary, so episodes are computed as session windows without generating a row per minute.
    """
    sync_runs = runs.filter(col("job") == FACT_SYNC)
    last_minute = time_bucket(lit(as_of or newest(sync_runs, "started_at")), MINUTE)
    # Parquet statistics exclude NaN, so pushing down the comparison alone could skip files with NaNs.
    breach_minutes = (
        sync_runs.filter(
            isnan("lag_seconds") | (col("lag_seconds") > threshold_seconds)
        )
        .groupBy(
            "job",
            time_bucket(shift_timestamp("started_at", MINUTE - TICK), MINUTE).alias(
                "minute"
            ),
        )
        .agg(F.max("lag_seconds").alias("lag_seconds"))
        .filter(col("minute") <= last_minute)
    )
    # Aggregate the episode bounds instead of reading them from the session window: Spark would
    # push a filter on the window's own bounds below the session merge.
    last_breach_at = least(
        shift_timestamp(F.max("minute"), lookback - MINUTE), last_minute
    )
    sessions = breach_minutes.groupBy(
        "job", session_window("minute", format_interval(lookback))
    )
    episodes = sessions.agg(
        F.min("minute").alias("pending_at"),
        shift_timestamp(F.min("minute"), pending_period).alias("firing_at"),
        last_breach_at.alias("last_breach_at"),
        F.max("lag_seconds").alias("peak_lag_seconds"),
        (last_breach_at == last_minute).alias("ongoing"),
    )
    fired_episodes = episodes.filter(col("firing_at") <= col("last_breach_at"))
    return fired_episodes.drop("job", "session_window")


def silences(
    versions: DataFrame,
    payments: DataFrame,
    gap_threshold: timedelta = 10 * MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find gaps during business hours with no payments in the analytical table.

    `source_rows` counts the source payments created during each gap: 0 means the source was also
    idle, and a positive count means the sync stalled.
    """
    end_time = as_of or newest(payments)
    gaps = materialize(_find_volume_gaps(versions, end_time, gap_threshold), "silences")
    slots = sequence(
        unix_micros(time_bucket("silent_from", gap_threshold)),
        unix_micros("silent_until"),
        lit(gap_threshold // TICK),
    )
    source_counts = (
        payments.withColumn(
            "slot", unix_micros(time_bucket("created_at", gap_threshold))
        )
        .join(gaps.withColumn("slot", explode(slots)), "slot")
        .filter(col("created_at") > col("silent_from"))
        .filter(col("created_at") < col("silent_until"))
        .groupBy(*gaps.columns)
        .agg(count("*").alias("source_rows"))
    )
    return outer_join_by_key(gaps.columns, gaps, source_counts, absent=0)


def _find_volume_gaps(
    versions: DataFrame, end_time: datetime, gap_threshold: timedelta
) -> DataFrame:
    """Find business-hour gaps between payments that exceed `gap_threshold`.

    Such a gap cannot fit in a bucket of that size, so only each bucket's first and last timestamps
    are needed.
    """
    active_spans = versions.groupBy(time_bucket("created_at", gap_threshold)).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    active_spans = materialize(active_spans.select("first", "last"), "busy-spans")
    # Mask off-hours with two spans per day: midnight to opening time, and closing time to midnight.
    # They extend to cover any time before the first payment or after the evaluated range ends.
    time_bounds = active_spans.agg(
        F.min("first").alias("begin"),
        greatest(F.max("last"), lit(end_time)).alias("end"),
    )
    days = time_bounds.withColumn(
        "day", explode(sequence(utc_day("begin"), utc_day("end")))
    )
    start = day_start("day")
    off_hours_spans = [
        struct(
            start.alias("first"),
            greatest(shift_timestamp(start, OPENS), "begin").alias("last"),
        ),
        struct(
            least(shift_timestamp(start, CLOSES), "end").alias("first"),
            shift_timestamp(start, DAY).alias("last"),
        ),
    ]
    spans = active_spans.unionByName(days.select(inline(array(*off_hours_spans))))
    day_window = Window.partitionBy(utc_day("first")).orderBy("first", "last")
    gap_start = F.max("last").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.filter(weekday(utc_day("first")) < 5)
        .select(gap_start.alias("silent_from"), col("first").alias("silent_until"))
        .filter(micros_between("silent_from", "silent_until") > gap_threshold // TICK)
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
    )


def detect_failure_spikes(
    versions: DataFrame,
    baseline_period: timedelta = FAILURE_BASELINE,
    min_baseline_hours: int = 6,
    num_stddevs: float = 3,
) -> DataFrame:
    """Find hours when an institution's failure rate was anomalously high for its rolling baseline."""
    hourly_rates = (
        get_current_versions(versions)
        .groupBy("source_institution", time_bucket("created_at", HOUR).alias("bucket"))
        .agg(
            count("*").alias("tx_count"),
            count_if(col("status") == "failed").alias("failed_count"),
        )
        .withColumn("failure_rate", col("failed_count") / col("tx_count"))
    )
    baseline_window = (
        Window.partitionBy("source_institution")
        .orderBy(unix_seconds("bucket"))
        .rangeBetween(-(baseline_period // SECOND), -1)
    )
    threshold = (
        col("baseline_mean") + num_stddevs * col("baseline_stddev") + RATE_MARGIN
    )
    return hourly_rates.withColumns(
        {
            "baseline_hours": count("*").over(baseline_window),
            "baseline_mean": avg("failure_rate").over(baseline_window),
            "baseline_stddev": stddev_samp("failure_rate").over(baseline_window),
        }
    ).filter(
        (col("baseline_hours") >= min_baseline_hours)
        & (col("failure_rate") > threshold)
    )


def get_backup_statuses(
    runs: DataFrame,
    max_age: timedelta = DAY,
    jobs: Sequence[str] = BACKUP_JOBS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Classify each backup job as 'failed', 'overdue' or 'ok', including jobs that never ran."""
    as_of = as_of or newest(runs, "finished_at")
    run_summary = (
        runs.filter(col("job").isin(*jobs))
        .groupBy("job")
        .agg(
            F.max(when(col("status") == "ok", col("finished_at"))).alias("last_ok_at"),
            max_by("status", struct("finished_at", "run_id")).alias("last_status"),
        )
    )
    expected_jobs = create_literal_df(
        runs.sparkSession, zip(jobs), build_schema(job=TEXT)
    )
    age_micros = micros_between("last_ok_at", lit(as_of))
    return expected_jobs.join(run_summary, "job", "left").select(
        "job",
        "last_ok_at",
        (age_micros / (HOUR // TICK)).alias("age_hours"),
        "last_status",
        when(col("last_status") == "error", "failed")
        .when(age_micros <= max_age // TICK, "ok")
        .otherwise("overdue")
        .alias("alert"),
    )


def get_firing_alerts(
    payments: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return (rule, subject, since) for each firing alert, based on the most recent days of data.

    Scheduled runs pass the current time as `as_of`, so alerts still fire during a full outage.
    Without it, each rule is evaluated at the latest timestamp in its own input.
    """
    if as_of is not None:
        versions = filter_time_range(versions, end=as_of + TICK)
        runs = filter_time_range(runs, None, as_of + TICK, "finished_at")
    target_end = newest(versions)
    last_hour = floor_instant(
        target_end if as_of is None else max(target_end, as_of - HOUR), HOUR
    )
    recent_versions = filter_time_range(versions, last_hour - FAILURE_BASELINE)
    gaps = silences(
        filter_time_range(versions, target_end),
        filter_time_range(payments, target_end),
        as_of=as_of,
    )

    def build_alerts(
        rule: str, df: DataFrame, subject: Column, since_col: str
    ) -> DataFrame:
        grouped = df.groupBy(lit(rule).alias("rule"), subject.alias("subject"))
        return grouped.agg(F.min(since_col).alias("since"))

    sync_job = lit(FACT_SYNC)
    spikes = detect_failure_spikes(recent_versions).filter(col("bucket") == last_hour)
    unhealthy_backups = _find_unhealthy_backups(
        runs, as_of or newest(runs, "finished_at")
    )
    return union_by_name(
        [
            build_alerts(
                "lag",
                find_lag_episodes(runs, as_of=as_of).filter("ongoing"),
                sync_job,
                "pending_at",
            ),
            build_alerts("zero_volume", gaps, sync_job, "silent_from"),
            build_alerts("failure_rate", spikes, col("source_institution"), "bucket"),
            build_alerts("backup", unhealthy_backups, col("job"), "since"),
        ]
    )


def _find_unhealthy_backups(
    runs: DataFrame, as_of: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Return (job, since) rows for backups that are overdue or have failed since their last success.

    A job with no successful backup is considered overdue since the start of the run log.
    """
    log_start = runs.agg(unix_micros(least(F.min("finished_at"), lit(as_of)))).first()[
        0
    ]
    overdue_at = coalesce(
        shift_timestamp("last_ok_at", max_age), lit(from_micros(log_start))
    )
    failed_at = when(col("finished_at") >= col("last_ok_at"), col("finished_at"))
    failures = runs.filter(col("job").isin(*BACKUP_JOBS) & (col("status") == "error"))
    unhealthy_jobs = get_backup_statuses(runs, max_age, as_of=as_of).filter(
        col("alert") != "ok"
    )
    return unhealthy_jobs.join(failures, "job", "left").select(
        "job", least(overdue_at, failed_at).alias("since")
    )
