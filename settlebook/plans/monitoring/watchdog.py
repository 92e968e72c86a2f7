"""Evaluate alert rules on clock time, so that alerts fire even when no data arrives.

Rules are evaluated at every tick, a whole minute counted from the epoch. Instead of enumerating
ticks, each rule computes the inclusive intervals (first, last) in which its condition holds. The
alert log records one event when an alert fires and one when it resolves, and checkpoints the last
evaluated tick.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    create_map,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    weekday,
    when,
)

from settlebook.errors import ConcurrentWriteError
from settlebook.functions import ColumnOrName
from settlebook.instants import DAY, EPOCH, MINUTE, TICK
from settlebook.model import INSTANT, LONG, TEXT, build_schema
from settlebook.operators.combine import union_by_name
from settlebook.operators.latest import get_latest_records
from settlebook.operators.ranges import filter_time_range
from settlebook.plans.monitoring.alerts import BACKUP_JOBS, CLOSES, OPENS
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import TableSpec, Warehouse, TableWrite, commit

SEVERITIES = {"zero_volume": "SEV-1", "backup": "SEV-2"}
# Number of ticks for which a load suppresses `zero_volume`, and a successful backup `backup`.
ZERO_VOLUME_TICKS = 10
TICKS_PER_DAY = BACKUP_TICKS = DAY // MINUTE

ALERT_KEY = ("rule", "subject")
ALERT_LOG = TableSpec(
    "alert_log", build_schema(rule=TEXT, subject=TEXT, event=TEXT, at=INSTANT)
)
LAST_TICK = "last_tick"


def watch(
    versions: DataFrame, runs: DataFrame, warehouse: Warehouse, until: datetime
) -> DataFrame:
    """Evaluate the alert rules up to `until` and return the events appended to the alert log.

    The first run starts at the earliest load or finished run. Later runs resume from the
    checkpoint, read loads incrementally, and produce the same log as a single full run.
    """
    alert_log = warehouse[ALERT_LOG]
    last_tick = (until - EPOCH) // MINUTE
    snapshot = alert_log.extent()
    checkpoint = snapshot.notes.get(LAST_TICK)
    first_tick = _first_tick(versions, runs) if checkpoint is None else checkpoint + 1
    if first_tick is None or first_tick > last_tick:
        return snapshot.rows().limit(0)

    # Carry over alerts firing at the checkpoint so they merge with intervals starting a tick later.
    firing = get_latest_records(snapshot.rows(), ALERT_KEY, ["at"]).filter(
        col("event") == "fired"
    )
    carried_over = firing.select(
        *ALERT_KEY, *(lit(first_tick - 1).alias(name) for name in ("first", "last"))
    )
    intervals = _merge_intervals(
        union_by_name(
            [
                carried_over,
                _find_zero_volume_intervals(versions, first_tick, last_tick),
                _find_stale_backup_intervals(runs, first_tick, last_tick),
            ]
        )
    )
    transitions = create_map(
        lit("fired"), col("first"), lit("resolved"), col("last") + 1
    )
    events = (
        intervals.select(*ALERT_KEY, explode(transitions).alias("event", "tick"))
        .filter(col("tick").between(first_tick, last_tick))
        .withColumn("at", timestamp_seconds(col("tick") * 60))
    )

    def advance_checkpoint(current_checkpoint: int | None) -> int:
        if current_checkpoint != checkpoint:
            raise ConcurrentWriteError("another watchdog has judged the same minutes")
        return last_tick

    compact_small_writes(alert_log)
    return commit(TableWrite(alert_log, events, notes={LAST_TICK: advance_checkpoint}))[
        0
    ].rows()


def build_alert_episodes(events: DataFrame) -> DataFrame:
    """Return (rule, subject, fired_at, resolved_at, severity); `resolved_at` is null if open."""
    next_event_at = lead("at").over(Window.partitionBy(*ALERT_KEY).orderBy("at"))
    severity = coalesce(
        *(when(col("rule") == rule, level) for rule, level in SEVERITIES.items())
    )
    return (
        events.withColumn("resolved_at", next_event_at)
        .filter(col("event") == "fired")
        .select(
            *ALERT_KEY,
            col("at").alias("fired_at"),
            "resolved_at",
            severity.alias("severity"),
        )
    )


def _first_tick(versions: DataFrame, runs: DataFrame) -> int | None:
    timestamps = versions.select("loaded_at").union(runs.select("finished_at"))
    return timestamps.agg(_ceil_to_tick(F.min("loaded_at"))).first()[0]


def _ceil_to_tick(timestamp: ColumnOrName) -> Column:
    """Return the first tick at or after a timestamp."""
    return -_micros_to_ticks(-unix_micros(timestamp))


def _floor_to_tick(timestamp: ColumnOrName) -> Column:
    """Return the last tick at or before a timestamp."""
    return _micros_to_ticks(unix_micros(timestamp))


def _micros_to_ticks(micros: Column) -> Column:
    micros_per_tick = lit(MINUTE // TICK)
    return call_function("div", micros - pmod(micros, micros_per_tick), micros_per_tick)


def _find_zero_volume_intervals(
    versions: DataFrame, first_tick: int, last_tick: int
) -> DataFrame:
    """Return the intervals within weekday business hours that have no recent load."""
    start = EPOCH + (first_tick - ZERO_VOLUME_TICKS) * MINUTE
    end = EPOCH + last_tick * MINUTE + TICK
    load_intervals = filter_time_range(versions, start, end, "loaded_at").select(
        _ceil_to_tick("loaded_at").alias("begin"),
        (_floor_to_tick("loaded_at") + ZERO_VOLUME_TICKS).alias("end"),
    )
    midnight = col("id") * TICKS_PER_DAY
    off_hours = [
        struct(
            (midnight + begin // MINUTE).alias("begin"),
            (midnight + end // MINUTE).alias("end"),
        )
        for begin, end in ((0 * DAY, OPENS + ZERO_VOLUME_TICKS * MINUTE), (CLOSES, DAY))
    ]
    days = versions.sparkSession.range(
        first_tick // TICKS_PER_DAY, last_tick // TICKS_PER_DAY + 1
    )
    suppressed = load_intervals.distinct().union(days.select(inline(array(*off_hours))))
    day = date_from_unix_date(floor(col("begin") / TICKS_PER_DAY).cast("int"))
    preceding_window = (
        Window.partitionBy(day)
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        suppressed.filter(weekday(day) < 5)
        .withColumn("quiet_until", F.max("end").over(preceding_window))
        .dropna(subset="quiet_until")
        .select(
            lit("zero_volume").alias("rule"),
            lit("analytics").alias("subject"),
            greatest(col("quiet_until") + 1, lit(first_tick)).alias("first"),
            least(col("begin") - 1, lit(last_tick)).alias("last"),
        )
    )


def _find_stale_backup_intervals(
    runs: DataFrame, first_tick: int, last_tick: int
) -> DataFrame:
    """Return the intervals in which a backup job is failing or overdue, split at state changes."""
    finished_runs = filter_time_range(
        runs, None, EPOCH + last_tick * MINUTE + TICK, "finished_at"
    )
    good_until = when(
        col("status") == "ok", _floor_to_tick("finished_at") + BACKUP_TICKS
    )
    state_changes = finished_runs.filter(col("job").isin(*BACKUP_JOBS)).select(
        col("job").alias("subject"),
        greatest(_ceil_to_tick("finished_at"), lit(first_tick)).alias("tick"),
        struct("finished_at", "run_id", "status").alias("run"),
        good_until.alias("good_until"),
    )
    seed_rows = [(job, first_tick) for job in BACKUP_JOBS]
    seed_rows = create_literal_df(
        runs.sparkSession, seed_rows, build_schema(subject=TEXT, tick=LONG)
    )
    job_window = Window.partitionBy("subject").orderBy("tick")
    overdue_from = greatest("tick", F.max("good_until").over(job_window) + 1)
    is_failed = col("run.status") == "error"
    return (
        union_by_name([state_changes, seed_rows])
        .groupBy("subject", "tick")
        .agg(F.max("run").alias("run"), F.max("good_until").alias("good_until"))
        .select(
            lit("backup").alias("rule"),
            "subject",
            when(is_failed, col("tick")).otherwise(overdue_from).alias("first"),
            (lead("tick", 1, last_tick + 1).over(job_window) - 1).alias("last"),
        )
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Drop empty intervals and merge adjacent intervals of the same alert."""
    alert_window = Window.partitionBy(*ALERT_KEY).orderBy("first")
    is_adjacent = (lag("last").over(alert_window) + 1).eqNullSafe(col("first"))
    return (
        intervals.filter(col("first") <= col("last"))
        .withColumn("starts", (~is_adjacent).cast("int"))
        .withColumn("episode", F.sum("starts").over(alert_window))
        .groupBy(*ALERT_KEY, "episode")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
