"""Full rebuilds and incremental refreshes of stored rollups."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlebook.functions.times import utc_day
from settlebook.instants import DAY, HOUR, ceil_instant, floor_instant, midnight
from settlebook.operators.ranges import filter_time_range
from settlebook.plans.rollups.definitions import FACT_ROLLUPS, SKETCH_ROLLUPS, Rollup
from settlebook.plans.versions.history import get_current_versions
from settlebook.session import map_concurrently
from settlebook.sources.warehouse import Table, Warehouse, TableWrite, commit
from settlebook.tables import PAYMENTS

# Fact table metadata key for the date before which retention or a purge has dropped payments.
EXPIRED_BEFORE = "expired_before"


@dataclass(frozen=True)
class RefreshPolicy:
    """The lookback window of a periodic refresh.

    `start_offset` must exceed the delay of late-arriving rows and status changes; `end_offset`
    excludes the current, incomplete bucket from the rollup.
    """

    start_offset: timedelta
    end_offset: timedelta

    def __post_init__(self) -> None:
        if self.start_offset <= self.end_offset:
            raise ValueError("a refresh must start before it ends")


HOURLY_POLICY = RefreshPolicy(start_offset=3 * DAY, end_offset=HOUR)
DAILY_POLICY = RefreshPolicy(start_offset=7 * DAY, end_offset=DAY)


def rebuild_rollup(warehouse: Warehouse, rollup: Rollup, payments: DataFrame) -> Table:
    """Recompute the rollup from the given payments and overwrite its entire table."""
    return warehouse[rollup.spec].replace(rollup.aggregate(payments))


def rebuild_rollups(
    warehouse: Warehouse, rollups: Iterable[Rollup], payments: DataFrame
) -> None:
    """Rebuild several rollups concurrently."""
    map_concurrently(
        warehouse.spark,
        lambda rollup: rebuild_rollup(warehouse, rollup, payments),
        rollups,
    )


def refresh_recent(
    warehouse: Warehouse,
    rollup: Rollup,
    payments: DataFrame,
    as_of: datetime,
    policy: RefreshPolicy | None = None,
) -> None:
    """Run a periodic refresh, recomputing the policy's lookback window relative to `as_of`."""
    policy = policy or (HOURLY_POLICY if rollup.width == HOUR else DAILY_POLICY)
    start = as_of - policy.start_offset
    end = as_of - policy.end_offset
    refresh_range(warehouse, rollup, payments, start, end)


def refresh_range(
    warehouse: Warehouse,
    rollup: Rollup,
    payments: DataFrame,
    start: datetime,
    end: datetime,
) -> None:
    """Recompute the buckets fully contained in [start, end), reading only their payments.

    Groups that no longer occur in those buckets are deleted. All other buckets are unchanged.
    """
    start = ceil_instant(start, rollup.width)
    end = floor_instant(end, rollup.width)
    if start < end:
        recomputed_df = rollup.aggregate(filter_time_range(payments, start, end))
        warehouse[rollup.spec].replace_range(recomputed_df, start, end)


def refresh_days(
    warehouse: Warehouse, rollup: Rollup, payments: DataFrame, days: Collection[date]
) -> None:
    """Recompute the given days after payment updates or deletes. They need not be contiguous."""
    if days:
        commit(build_refresh_write(warehouse, rollup, payments, days))


def build_refresh_write(
    warehouse: Warehouse, rollup: Rollup, payments: DataFrame, days: Collection[date]
) -> TableWrite:
    """Build a write that replaces the given days of a rollup with recomputed aggregates."""
    month_snapshot = warehouse[rollup.spec].extent(map(rollup.spec.partition_of, days))
    unchanged_df = month_snapshot.rows().filter(~rollup.spec.day().isin(list(days)))
    payments_in_range = filter_time_range(
        payments, midnight(min(days)), midnight(max(days)) + DAY
    )
    recomputed_df = rollup.aggregate(
        payments_in_range.filter(utc_day("created_at").isin(list(days)))
    )
    return TableWrite(
        month_snapshot.table, unchanged_df.unionByName(recomputed_df), month_snapshot
    )


def get_maintained_fact_rollups(warehouse: Warehouse) -> list[Rollup]:
    """Return the two standard fact table rollups, plus any sketch rollups in the warehouse."""
    return [
        *FACT_ROLLUPS,
        *(rollup for rollup in SKETCH_ROLLUPS if rollup.spec in warehouse),
    ]


def get_first_raw_day(fact_table: Table) -> date:
    """Return the retention cutoff date, before which payments have expired and only rollups remain."""
    return date.fromisoformat(fact_table.note(EXPIRED_BEFORE) or date.min.isoformat())


def refresh_fact_rollups(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Recompute the stored fact table's rollups for every day that overlaps [start, end).

    Days whose payments have expired are skipped, as recomputing would erase their aggregates.
    """
    fact_table = warehouse[PAYMENTS]
    start = max(floor_instant(start, DAY), midnight(get_first_raw_day(fact_table)))
    refresh = partial(
        refresh_range,
        warehouse,
        payments=fact_table.read(),
        start=start,
        end=ceil_instant(end, DAY),
    )
    map_concurrently(warehouse.spark, refresh, get_maintained_fact_rollups(warehouse))


def refresh_changed_days(
    warehouse: Warehouse, rollup: Rollup, versions: DataFrame, loaded_after: datetime
) -> list[date]:
    """Recompute every day with a version loaded after `loaded_after`, and return those days.

    A policy-based refresh misses changes that arrive outside its lookback window. This derives the
    days from the changes themselves, so the rollup is correct regardless of how old those days are.
    """
    changes = versions.filter(col("loaded_at") > loaded_after)
    days = sorted(
        day for (day,) in changes.select(utc_day("created_at")).distinct().collect()
    )
    refresh_days(warehouse, rollup, get_current_versions(versions), days)
    return days
