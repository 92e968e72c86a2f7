"""Data retention: drop expired partitions while preserving history in the rollups."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from settlebook.errors import verify_equal
from settlebook.instants import DAY, midnight, months_before, now
from settlebook.model import DATE, INSTANT, LONG, TEXT, build_schema
from settlebook.plans.maintenance.snapshots import take_snapshot
from settlebook.plans.rollups.definitions import Rollup
from settlebook.plans.rollups.refresh import (
    EXPIRED_BEFORE,
    get_first_raw_day,
    get_maintained_fact_rollups,
    refresh_days,
)
from settlebook.session import map_concurrently
from settlebook.sources.folders import Folder
from settlebook.sources.warehouse import TableSnapshot, Table, TableSpec, Warehouse
from settlebook.tables import PAYMENTS

RAW_RETENTION = 90 * DAY
ROLLUP_RETENTION_MONTHS = 24
PURGE_AFTER_MONTHS = 6

PURGED_DAYS = TableSpec(
    "purged_days",
    build_schema(day=DATE, row_count=LONG, backup=TEXT, purged_at=INSTANT),
)


class PurgeResult(NamedTuple):
    """Result of a purge. `uncovered` lists the days whose incomplete rollups blocked it."""

    days: list[date]
    row_count: int
    uncovered: list[date]

    @property
    def allowed(self) -> bool:
        """Whether the purge passed the rollup coverage check."""
        return not self.uncovered


def drop_days_before(table: Table, cutoff: date) -> list[date]:
    """Delete all rows dated before `cutoff` and return the affected partitions.

    Fully expired partitions are dropped without a scan. Only a monthly partition that spans the
    cutoff is rewritten.
    """
    cutoff_partition = table.spec.partition_of(cutoff)
    expired = [
        partition for partition in table.partitions() if partition < cutoff_partition
    ]
    if expired:
        table.drop(expired)
    if cutoff_partition < cutoff:
        month_snapshot = table.extent([cutoff_partition])
        is_expired = table.spec.day() < cutoff
        if not month_snapshot.rows().filter(is_expired).isEmpty():
            month_snapshot.replace(month_snapshot.rows().filter(~is_expired))
            expired.append(cutoff_partition)
    table.reclaim()
    return expired


def apply_retention(
    warehouse: Warehouse,
    as_of: datetime,
    raw_retention: timedelta = RAW_RETENTION,
    rollup_months: int = ROLLUP_RETENTION_MONTHS,
) -> dict[str, list[date]]:
    """Backfill rollups for expiring raw days where needed, then drop expired data.

    Returns the affected partitions, keyed by table name.
    """
    raw_cutoff = (as_of - raw_retention).date()
    rollup_cutoff = months_before(as_of.date(), rollup_months)
    backfill_rollups_before(warehouse, raw_cutoff)
    dropped = {PAYMENTS.name: expire_raw_days(warehouse[PAYMENTS], raw_cutoff)}
    for rollup in get_maintained_fact_rollups(warehouse):
        dropped[rollup.name] = drop_days_before(warehouse[rollup.spec], rollup_cutoff)
    return dropped


def expire_raw_days(fact_table: Table, cutoff: date) -> list[date]:
    """Drop the fact table's days before `cutoff` and exclude them from future rollup refreshes."""
    _record_expiry_cutoff(fact_table, cutoff)
    return drop_days_before(fact_table, cutoff)


def backfill_rollups_before(warehouse: Warehouse, cutoff: date) -> None:
    """Backfill each rollup for the raw days before `cutoff` that it does not fully cover."""
    table = warehouse[PAYMENTS]
    expiring = _get_extent_before(table, cutoff)
    first_raw_day = get_first_raw_day(table)

    def backfill_rollup(rollup: Rollup) -> None:
        days = [
            day
            for day in find_uncovered_days(warehouse, rollup, expiring)
            if day >= first_raw_day
        ]
        refresh_days(warehouse, rollup, table.read(days), days)

    map_concurrently(
        warehouse.spark, backfill_rollup, get_maintained_fact_rollups(warehouse)
    )


def get_purge_cutoff(as_of: datetime, months: int = PURGE_AFTER_MONTHS) -> date:
    """Return the earliest day that a purge retains."""
    return months_before(as_of.date(), months)


def purge_old_days(
    warehouse: Warehouse, cutoff: date, backup_root: Folder
) -> PurgeResult:
    """Back up and drop the raw days before `cutoff`, provided every rollup covers them."""
    table = warehouse[PAYMENTS]
    expired = _get_extent_before(table, cutoff)
    daily_counts = _count_rows_per_day(expired)
    rollups = get_maintained_fact_rollups(warehouse)
    gaps = map_concurrently(
        warehouse.spark, lambda r: find_uncovered_days(warehouse, r, expired), rollups
    )
    uncovered_days = sorted(set().union(*gaps))
    if uncovered_days or not daily_counts:
        return PurgeResult([], 0, uncovered_days)

    rollup_counts = _count_rollup_rows(warehouse)
    backup = take_snapshot([PAYMENTS.name], lambda _: expired.rows(), backup_root)
    grouped_by_day = backup.read(PAYMENTS.name).groupBy(PAYMENTS.day().alias("day"))
    warehouse[PURGED_DAYS].append(
        grouped_by_day.agg(
            F.count("*").alias("row_count"),
            lit(backup.folder.path).alias("backup"),
            lit(now()).alias("purged_at"),
        )
    )
    _record_expiry_cutoff(table, cutoff)
    expired.drop()
    table.reclaim()
    verify_equal("old days left", _get_extent_before(table, cutoff).partitions(), [])
    verify_equal(
        "rollup rows after the purge", _count_rollup_rows(warehouse), rollup_counts
    )
    return PurgeResult(sorted(daily_counts), sum(daily_counts.values()), [])


def find_uncovered_days(
    warehouse: Warehouse, rollup: Rollup, raw: TableSnapshot
) -> Collection[date]:
    """Return the days for which the stored rollup undercounts the raw payments."""
    if not (days := raw.partitions()):
        return []

    def collect_daily_counts(df: DataFrame) -> dict[date, int]:
        return dict(df.groupBy(rollup.spec.day()).sum(rollup.counter).collect())

    stored = collect_daily_counts(
        warehouse[rollup.spec].between(midnight(days[0]), midnight(days[-1]) + DAY)
    )
    expected = collect_daily_counts(rollup.aggregate(raw.rows()))
    return [day for day, count in expected.items() if stored.get(day, 0) < count]


def _record_expiry_cutoff(fact_table: Table, cutoff: date) -> None:
    """Record the cutoff so later refreshes do not recompute expired days from partial data."""
    if cutoff > get_first_raw_day(fact_table):
        fact_table.publish(
            TableSnapshot(fact_table), notes={EXPIRED_BEFORE: cutoff.isoformat()}
        )


def _get_extent_before(table: Table, cutoff: date) -> TableSnapshot:
    return table.extent(day for day in table.partitions() if day < cutoff)


def _count_rows_per_day(snapshot: TableSnapshot) -> dict[date, int]:
    return dict(snapshot.read().groupBy("day").count().collect())


def _count_rollup_rows(warehouse: Warehouse) -> list[int]:
    rollups = get_maintained_fact_rollups(warehouse)
    return map_concurrently(
        warehouse.spark, lambda r: warehouse[r.spec].rows().count(), rollups
    )
