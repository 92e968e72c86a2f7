"""Dashboard reports served from a persistent warehouse.

Reports read only a rollup or the latest partitions, so their cost does not grow with history.
Lookback windows end at the latest payment timestamp that is not in the future, which the tables
record at write time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from settlebook.instants import DAY, HOUR, MINUTE, TICK, now
from settlebook.plans.fraud.duplicates import find_repeated_payments
from settlebook.plans.maintenance.compaction import get_fact_table_sizes
from settlebook.plans.monitoring.runs import summarize_dead_letters
from settlebook.plans.reconciliation.closing import find_largest_divergences
from settlebook.plans.reconciliation.events import RECONCILIATION_EVENTS
from settlebook.plans.reports import live, settlement, volume
from settlebook.plans.rollups import readers
from settlebook.plans.rollups.definitions import (
    DAILY_SETTLEMENT,
    DAILY_SUMMARY,
    HOURLY_VOLUME,
    LATENCY_SKETCHES,
    PAYER_SKETCHES,
    STATUS_FUNNEL,
)
from settlebook.plans.sync.institutions import INSTITUTION_LOOKUP
from settlebook.sources.warehouse import Table, Warehouse
from settlebook.tables import ACCOUNTS, DEAD_LETTERS, PAYMENT_VERSIONS, PAYMENTS


def monthly_volume(warehouse: Warehouse, months: int = 6) -> DataFrame:
    """Return payment count and amount per month, type and status."""
    rollup = warehouse[HOURLY_VOLUME.spec]
    as_of = rollup.newest(now())
    hourly_volume = rollup.between(volume.get_report_start(as_of, months), as_of + TICK)
    return volume.compute_monthly_volume(hourly_volume, months, as_of)


def top_institutions(warehouse: Warehouse, days: int = 90, top: int = 20) -> DataFrame:
    """Return the top institutions by amount sent, with mean settlement latency and failure rate."""
    as_of = warehouse[PAYMENTS].newest(now())
    rollup = warehouse[DAILY_SETTLEMENT.spec].between(as_of - days * DAY, as_of + TICK)
    return settlement.rank_institutions(
        rollup, _read_institutions(warehouse), as_of, days * DAY, top
    )


def busiest_pairs(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """Return the top (institution, type) pairs by payment count."""
    summaries = warehouse[DAILY_SUMMARY.spec].rows()
    return readers.busiest_pairs(summaries, _read_institutions(warehouse), top)


def status_funnel(warehouse: Warehouse) -> DataFrame:
    """Return payment count and mean settlement latency per type and status."""
    return readers.compute_funnel_totals(warehouse[STATUS_FUNNEL.spec].rows())


def monthly_latency(warehouse: Warehouse) -> DataFrame:
    """Return approximate settlement latency percentiles per month and institution."""
    return readers.monthly_latency(warehouse[LATENCY_SKETCHES.spec].rows())


def monthly_payers(warehouse: Warehouse) -> DataFrame:
    """Return the approximate distinct count of payer accounts per month and institution."""
    return readers.monthly_payers(warehouse[PAYER_SKETCHES.spec].rows())


def find_near_duplicates(warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Find recent payments with the same amount and institutions as one up to five minutes earlier."""
    _, payments = _read_trailing_window(warehouse[PAYMENTS], days * DAY)
    return find_repeated_payments(payments)


def get_top_divergences(
    warehouse: Warehouse, days: int = 30, top: int = 100
) -> DataFrame:
    """Return the largest recent divergences from the stored reconciliation events."""
    as_of, payments = _read_trailing_window(warehouse[PAYMENTS], days * DAY)
    lines = warehouse[RECONCILIATION_EVENTS].read().filter("divergent")
    accounts = warehouse[ACCOUNTS].rows()
    institutions = _read_institutions(warehouse)
    return find_largest_divergences(
        lines, payments, accounts, institutions, days * DAY, top, as_of
    )


def get_hourly_series(warehouse: Warehouse, hours: int = 48) -> DataFrame:
    """Return a gap-filled hourly series for the last `hours` complete hours."""
    as_of, payments = _read_trailing_window(warehouse[PAYMENTS], (hours + 1) * HOUR)
    return volume.build_hourly_series(payments, hours * HOUR, as_of)


def pix_success(warehouse: Warehouse) -> DataFrame:
    """Return the hourly Pix success rate per institution and its day-over-day change."""
    as_of, recent_versions = _read_trailing_window(warehouse[PAYMENT_VERSIONS], 2 * DAY)
    return live.compare_success_to_yesterday(
        recent_versions, _read_institutions(warehouse), as_of=as_of
    )


def realtime_volume(warehouse: Warehouse, minutes: int = 5) -> DataFrame:
    """Return payment count and amount per type over the last `minutes`."""
    as_of, recent_versions = _read_trailing_window(
        warehouse[PAYMENT_VERSIONS], minutes * MINUTE
    )
    return live.get_recent_volume(recent_versions, minutes, as_of)


def institution_health(
    warehouse: Warehouse, minutes: int = 60, institution: str | None = None
) -> DataFrame:
    """Return success/failure rates over the last `minutes`, for one or all institutions."""
    as_of, recent_versions = _read_trailing_window(
        warehouse[PAYMENT_VERSIONS], minutes * MINUTE
    )
    return live.get_health_metrics(
        recent_versions, _read_institutions(warehouse), minutes, institution, as_of
    )


def dead_letters(warehouse: Warehouse) -> DataFrame:
    """Summarize pending dead-letter records by source institution and violated rule."""
    return summarize_dead_letters(warehouse[DEAD_LETTERS].rows())


def partition_sizes(warehouse: Warehouse) -> DataFrame:
    """Return row, file and byte counts per partition of the fact table and the analytical table."""
    return get_fact_table_sizes(warehouse)


def _read_trailing_window(
    table: Table, lookback: timedelta
) -> tuple[datetime, DataFrame]:
    """Return the table's latest timestamp and the rows in the `lookback` window ending at it."""
    as_of = table.newest(now())
    return as_of, table.between(as_of - lookback, as_of + TICK)


def _read_institutions(warehouse: Warehouse) -> DataFrame:
    return warehouse[INSTITUTION_LOOKUP].rows()
