"""Incremental batch sync: read rows past the watermarks, write them, then advance the watermarks.

A run that fails between writing and committing is safe to retry. The duplicate rows are the same
versions of the same payments, and readers deduplicate to the latest row per payment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from settlebook.errors import VerificationError
from settlebook.instants import TICK, from_micros
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.sync.dead_letters import is_valid, to_dead_letters
from settlebook.plans.sync.repair import repair
from settlebook.plans.sync.runlog import FACT_SYNC, logged_run
from settlebook.plans.sync.summaries import update_summaries
from settlebook.plans.sync.watermarks import (
    INSERT_PASS,
    MUTATE_PASS,
    SYNC_PASSES,
    Watermark,
    commit_marks,
    get_latest_watermarks,
)
from settlebook.plans.versions.store import to_versions, build_versions_write
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.warehouse import (
    TableSnapshot,
    Table,
    Warehouse,
    TableWrite,
    commit,
)
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS, SYNC_WATERMARKS


@dataclass(frozen=True)
class SyncBatch:
    """The payments between the committed watermarks and the next watermarks."""

    payments: DataFrame
    rows_read: int
    rows_valid: int
    committed: Mapping[str, Watermark]
    reached: Mapping[str, Watermark]


@dataclass(frozen=True)
class SyncResult:
    """The batch read by a sync run and the rows it appended to the analytical table."""

    batch: SyncBatch
    appended: TableSnapshot
    lag_seconds: float


def sync_once(
    source: DataFrame,
    warehouse: Warehouse,
    passes: Sequence[str] = SYNC_PASSES,
    clock: datetime | None = None,
) -> SyncResult:
    """Run one incremental sync and update the summaries. The run is logged even if it fails.

    A recurring job passes the current time as `clock`. This caps the watermarks, so a future-dated
    payment cannot cause later arrivals to be skipped. Future-dated payments are still copied once.
    """
    with logged_run(warehouse, FACT_SYNC) as run:
        compact_small_writes(warehouse[PAYMENT_VERSIONS])
        compact_small_writes(warehouse[DEAD_LETTERS])
        eligible_df = (
            source if clock is None else source.filter(~_is_future_dated(clock))
        )
        batch = get_next_batch(eligible_df, warehouse, passes)
        appended = write_batch(batch, warehouse)
        commit_marks(
            warehouse[SYNC_WATERMARKS], batch.reached.values(), batch.committed.values()
        )
        if (
            clock is not None
            and not (
                future_dated_df := source.filter(_is_future_dated(clock))
            ).isEmpty()
        ):
            repair(future_dated_df, warehouse)
        update_summaries(warehouse)
        run.rows_read, run.rows_written = batch.rows_read, batch.rows_valid
        run.lag_seconds = _lag_seconds(
            eligible_df, {**batch.committed, **batch.reached}
        )
    return SyncResult(batch, appended, run.lag_seconds)


def catch_up(
    source: DataFrame, warehouse: Warehouse, clock: datetime | None = None
) -> SyncResult:
    """Sync once, and raise VerificationError if the target lags the source as of the watermark."""
    result = sync_once(source, warehouse, clock=clock)
    watermark = {**result.batch.committed, **result.batch.reached}.get(
        INSERT_PASS, Watermark(INSERT_PASS)
    )
    if not has_converged(
        source.filter(~watermark.unread()), warehouse[PAYMENT_VERSIONS], clock
    ):
        raise VerificationError(
            "still behind: a watermark is ahead of the data; run the repair"
        )
    return result


def rewind_watermarks(warehouse: Warehouse, clock: datetime) -> None:
    """Rewind the watermarks to match the analytical table, e.g. after restoring it from a backup.

    The next sync then re-reads the rows that the table has lost. Watermarks are never advanced.
    """
    table = warehouse[SYNC_WATERMARKS]
    versions = warehouse[PAYMENT_VERSIONS].read()
    committed = get_latest_watermarks(table.rows())
    eligible_df = versions.filter(~_is_future_dated(clock))
    max_timestamps = {
        INSERT_PASS: newest(eligible_df),
        MUTATE_PASS: newest(eligible_df, "settled_at"),
    }
    passes_to_rewind = [
        name
        for name, watermark in committed.items()
        if watermark.last_value >= max_timestamps[name]
    ]
    commit_marks(
        table,
        [Watermark(name, max_timestamps[name]) for name in passes_to_rewind],
        committed.values(),
    )


def get_next_batch(
    source: DataFrame, warehouse: Warehouse, passes: Sequence[str] = SYNC_PASSES
) -> SyncBatch:
    """Return the next batch of unread payments. A payment matched by both passes is read once.

    Without a watermark, the insert pass does a full load. The mutate pass then reads nothing and
    starts at the latest settlement, since the insert pass copies payments in their current state.

    The new watermarks bound the batch, so rows added concurrently are left for the next batch.
    """
    committed = get_latest_watermarks(warehouse[SYNC_WATERMARKS].rows())
    unread_filters = dict.fromkeys(SYNC_PASSES, lit(False))
    for name in passes:
        unread_filters[name] = (
            committed[name].unread() if name in committed else lit(name == INSERT_PASS)
        )
    is_first_mutate_pass = MUTATE_PASS in passes and MUTATE_PASS not in committed
    settlement_filter = (
        col("settled_at").isNotNull()
        if is_first_mutate_pass
        else unread_filters[MUTATE_PASS]
    )
    stats = _compute_batch_stats(source, unread_filters, settlement_filter)

    next_watermarks = {}
    if stats.inserts:
        end = from_micros(stats.last_created_at) + TICK
        next_watermarks[INSERT_PASS] = Watermark(
            INSERT_PASS, end, rows_committed=stats.inserts
        )
    if stats.last_settlement:
        settled_at, last_id = stats.last_settlement
        next_watermarks[MUTATE_PASS] = Watermark(
            MUTATE_PASS, from_micros(settled_at), last_id, stats.mutations
        )
    elif is_first_mutate_pass:
        next_watermarks[MUTATE_PASS] = Watermark(MUTATE_PASS)

    range_filters = (
        unread_filters[name] & ~watermark.unread()
        for name, watermark in next_watermarks.items()
    )
    payments = source.filter(reduce(or_, range_filters, lit(False)))
    return SyncBatch(
        payments, stats.rows_read, stats.rows_valid, committed, next_watermarks
    )


def write_batch(batch: SyncBatch, warehouse: Warehouse) -> TableSnapshot:
    """Write a batch and return a snapshot of the rows appended to the analytical table."""
    snapshots = commit(
        *route_payments(batch.payments, batch.rows_read, batch.rows_valid, warehouse)
    )
    return (
        snapshots[0] if batch.rows_valid else TableSnapshot(warehouse[PAYMENT_VERSIONS])
    )


def route_payments(
    payments: DataFrame, total: int, valid: int, warehouse: Warehouse
) -> list[TableWrite]:
    """Build writes routing valid payments to the analytical table and the rest to dead letters."""
    writes = []
    if valid:
        versions = to_versions(payments.filter(is_valid()))
        writes.append(build_versions_write(warehouse[PAYMENT_VERSIONS], versions))
    if valid < total:
        writes.append(TableWrite(warehouse[DEAD_LETTERS], to_dead_letters(payments)))
    return writes


def has_converged(
    source: DataFrame, target: Table, clock: datetime | None = None
) -> bool:
    """Check whether the target's latest payment is as recent as the source's latest valid one.

    Payments dated after `clock` are ignored on both sides.
    """
    pending_df = filter_time_range(
        source, target.newest(clock) + TICK, clock and clock + TICK
    )
    return pending_df.filter(is_valid()).isEmpty()


def _is_future_dated(clock: datetime) -> Column:
    settles_in_future = isnotnull("settled_at") & (col("settled_at") > clock)
    return (col("created_at") > clock) | settles_in_future


def _compute_batch_stats(
    source: DataFrame, unread_filters: Mapping[str, Column], settlement_filter: Column
) -> Row:
    """Count the unread payments and find their high-water marks in a single scan."""
    is_unread = unread_filters[INSERT_PASS] | unread_filters[MUTATE_PASS]
    settlement_cursor = struct(unix_micros("settled_at"), "id")
    return (
        source.filter(is_unread | settlement_filter)
        .agg(
            count_if(is_unread).alias("rows_read"),
            count_if(is_unread & is_valid()).alias("rows_valid"),
            count_if(unread_filters[INSERT_PASS]).alias("inserts"),
            count_if(unread_filters[MUTATE_PASS]).alias("mutations"),
            F.max(when(unread_filters[INSERT_PASS], unix_micros("created_at"))).alias(
                "last_created_at"
            ),
            F.max(when(settlement_filter, settlement_cursor)).alias("last_settlement"),
        )
        .first()
    )


def _lag_seconds(source: DataFrame, watermarks: Mapping[str, Watermark]) -> float:
    watermark = watermarks.get(INSERT_PASS, Watermark(INSERT_PASS))
    return max(
        0.0,
        (
            newest(source.filter(watermark.unread())) - watermark.last_value
        ).total_seconds(),
    )
