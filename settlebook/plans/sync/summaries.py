"""Keep the daily summary and status funnel in sync with the analytical table's current rows.

Each rollup commits a checkpoint of its last processed load together with the resulting rows. After
any write, an incremental update applies the loads since that checkpoint by retracting a payment's
previous row and adding its new one. Cost scales with those loads, not with the size of the affected
days. If a job stops between writing the table and its rollups, the next update catches up.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from settlebook.errors import ConcurrentWriteError
from settlebook.functions.times import utc_day
from settlebook.model import PAYMENT_KEY, VERSION_ORDER
from settlebook.operators.ranges import collect_time_spans
from settlebook.plans.rollups.definitions import (
    ANALYTICS_ROLLUPS,
    DAILY_SUMMARY,
    STATUS_FUNNEL,
    Rollup,
)
from settlebook.plans.rollups.refresh import build_refresh_write
from settlebook.plans.versions.history import get_current_versions
from settlebook.plans.versions.store import get_load_times
from settlebook.sources.folders import materialize
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.warehouse import TableSnapshot, Warehouse, TableWrite, commit
from settlebook.tables import PAYMENT_VERSIONS

SOURCE_CHECKPOINT = "fed"
# Payment columns used by the daily summary. Its sketch does not support removing values.
_SUMMARY_COLUMNS = ("source_institution", "type", "amount")


def rebuild_summaries(warehouse: Warehouse) -> None:
    """Rebuild both rollups from all current rows. Later loads update them incrementally."""
    snapshot = warehouse[PAYMENT_VERSIONS].extent()
    commit(
        *(
            _build_full_refresh_write(
                warehouse,
                r,
                snapshot,
                {SOURCE_CHECKPOINT: build_source_checkpoint(snapshot)},
            )
            for r in ANALYTICS_ROLLUPS
        )
    )


def enable_summaries(warehouse: Warehouse) -> None:
    """Initialize the rollups, unless the warehouse already maintains them."""
    if not all(
        warehouse[rollup.spec].note(SOURCE_CHECKPOINT) for rollup in ANALYTICS_ROLLUPS
    ):
        rebuild_summaries(warehouse)


def update_summaries(warehouse: Warehouse) -> TableSnapshot:
    """Bring the rollups up to date, if enabled. Returns the source snapshot they reflect."""
    while True:
        checkpoints = [
            warehouse[rollup.spec].note(SOURCE_CHECKPOINT)
            for rollup in ANALYTICS_ROLLUPS
        ]
        snapshot = warehouse[PAYMENT_VERSIONS].extent()
        load_times = get_load_times(snapshot)
        changes_by_load = {}
        writes = []
        for rollup, checkpoint in zip(ANALYTICS_ROLLUPS, checkpoints):
            if checkpoint is None or checkpoint["load"] == load_times[-1]:
                continue
            metadata = {
                SOURCE_CHECKPOINT: _compare_and_set(
                    checkpoint, build_source_checkpoint(snapshot)
                )
            }
            if checkpoint["load"] not in load_times:
                writes.append(
                    _build_full_refresh_write(warehouse, rollup, snapshot, metadata)
                )
                continue
            if checkpoint["load"] not in changes_by_load:
                changes_by_load[checkpoint["load"]] = _get_state_changes(
                    snapshot, checkpoint
                )
            compute_updates = (
                _compute_summary_updates
                if rollup is DAILY_SUMMARY
                else _compute_funnel_deltas
            )
            updates, replacing = compute_updates(
                warehouse, changes_by_load[checkpoint["load"]], snapshot
            )
            writes.append(
                TableWrite(warehouse[rollup.spec], updates, replacing, metadata)
            )
        try:
            commit(*writes)
        except _ConcurrentUpdateError:
            continue
        for write in writes:
            compact_small_writes(write.table)
        return snapshot


def build_source_checkpoint(stored: TableSnapshot) -> dict[str, Any]:
    """Build a rollup checkpoint from a source snapshot's last load time and write IDs."""
    return {
        "load": get_load_times(stored)[-1],
        "writes": sorted(set(map(_parse_write_id, stored.folders))),
    }


class _ConcurrentUpdateError(ConcurrentWriteError):
    """Another job updated a rollup after this job read its checkpoint."""


def _compare_and_set(expected: Mapping[str, Any], new_value: Mapping[str, Any]) -> Any:
    def update(current: Mapping[str, Any] | None) -> Mapping[str, Any]:
        if current != expected:
            raise _ConcurrentUpdateError
        return new_value

    return update


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].rpartition("-")[2]


def _build_full_refresh_write(
    warehouse: Warehouse, rollup: Rollup, stored: TableSnapshot, metadata: Mapping
) -> TableWrite:
    table = warehouse[rollup.spec]
    return TableWrite(
        table,
        rollup.aggregate(get_current_versions(stored.rows())),
        table.extent(),
        metadata,
    )


def _get_state_changes(
    stored: TableSnapshot, checkpoint: Mapping[str, Any]
) -> DataFrame:
    """Return (created_at, former, present) for each payment loaded since the checkpoint."""
    load_times = get_load_times(stored)
    new_load_times = [
        datetime.fromisoformat(ts)
        for ts in load_times[load_times.index(checkpoint["load"]) + 1 :]
    ]
    is_new = col("loaded_at").isin(new_load_times)
    processed_write_ids = set(checkpoint["writes"])
    unprocessed = TableSnapshot(
        stored.table,
        [f for f in stored.folders if _parse_write_id(f) not in processed_write_ids],
    )
    new_versions = unprocessed.rows().filter(is_new)
    prior_versions = stored.around(collect_time_spans(new_versions)).filter(~is_new)
    prior_versions = prior_versions.join(
        new_versions.select(*PAYMENT_KEY), list(PAYMENT_KEY), "left_semi"
    )
    state = struct(*VERSION_ORDER, *_SUMMARY_COLUMNS, "status", "settled_at")
    changes = (
        prior_versions.unionByName(new_versions)
        .groupBy(*PAYMENT_KEY)
        .agg(F.max(when(~is_new, state)).alias("former"), F.max(state).alias("present"))
    )
    return materialize(changes.drop("id"), "moves")


def _compute_funnel_deltas(
    warehouse: Warehouse, moves: DataFrame, stored: TableSnapshot
) -> tuple[DataFrame, None]:
    """Return deltas to append: current-state aggregates and negated previous-state aggregates."""
    current = STATUS_FUNNEL.aggregate(moves.select("created_at", "present.*"))
    previous = STATUS_FUNNEL.aggregate(
        moves.dropna(subset="former").select("created_at", "former.*")
    )
    measures = [name for name in previous.columns if name not in STATUS_FUNNEL.key]
    return (
        current.union(previous.withColumns({name: -col(name) for name in measures})),
        None,
    )


def _compute_summary_updates(
    warehouse: Warehouse, moves: DataFrame, stored: TableSnapshot
) -> tuple[DataFrame, TableSnapshot | None]:
    """Aggregate new payments, recomputing only the days where an amount or grouping key changed."""
    previous, current = (
        struct(*(f"{side}.{name}" for name in _SUMMARY_COLUMNS))
        for side in ("former", "present")
    )
    changed = moves.filter(isnotnull("former") & (previous != current))
    stale_days = [
        day for (day,) in changed.select(utc_day("created_at")).distinct().collect()
    ]
    added = moves.filter(isnull("former") & ~utc_day("created_at").isin(stale_days))
    added = DAILY_SUMMARY.aggregate(added.select("created_at", "present.*"))
    if not stale_days:
        return added, None
    refresh_write = build_refresh_write(
        warehouse, DAILY_SUMMARY, get_current_versions(stored.read()), stale_days
    )
    return refresh_write.rows.unionByName(added), refresh_write.replacing
