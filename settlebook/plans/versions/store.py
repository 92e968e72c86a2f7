"""Write the version history: append new versions and remove superseded ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, isnull, lit, struct

from settlebook.instants import EPOCH, TICK, now
from settlebook.model import PAYMENT_CORE, PAYMENT_KEY
from settlebook.operators.ranges import newest
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.warehouse import TableSnapshot, Table, TableWrite, commit

MERGED = "merged"
# The table metadata records the most recent load timestamps in commit order.
LOADS = "loads"
LOADS_NOTED = 200
_INITIAL_LOAD_TIMES = [EPOCH.isoformat()]

# All core payment columns except the key.
STATE_COLUMNS = tuple(name for name in PAYMENT_CORE.names if name not in PAYMENT_KEY)


def to_versions(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert payments to analytical table rows, without metadata and versioned by last change."""
    version = coalesce("settled_at", "created_at")
    return payments.select(
        *PAYMENT_CORE.names, version.alias("version"), *extra_columns
    )


def build_versions_write(target: Table, versions: DataFrame) -> TableWrite:
    """Build an append with the latest `loaded_at`, so its rows win ties despite any clock skew."""
    loaded_at = max(now(), get_last_load_time(target) + TICK)

    def append_load_time(load_times: list[str] | None) -> list[str]:
        return [*(load_times or _INITIAL_LOAD_TIMES), loaded_at.isoformat()][
            -LOADS_NOTED:
        ]

    return TableWrite(
        target,
        versions.withColumn("loaded_at", lit(loaded_at)),
        notes={LOADS: append_load_time},
    )


def append_versions(target: Table, versions: DataFrame) -> TableSnapshot:
    """Upsert payments by appending their new versions, without rewriting existing rows."""
    return commit(build_versions_write(target, versions))[0]


def get_load_times(snapshot: TableSnapshot) -> list[str]:
    """Return recorded ISO load times, oldest first. The epoch marks the state before any load."""
    return snapshot.notes.get(LOADS) or _INITIAL_LOAD_TIMES


def get_last_load_time(target: Table) -> datetime:
    """Return the latest `loaded_at`, using table metadata when available to avoid a scan."""
    last_recorded = max(map(datetime.fromisoformat, get_load_times(target.extent())))
    return (
        last_recorded if last_recorded > EPOCH else newest(target.read(), "loaded_at")
    )


def find_corrections(
    source_versions: DataFrame,
    target_versions: DataFrame,
    compare_columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Return new or changed source versions, with the target's current row, if any, as `held`.

    Each correction takes the greater of the source and target versions and wins ties on load time,
    so it can be appended without rewriting existing rows.
    """
    current = get_current_versions(target_versions).select(
        *PAYMENT_KEY, struct(*STATE_COLUMNS, "version").alias("held")
    )
    is_unchanged = struct(*(f"held.{name}" for name in compare_columns)) == struct(
        *compare_columns
    )
    corrections = source_versions.join(current, list(PAYMENT_KEY), "left").filter(
        isnull("held") | ~is_unchanged
    )
    return corrections.withColumn("version", greatest("version", "held.version"))


def merge_versions(target: Table, snapshot: TableSnapshot | None = None) -> list[date]:
    """Remove superseded versions from month partitions appended to since their last merge.

    Only rows in `snapshot` are merged (the whole table by default). Returns the affected months.
    Readers see the same current rows before, during and after the merge.
    """
    months = target.partitions_not(MERGED)
    if months:
        unmerged = (snapshot or target.extent()).only(months)
        target.publish(
            target.draft(get_current_versions(unmerged.rows()), MERGED),
            replacing=unmerged,
        )
        target.reclaim()
    return months
