"""Update and delete payments in the fact table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from settlebook.functions.documents import member
from settlebook.model import BOOLEAN, PAYMENT_KEY
from settlebook.operators.compare import verify_same_rows
from settlebook.plans.rollups.definitions import FACT_ROLLUPS, Rollup
from settlebook.plans.rollups.refresh import refresh_days
from settlebook.session import map_concurrently
from settlebook.sources.warehouse import Table, Warehouse
from settlebook.tables import PAYMENTS

DRILL_MARKER = "incident_demo"
# Broadcast up to this many keys (about 50 MB) so partitions are rewritten without a shuffle.
MAX_BROADCAST_TARGETS = 500_000


def update_payments(
    table: Table, targets: DataFrame, assignments: Mapping[str, Column]
) -> list[date]:
    """Update the payments matching `targets` and return the affected partition dates.

    `targets` must have unique keys. Assignments may reference payment columns and any extra columns
    of `targets`. The rewritten partitions are published only if their payment keys and amounts are
    unchanged, excluding any columns being updated.
    """
    counts_by_day = table.spread_of(targets)
    days = sorted(counts_by_day)
    use_broadcast = sum(counts_by_day.values()) <= MAX_BROADCAST_TARGETS
    if not days:
        return days
    affected_partitions = table.extent(days)
    original_df = affected_partitions.rows()
    flagged_df = targets.withColumn("_target", lit(True))
    updated_df = original_df.join(
        broadcast(flagged_df) if use_broadcast else flagged_df,
        list(PAYMENT_KEY),
        "left",
    )
    updated_df = updated_df.withColumns(
        {
            name: when(col("_target"), value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
    staged = table.draft(updated_df, rebalance=not use_broadcast)
    invariant_columns = [
        name for name in (*PAYMENT_KEY, "amount") if name not in assignments
    ]
    verify_same_rows(
        "payments after the update",
        staged.read(),
        original_df.select(invariant_columns),
    )
    table.publish(staged, replacing=affected_partitions)
    return days


def delete_payments(
    warehouse: Warehouse, condition: Column, rollups: Iterable[Rollup] = FACT_ROLLUPS
) -> list[date]:
    """Delete matching payments, refresh the rollups and return the affected partition dates.

    The rollups are refreshed first. If the job fails before the delete is published, a rerun can
    still find the matching payments and determine which days to refresh.
    """
    table = warehouse[PAYMENTS]
    days = table.partitions_of(table.rows().filter(condition))
    if days:
        affected_partitions = table.extent(days)
        staged = table.draft(
            affected_partitions.rows().filter(~condition.eqNullSafe(True)),
            rebalance=False,
        )
        remaining = staged.read()
        map_concurrently(
            table.spark, lambda r: refresh_days(warehouse, r, remaining, days), rollups
        )
        table.publish(staged, replacing=affected_partitions)
    return days


def is_drill_payment() -> Column:
    """Return a predicate matching payments whose metadata has the incident drill flag set."""
    return member("metadata", DRILL_MARKER, BOOLEAN).eqNullSafe(True)
