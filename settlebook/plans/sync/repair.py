"""Repair missing or stale payments that the watermark-based sync cannot detect.

A late-arriving payment falls behind the insert watermark. A failed or reversed payment gets no new
settlement time, so the mutate pass misses it. Comparing recent days with the source catches both.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from settlebook.instants import DAY
from settlebook.model import PAYMENT_KEY
from settlebook.operators.ranges import collect_time_spans, filter_trailing_window
from settlebook.plans.sync.dead_letters import (
    normalize_payments,
    is_valid,
    to_dead_letters,
)
from settlebook.plans.sync.summaries import update_summaries
from settlebook.plans.versions.store import (
    STATE_COLUMNS,
    to_versions,
    find_corrections,
    build_versions_write,
)
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import Warehouse, TableWrite, commit
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS

LOOKBACK = 7 * DAY
# The columns that change during the normal payment lifecycle.
OUTCOME = ("status", "settled_at")


def repair_recent(
    source: DataFrame,
    warehouse: Warehouse,
    lookback: timedelta = LOOKBACK,
    as_of: datetime | None = None,
    compared: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Repair the payments created within the lookback window; see `repair`."""
    return repair(filter_trailing_window(source, lookback, as_of), warehouse, compared)


def repair(
    payments: DataFrame, warehouse: Warehouse, compared: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Sync the given source payments to the analytical table, regardless of the watermarks.

    Valid payments are upserted if missing or stale, and the summaries are updated. Invalid ones go
    to the dead-letter table, unless already pending there or recovered. The operation is
    idempotent. Returns the upserted keys with `reason` and `old_status`.
    """
    target = warehouse[PAYMENT_VERSIONS]
    dead_letters = warehouse[DEAD_LETTERS]
    spans = collect_time_spans(payments)
    flagged = payments.withColumns(
        {"valid": is_valid(), "sent": struct("status", "type")}
    )
    source_versions = to_versions(normalize_payments(flagged), "valid", "sent")
    corrections = find_corrections(
        source_versions, target.extent().around(spans), compared
    )
    corrections = corrections.withColumns(
        {
            "reason": when(isnull("held"), "missing").otherwise("stale"),
            "old_status": col("held.status"),
        }
    ).drop("held")
    corrections = materialize(corrections, "repairs") if spans else corrections.limit(0)

    counts_by_validity = dict(corrections.groupBy("valid").count().collect())
    writes = []
    if True in counts_by_validity:
        writes.append(build_versions_write(target, corrections.filter("valid")))
    if False in counts_by_validity:
        raw_columns = {name: col(f"sent.{name}") for name in ("status", "type")}
        rejected = to_dead_letters(corrections.withColumns(raw_columns))
        writes.append(
            TableWrite(
                dead_letters, rejected.join(dead_letters.rows(), "payload", "left_anti")
            )
        )
    commit(*writes)
    update_summaries(warehouse)
    return corrections.filter("valid").select(*PAYMENT_KEY, "reason", "old_status")
