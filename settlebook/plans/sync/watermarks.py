"""Watermarks that track the progress of each sync pass.

The `insert` pass tracks `created_at` to find new payments. The `mutate` pass tracks
`(settled_at, id)` to find settlements; it needs the ID as a tiebreaker because a whole batch of
payments settles at the same timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from settlebook.instants import EPOCH, TICK, from_micros, now
from settlebook.operators.latest import get_latest_records
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import Table

INSERT_PASS = "insert"
MUTATE_PASS = "mutate"
SYNC_PASSES = (INSERT_PASS, MUTATE_PASS)
NIL_UUID = "00000000-0000-0000-0000-000000000000"


@dataclass(frozen=True)
class Watermark:
    """A row of the watermark table."""

    sync_pass: str
    last_value: datetime = EPOCH
    last_id: str = NIL_UUID
    rows_committed: int = 0
    committed_at: datetime = EPOCH

    def unread(self) -> Column:
        """Return the filter for resuming from this watermark. Its time bound is pushed down."""
        if self.sync_pass == INSERT_PASS:
            return col("created_at") >= self.last_value
        settled_at = col("settled_at")
        is_after_watermark = (settled_at > self.last_value) | (col("id") > self.last_id)
        return (
            settled_at.isNotNull()
            & (settled_at >= self.last_value)
            & is_after_watermark
        )


def get_latest_watermarks(watermarks: DataFrame) -> dict[str, Watermark]:
    """Return each pass's last committed watermark, if any, even if an earlier one was higher."""
    sync_watermarks = watermarks.filter(col("sync_pass").isin(*SYNC_PASSES))
    latest = get_latest_records(
        sync_watermarks, ["sync_pass"], ["committed_at", "last_value", "last_id"]
    ).withColumns({name: unix_micros(name) for name in ("last_value", "committed_at")})
    return {
        row.sync_pass: Watermark(
            row.sync_pass,
            from_micros(row.last_value),
            row.last_id,
            row.rows_committed,
            from_micros(row.committed_at),
        )
        for row in latest.collect()
    }


def commit_marks(
    table: Table, watermarks: Iterable[Watermark], previous: Iterable[Watermark] = ()
) -> None:
    """Append watermarks atomically, timestamped later than `previous` regardless of clock skew."""
    committed_at = max([now(), *(w.committed_at + TICK for w in previous)])
    rows = [
        (w.sync_pass, w.last_value, w.last_id, w.rows_committed, committed_at)
        for w in watermarks
    ]
    if rows:
        table.append(create_literal_df(table.spark, rows, table.spec.schema))
        compact_small_writes(table)
