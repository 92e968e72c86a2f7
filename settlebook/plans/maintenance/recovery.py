"""Export and restore a time window of a table, and verify the round trip with a recovery drill."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from settlebook.errors import verify_equal
from settlebook.functions.exact import money_sum
from settlebook.instants import DAY, midnight
from settlebook.model import DATE, LONG, MONEY_TOTAL, TEXT, build_schema
from settlebook.operators.compare import count_differing, compute_fingerprints
from settlebook.operators.ranges import filter_time_range
from settlebook.plans.privacy.register import apply_erasures
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import Table, Warehouse

EXPORT_FILE = "export.json"
DRILL_REPORT_SCHEMA = build_schema(
    phase=TEXT,
    window_day=DATE,
    total_rows=LONG,
    window_rows=LONG,
    window_amount=MONEY_TOTAL,
    differing_rows=LONG,
)


@dataclass(frozen=True)
class WindowExport:
    """An export of the rows in [start, end), stored in its own folder."""

    folder: Folder
    start: datetime
    end: datetime
    row_count: int

    @classmethod
    def open(cls, folder: Folder) -> WindowExport:
        """Open an existing export by reading its metadata file."""
        metadata = json.loads(folder.read_text(EXPORT_FILE))
        start, end = (
            datetime.fromisoformat(metadata[name]) for name in ("start", "end")
        )
        return cls(folder, start, end, metadata["row_count"])


def export_window(
    table: Table, start: datetime, end: datetime, export_root: Folder
) -> WindowExport:
    """Export the rows in [start, end) to a new folder under `export_root`."""
    folder = export_root.new_child(table.spec.name)
    path = (folder / "rows").path
    table.between(start, end).write.parquet(path)
    row_count = table.spark.read.schema(table.spec.schema).parquet(path).count()
    metadata = {
        "start": start.isoformat(),
        "end": end.isoformat(),
        "row_count": row_count,
    }
    folder.create_text(EXPORT_FILE, json.dumps(metadata))
    return WindowExport(folder, start, end, row_count)


def restore_window(table: Table, export: WindowExport) -> None:
    """Restore an export idempotently by overwriting its time window in the table.

    The warehouse's erasures are reapplied, so data subjects erased since the export stay erased.
    """
    df = table.spark.read.schema(table.spec.schema).parquet(
        (export.folder / "rows").path
    )
    verify_equal("rows in the export", df.count(), export.row_count)
    df = apply_erasures(
        df, table.spec.name, Warehouse(table.spark, table.folder.parent.path)
    )
    table.replace_range(df, export.start, export.end)


def run_recovery_drill(
    table: Table, source: DataFrame, day: date, export_root: Folder
) -> DataFrame:
    """Export, drop and restore a daily partition, comparing the table to `source` in each phase.

    Only days whose checksum differs from the source's are compared row by row, so the full table is
    scanned but never shuffled. Raises VerificationError if the final and initial metrics differ.
    """
    expected = compute_fingerprints(source, table.spec.day())

    def collect_metrics() -> tuple:
        actual = compute_fingerprints(table.rows(), table.spec.day())
        mismatched_days = [
            d
            for d in expected.keys() | actual.keys()
            if expected.get(d) != actual.get(d)
        ]
        differing_rows = 0
        if mismatched_days:
            source_range = filter_time_range(
                source,
                midnight(min(mismatched_days)),
                midnight(max(mismatched_days)) + DAY,
            )
            differing_rows = count_differing(
                source_range.filter(table.spec.day().isin(mismatched_days)),
                table.rows(mismatched_days),
            )
        return (
            sum(fingerprint.row_count for fingerprint in actual.values()),
            actual[day].row_count if day in actual else 0,
            table.rows([day]).agg(money_sum("amount")).first()[0],
            differing_rows,
        )

    metrics_by_phase = {"before": collect_metrics()}
    export = export_window(table, midnight(day), midnight(day) + DAY, export_root)
    table.drop([day])
    table.reclaim()
    metrics_by_phase["lost"] = collect_metrics()
    restore_window(table, WindowExport.open(export.folder))
    metrics_by_phase["restored"] = collect_metrics()
    verify_equal(
        "the table after the restore",
        metrics_by_phase["restored"],
        metrics_by_phase["before"],
    )
    rows = [(phase, day, *metrics) for phase, metrics in metrics_by_phase.items()]
    return create_literal_df(table.spark, rows, DRILL_REPORT_SCHEMA)
