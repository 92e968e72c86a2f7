"""Operational jobs for a persistent warehouse, run by an operator or a scheduler.

Each public function is a subcommand of `python -m settlebook`, and its parameters are the CLI
options. Returned DataFrames are printed.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from settlebook.catalog import all_tables
from settlebook.errors import VerificationError
from settlebook.instants import DAY, SECOND, midnight, now
from settlebook.model import PAYMENT_KEY, SCHEMAS
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.ingest.backfill import backfill
from settlebook.plans.ingest.platform import build_platform
from settlebook.plans.maintenance import (
    compaction,
    disaster,
    recovery,
    retention,
    snapshots,
)
from settlebook.plans.maintenance.increments import BackupChain
from settlebook.plans.maintenance.mutations import delete_payments, is_drill_payment
from settlebook.plans.migration import transfer
from settlebook.plans.monitoring import watchdog
from settlebook.plans.monitoring.alerts import get_firing_alerts
from settlebook.plans.monitoring.runs import build_status_board
from settlebook.plans.privacy.erasure import process_erasure_requests
from settlebook.plans.privacy.register import load_tables, apply_erasures
from settlebook.plans.reconciliation import closing, events
from settlebook.plans.rollups.audits import check_rollup_coverage
from settlebook.plans.rollups.definitions import (
    ANALYTICS_ROLLUPS,
    FACT_ROLLUPS,
    SKETCH_ROLLUPS,
)
from settlebook.plans.rollups.refresh import (
    rebuild_rollups,
    refresh_days,
    refresh_fact_rollups,
    refresh_recent,
)
from settlebook.plans.sync import dead_letters, institutions
from settlebook.plans.sync.drain import catch_up
from settlebook.plans.sync.repair import repair_recent
from settlebook.plans.sync.runlog import (
    FACT_SYNC,
    REF_SYNC,
    REPAIR,
    REPLAY,
    logged_failure,
    logged_run,
)
from settlebook.plans.sync.summaries import update_summaries, enable_summaries
from settlebook.plans.versions import store
from settlebook.session import map_concurrently
from settlebook.sources.feeds import Feed
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import read_table, read_tables, read_text_lines
from settlebook.sources.warehouse import Table, Warehouse
from settlebook.streaming.jobs import STREAM_JOBS, STREAM_TABLES
from settlebook.streaming.service import POLL_INTERVAL
from settlebook.streaming.sync import CONTINUOUS_SYNC
from settlebook.tables import (
    ACCOUNTS,
    DEAD_LETTERS,
    JOB_RUNS,
    PAYMENT_VERSIONS,
    PAYMENTS,
    STORES,
    SYNC_WATERMARKS,
)
from settlebook.views import register_views

FACT_TABLE_ROLLUPS = (*FACT_ROLLUPS, *SKETCH_ROLLUPS)


def build(source: str, warehouse: Warehouse) -> DataFrame:
    """Build all warehouse layers from the source and reconcile their totals."""
    load_tables(warehouse, source, ACCOUNTS)
    refresh_institutions(source, warehouse)
    payments = read_table(warehouse.spark, source, PAYMENTS.name)
    totals = build_platform(
        apply_erasures(payments, PAYMENTS.name, warehouse), warehouse, now()
    )
    rebuild_rollups(warehouse, SKETCH_ROLLUPS, warehouse[PAYMENTS].rows())
    return totals


def load_files(folder: str, warehouse: Warehouse) -> str:
    """Load a folder of TSV payment files into all layers, quarantining invalid lines."""
    enable_summaries(warehouse)
    result = backfill(read_text_lines(warehouse.spark, folder), warehouse)
    return f"{result.added} payments added, {result.rejected} lines rejected"


def load_recent(source: str, warehouse: Warehouse, days: int = 7) -> None:
    """Reload accounts and upsert payments, using a lookback from the latest stored payment."""
    load_tables(warehouse, source, ACCOUNTS)
    table = warehouse[PAYMENTS]
    payments = read_table(warehouse.spark, source, PAYMENTS.name)
    recent_df = filter_time_range(
        payments, midnight(_get_maintenance_as_of(table).date()) - days * DAY
    )
    extent = table.extent(table.partitions_of(recent_df))
    unmatched_df = extent.rows().join(recent_df, list(PAYMENT_KEY), "left_anti")
    extent.replace(
        unmatched_df.unionByName(apply_erasures(recent_df, PAYMENTS.name, warehouse))
    )


def sync(source: str, warehouse: Warehouse) -> str:
    """Sync new payments and settlements to the analytical table; fail if it cannot catch up."""
    with logged_failure(warehouse, FACT_SYNC):
        payments = read_table(warehouse.spark, source, "payments")
    enable_summaries(warehouse)
    batch = catch_up(payments, warehouse, now()).batch
    return f"{batch.rows_read} rows read, {batch.rows_valid} written, caught up"


def repair(source: str, warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Upsert recent late-arriving rows and updates that the sync missed."""
    with logged_run(warehouse, REPAIR) as run:
        payments = filter_time_range(
            read_table(warehouse.spark, source, "payments"), end=now()
        )
        repairs = repair_recent(payments, warehouse, days * DAY)
        run.rows_read = run.rows_written = repairs.count()
    return repairs.groupBy("reason").count()


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Clean dead-letter records and write those that are now valid to the analytical table."""
    with logged_run(warehouse, REPLAY) as run:
        replayed_df = dead_letters.replay_dead_letters(warehouse)
        counts = replayed_df.selectExpr("count(*)", "count_if(error IS NULL)")
        run.rows_read, run.rows_written = counts.first()
    return replayed_df.groupBy("outcome", "error").count()


def refresh_institutions(source: str, warehouse: Warehouse) -> None:
    """Overwrite the institution lookup table from the source."""
    with logged_failure(warehouse, REF_SYNC):
        source_df = read_table(warehouse.spark, source, "institutions")
    institutions.refresh_institutions(source_df, warehouse)


def stream(
    job: str,
    feeds: Folder,
    warehouse: Warehouse,
    once: bool = False,
    poll_seconds: float = POLL_INTERVAL / SECOND,
) -> None:
    """Run a streaming job on files arriving in FEEDS/<table>, or process the backlog and exit."""
    if job not in STREAM_JOBS:
        raise ValueError(
            f"there is no streaming job {job}; choose from {', '.join(STREAM_JOBS)}"
        )
    streams = [
        Feed(feeds / name, SCHEMAS[name]).stream() for name in STREAM_JOBS[job].inputs
    ]
    if job == CONTINUOUS_SYNC.name:
        enable_summaries(warehouse)
    poll_interval = None if once else poll_seconds * SECOND
    STREAM_JOBS[job].start(warehouse, *streams, poll=poll_interval).awaitTermination()


def refresh_rollups(warehouse: Warehouse) -> None:
    """Recompute recent buckets of the fact table's rollups and update the summaries."""
    fact = warehouse[PAYMENTS]
    refresh = partial(
        refresh_recent,
        warehouse,
        payments=fact.read(),
        as_of=_get_maintenance_as_of(fact),
    )
    map_concurrently(warehouse.spark, refresh, FACT_TABLE_ROLLUPS)
    enable_summaries(warehouse)
    update_summaries(warehouse)


def refresh_range(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Recompute the fact table's rollups for the days in a time range."""
    refresh_fact_rollups(warehouse, start, end)


def draw_sample(warehouse: Warehouse, rate: float = 0.2) -> DataFrame:
    """Store a sample of payments to send to counterparties for confirmation."""
    sample = events.draw_sample(warehouse[PAYMENTS].rows(), rate)
    return warehouse[events.RECONCILIATION_SAMPLE].replace(sample).rows()


def reconcile(source: str, warehouse: Warehouse, settle: bool = False) -> DataFrame:
    """Classify confirmations and optionally settle fully confirmed pending payments."""
    fact = warehouse[PAYMENTS]
    lines = read_table(warehouse.spark, source, "reconciliation_lines")
    stored_events = events.store_events(lines, fact.rows(), warehouse)
    if settle:
        days = fact.partitions_of(closing.settle_confirmed(fact, lines))
        for rollup in FACT_TABLE_ROLLUPS:
            refresh_days(warehouse, rollup, fact.read(days), days)
    return events.summarize_events(stored_events.rows())


def erase(warehouse: Warehouse, backups: Folder | None = None) -> DataFrame | str:
    """Process pending erasure requests and list the old files blocking their completion."""
    blocking_files = process_erasure_requests(warehouse, backups)
    return "all requests are served" if blocking_files.isEmpty() else blocking_files


def delete_drill_payments(warehouse: Warehouse) -> str:
    """Delete payments flagged by an incident drill."""
    days = delete_payments(warehouse, is_drill_payment(), FACT_TABLE_ROLLUPS)
    return f"{len(days)} days rewritten"


def compact(
    warehouse: Warehouse, after_days: int = compaction.COMPACT_AFTER.days
) -> str:
    """Compact cold partitions and small files in log and streaming tables; merge old versions."""
    fact = warehouse[PAYMENTS]
    days = compaction.compact_days(
        fact, (_get_maintenance_as_of(fact) - after_days * DAY).date()
    )
    # A superseded version must be retracted from the summaries before the merge removes it.
    months = store.merge_versions(
        warehouse[PAYMENT_VERSIONS], update_summaries(warehouse)
    )
    summary_specs = (rollup.spec for rollup in ANALYTICS_ROLLUPS)
    for spec in (
        JOB_RUNS,
        SYNC_WATERMARKS,
        DEAD_LETTERS,
        *summary_specs,
        *STREAM_TABLES,
    ):
        compaction.compact_small_files(warehouse[spec])
    return f"{len(days)} days compacted, {len(months)} months merged"


def retain(
    warehouse: Warehouse,
    raw_days: int = retention.RAW_RETENTION.days,
    rollup_months: int = retention.ROLLUP_RETENTION_MONTHS,
) -> str:
    """Drop raw and rollup partitions that are past their retention period."""
    as_of = _get_maintenance_as_of(warehouse[PAYMENTS])
    dropped = retention.apply_retention(warehouse, as_of, raw_days * DAY, rollup_months)
    summary = ", ".join(
        f"{len(dropped[name])} partitions of {name} expired" for name in dropped
    )
    return f"{summary}\n{_describe_pending_cleanup(warehouse)}"


def purge(
    warehouse: Warehouse,
    backups: Folder,
    months: int = retention.PURGE_AFTER_MONTHS,
    check_only: bool = False,
    roll_up_first: bool = False,
) -> DataFrame | str:
    """Back up and drop old raw partitions if the rollups cover them, or only report coverage."""
    cutoff = retention.get_purge_cutoff(
        _get_maintenance_as_of(warehouse[PAYMENTS]), months
    )
    if check_only:
        return check_rollup_coverage(warehouse, warehouse[PAYMENTS].read(), cutoff)
    if roll_up_first:
        retention.backfill_rollups_before(warehouse, cutoff)
    result = retention.purge_old_days(warehouse, cutoff, backups)
    if not result.allowed:
        raise VerificationError(
            f"the rollups do not cover {len(result.uncovered)} old days"
        )
    summary = f"{len(result.days)} days with {result.row_count} payments dropped"
    return f"{summary}\n{_describe_pending_cleanup(warehouse)}"


def backup(source: str, store_name: str, backups: Folder, warehouse: Warehouse) -> str:
    """Take a verified snapshot of one store: source, legacy, or analytics (the whole warehouse)."""
    if store_name not in STORES:
        raise ValueError(
            f"there is no store {store_name}; choose from {', '.join(STORES)}"
        )
    with logged_run(warehouse, f"backup_{store_name}") as run:
        if store_name == "analytics":
            snapshot = disaster.back_up_warehouse(warehouse, all_tables(), backups)
        else:
            read_source = partial(read_table, warehouse.spark, source)
            snapshot = snapshots.take_snapshot(STORES[store_name], read_source, backups)
        run.rows_read = run.rows_written = sum(
            copy.row_count for copy in snapshot.copies
        )
    return snapshot.folder.path


def restore(snapshot: Folder, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's tables from a snapshot. The next sync loads any newer data."""
    disaster.restore_warehouse(snapshot, warehouse, all_tables())


def backup_increment(warehouse: Warehouse, backups: Folder) -> None:
    """Incrementally back up newly loaded versions; the first backup in a chain is a full backup."""
    versions = warehouse[PAYMENT_VERSIONS].rows()
    BackupChain(backups).extend(versions, [newest(versions, "loaded_at")])


def restore_versions(backups: Folder, warehouse: Warehouse, point: datetime) -> None:
    """Restore the analytical table from a backup chain to a point in time."""
    BackupChain(backups).restore(warehouse[PAYMENT_VERSIONS], point)
    disaster.realign_sync_state(warehouse)


def export_day(warehouse: Warehouse, day: date, exports: Folder) -> str:
    """Export one day of the fact table to a new folder."""
    start = midnight(day)
    return recovery.export_window(
        warehouse[PAYMENTS], start, start + DAY, exports
    ).folder.path


def restore_day(export: Folder, warehouse: Warehouse) -> None:
    """Restore one day of the fact table from an export."""
    recovery.restore_window(warehouse[PAYMENTS], recovery.WindowExport.open(export))


def migrate(source: str, warehouse: Warehouse) -> DataFrame:
    """Migrate the legacy tables to the warehouse; fail if it is not ready for cutover."""
    sources = read_tables(warehouse.spark, source, *transfer.LEGACY_TABLES)
    sanitized_dfs = {
        name: apply_erasures(df, name, warehouse) for name, df in sources.items()
    }
    result = transfer.migrate(sanitized_dfs, warehouse)
    if not result.ready:
        raise VerificationError(
            f"not ready: {result.differing_rows} rows differ, {result.orphan_rows} are orphans"
        )
    return result.checks


def sql(statement: str, warehouse: Warehouse) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    register_views(warehouse)
    return warehouse.spark.sql(statement)


def status(warehouse: Warehouse) -> DataFrame:
    """Show the status of each job that has run on the warehouse."""
    return build_status_board(warehouse[JOB_RUNS].rows())


def alerts(
    source: str, warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Show the lag, volume, failure and backup alerts firing now or at a given time."""
    payments = read_table(warehouse.spark, source, "payments")
    versions = warehouse[PAYMENT_VERSIONS].read()
    runs = warehouse[JOB_RUNS].rows()
    return get_firing_alerts(payments, versions, runs, as_of or now())


def watch(warehouse: Warehouse, until: datetime | None = None) -> DataFrame:
    """Log and show the zero-volume and backup alerts that fired or resolved since the last run."""
    versions = warehouse[PAYMENT_VERSIONS].rows()
    runs = warehouse[JOB_RUNS].rows()
    return watchdog.watch(versions, runs, warehouse, until or now())


def unused_folders(warehouse: Warehouse) -> str:
    """List folders that are no longer referenced by any table and can be deleted."""
    return "\n".join(warehouse.unused_folders())


def _get_maintenance_as_of(table: Table) -> datetime:
    """Return the maintenance as-of time, capped so a future-dated payment cannot expire others."""
    return table.newest(until=now())


def _describe_pending_cleanup(warehouse: Warehouse) -> str:
    """Summarize unreferenced folders left by earlier runs, which use storage until deleted."""
    paths = warehouse.unused_folders()
    total_bytes = sum(Folder(warehouse.spark, path).size_bytes() for path in paths)
    return "\n".join(
        [f"{len(paths)} folders with {total_bytes} bytes wait to be cleared", *paths]
    )


# All other commands treat a missing warehouse as an invalid path.
WAREHOUSE_INIT_COMMANDS = (
    backup,
    build,
    load_files,
    migrate,
    refresh_institutions,
    restore,
    restore_versions,
    stream,
    sync,
)
