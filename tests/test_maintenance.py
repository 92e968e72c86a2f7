"""Test backups, recovery, retention, compaction and in-place updates and deletes."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from settlebook.errors import VerificationError
from settlebook.instants import DAY, HOUR, MINUTE, TICK
from settlebook.plans.maintenance.compaction import (
    compact_days,
    compact_small_files,
    get_partition_stats,
)
from settlebook.plans.maintenance.increments import BackupChain
from settlebook.plans.maintenance.mutations import (
    delete_payments,
    is_drill_payment,
    update_payments,
)
from settlebook.plans.maintenance.recovery import (
    WindowExport,
    export_window,
    restore_window,
)
from settlebook.plans.maintenance.retention import (
    PURGED_DAYS,
    apply_retention,
    purge_old_days,
)
from settlebook.plans.maintenance.snapshots import (
    Snapshot,
    restore_snapshot,
    take_snapshot,
)
from settlebook.plans.reconciliation.closing import settle_confirmed
from settlebook.plans.rollups.definitions import DAILY_SETTLEMENT, FACT_ROLLUPS
from settlebook.plans.rollups.refresh import rebuild_rollups
from settlebook.plans.versions.history import get_current_versions
from settlebook.plans.versions.store import merge_versions
from settlebook.sources.folders import Folder
from settlebook.tables import ACCOUNTS, PAYMENT_VERSIONS, PAYMENTS
from tests.building import (
    NOON,
    make_account,
    list_data_files,
    make_input_df,
    line,
    payment,
    values,
    version,
)

AGES_IN_DAYS = (200, 91, 90, 0)
PARTITION_DATES = [(NOON - age * DAY).date() for age in AGES_IN_DAYS]
DRILL_METADATA = '{"incident_demo": true}'


@pytest.fixture
def table(spark, warehouse):
    """A fact table with four daily partitions of two payments each, with IDs "<age>-<index>"."""
    rows = [
        payment(f"{age}-{n}", NOON - age * DAY + n * MINUTE, status="pending")
        for age in AGES_IN_DAYS
        for n in range(2)
    ]
    return warehouse[PAYMENTS].replace(make_input_df(spark, "payments", rows))


def snapshot_tables(backups: Folder, **tables) -> Snapshot:
    return take_snapshot(tables, tables.get, backups)


def test_snapshot_restores_all_tables(spark, warehouse, backups, table):
    accounts = make_input_df(spark, "accounts", [make_account("a1")] * 2)
    payments = values(table.rows())
    snapshot = snapshot_tables(backups, payments=table.rows(), accounts=accounts)
    assert all(copy.size_bytes > 0 for copy in snapshot.copies)
    table.drop(PARTITION_DATES[:2])
    restore_snapshot(Snapshot.open(snapshot.folder), warehouse, [PAYMENTS])
    assert values(table.rows()) == payments
    assert values(warehouse[ACCOUNTS].rows()) == values(accounts)


def test_snapshot_continues_after_table_failure(spark, warehouse, backups):
    failing_df = spark.range(1).select(
        raise_error("made to fail").cast("int").alias("id")
    )
    with pytest.raises(VerificationError, match="broken"):
        snapshot_tables(backups, broken=failing_df, sound=spark.range(3))
    snapshot = Snapshot.open(backups / backups.names()[0])
    manifest = values(snapshot.manifest(), "table_name", "row_count", "verified")
    assert manifest == [("broken", None, False), ("sound", 3, True)]
    with pytest.raises(VerificationError):
        restore_snapshot(snapshot, warehouse, [])


def test_restore_rejects_tampered_snapshot(warehouse, backups, table):
    snapshot = snapshot_tables(backups, payments=table.rows(PARTITION_DATES[:1]))
    table.rows().limit(1).write.parquet(
        (snapshot.folder / "payments").path, mode="append"
    )
    with pytest.raises(VerificationError):
        restore_snapshot(snapshot, warehouse, [PAYMENTS])
    assert table.rows().count() == 8


def test_incremental_backups_store_rows_once_and_support_point_in_time_restore(
    spark, warehouse, backups
):
    load_times = [
        NOON,
        NOON + TICK,
        NOON + HOUR,
        NOON + HOUR,
        NOON + DAY,
        NOON + 2 * DAY,
    ]
    versions = make_input_df(
        spark, "payment_versions", [version(payment(1), ts) for ts in load_times]
    )
    BackupChain(backups).extend(versions, [NOON, NOON + DAY])
    chain = BackupChain(backups)
    chain.extend(versions, [NOON + DAY, NOON + 2 * DAY])
    assert [
        spark.read.parquet(backup.path).count() for _, backup in chain.pieces()
    ] == [1, 4, 1]
    restored = chain.restore(warehouse[PAYMENT_VERSIONS], NOON + HOUR)
    assert values(restored.rows(), "loaded_at") == load_times[:4]
    with pytest.raises(ValueError, match="do not reach"):
        chain.restore(restored, NOON + 3 * DAY)


def test_restore_window_is_idempotent(backups, table):
    original_rows = values(table.rows())
    unaffected_files = list_data_files(table, PARTITION_DATES[0])
    export = export_window(table, NOON - HOUR, NOON + HOUR, backups)
    table.drop(PARTITION_DATES[-1:])
    for _ in range(2):
        restore_window(table, WindowExport.open(export.folder))
    assert values(table.rows()) == original_rows
    assert list_data_files(table, PARTITION_DATES[0]) == unaffected_files


def test_retention_rolls_up_partitions_before_dropping_them(warehouse, table):
    retained_files = list_data_files(table, PARTITION_DATES[2]) | list_data_files(
        table, PARTITION_DATES[3]
    )
    assert apply_retention(warehouse, NOON)["payments"] == PARTITION_DATES[:2]
    assert list_data_files(table) == retained_files
    summary = warehouse[DAILY_SETTLEMENT.spec]
    assert values(summary.rows(), "day", "tx_count") == [
        (day, 2) for day in PARTITION_DATES[:2]
    ]
    assert not any(apply_retention(warehouse, NOON).values())


def test_purge_requires_full_rollup_coverage_and_creates_backup(
    spark, warehouse, backups, table
):
    rebuild_rollups(warehouse, FACT_ROLLUPS, table.rows().filter(col("id") != "200-1"))
    original_files = list_data_files(table)
    expired_rows = values(table.rows(PARTITION_DATES[:2]))
    assert (
        purge_old_days(warehouse, PARTITION_DATES[2], backups).uncovered
        == PARTITION_DATES[:1]
    )
    assert (list_data_files(table), table.partitions(), backups.names()) == (
        original_files,
        PARTITION_DATES,
        [],
    )

    rebuild_rollups(warehouse, FACT_ROLLUPS, table.rows())
    assert purge_old_days(warehouse, PARTITION_DATES[2], backups) == (
        PARTITION_DATES[:2],
        4,
        [],
    )
    assert table.partitions() == PARTITION_DATES[2:]
    purge_log_df = warehouse[PURGED_DAYS].rows()
    assert values(purge_log_df, "day", "row_count") == [
        (day, 2) for day in PARTITION_DATES[:2]
    ]
    backup = Snapshot.open(Folder(spark, purge_log_df.first().backup))
    assert values(backup.read("payments")) == expired_rows


def test_compaction_clusters_cold_partitions_and_is_idempotent(spark, table):
    table.append(
        make_input_df(
            spark, "payments", [payment("card", NOON - 200 * DAY, type="card")]
        )
    )
    original_rows = values(table.rows())
    recent_files = list_data_files(table, PARTITION_DATES[3])
    assert compact_days(table, PARTITION_DATES[3]) == PARTITION_DATES[:3]
    (path,) = list_data_files(table, PARTITION_DATES[0])
    assert pq.ParquetFile(path).read()["id"].to_pylist() == ["card", "200-1", "200-0"]
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    assert (values(table.rows()), list_data_files(table, PARTITION_DATES[3])) == (
        original_rows,
        recent_files,
    )
    assert values(get_partition_stats(table))[0] == (
        PARTITION_DATES[0],
        3,
        1,
        path.stat().st_size,
    )
    assert compact_days(table, PARTITION_DATES[3]) == []
    table.append(make_input_df(spark, "payments", [payment("late", NOON - 90 * DAY)]))
    assert compact_days(table, PARTITION_DATES[3]) == [PARTITION_DATES[2]]


def test_interrupted_compaction_preserves_rows(table, monkeypatch):
    original_rows = values(table.rows())
    monkeypatch.setattr(table, "publish", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        compact_days(table, PARTITION_DATES[3])
    assert values(table.rows()) == original_rows


def test_small_file_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_input_df(spark, "payments", [payment("more")]))
    unaffected_files = list_data_files(table, PARTITION_DATES[0])
    compact_small_files(table)
    assert (table.fragmented(), table.rows().count()) == ([], 9)
    assert (
        len(list_data_files(table, PARTITION_DATES[3])),
        list_data_files(table, PARTITION_DATES[0]),
    ) == (1, unaffected_files)


def test_merge_versions_deduplicates_sorts_and_is_idempotent(spark, warehouse):
    first = payment("b", type="ted")
    second = payment("a", source_institution="002")
    rows = [
        version(second),
        version(first),
        version(first, status="pending", settled_at=None),
    ] * 2
    target = warehouse[PAYMENT_VERSIONS].replace(
        make_input_df(spark, "payment_versions", rows)
    )
    expected = values(get_current_versions(target.rows()))
    assert merge_versions(target) == target.partitions()
    assert values(target.rows()) == expected
    (path,) = list_data_files(target)
    assert pq.ParquetFile(path).read()["id"].to_pylist() == ["b", "a"]
    assert merge_versions(target) == []


def test_settlement_rewrites_only_partitions_with_confirmed_payments(spark, table):
    confirmed = payment("0-0")
    mismatched = payment("90-0", NOON - 90 * DAY)
    rows = [
        line(1, confirmed),
        line(2, confirmed, reconciled_at=NOON + DAY),
        line(3, mismatched, 9),
    ]
    lines_df = make_input_df(spark, "reconciliation_lines", rows)
    original_files = list_data_files(table)
    settle_confirmed(table, lines_df)
    settled_df = table.rows().filter(col("status") == "settled")
    assert values(settled_df, "id", "settled_at") == [("0-0", NOON + MINUTE)]
    assert {path.parent.name for path in list_data_files(table) - original_files} == {
        f"day={PARTITION_DATES[3]}"
    }
    assert settle_confirmed(table, lines_df).isEmpty()


def test_update_that_duplicates_payments_is_not_published(table):
    duplicate_keys_df = table.rows(PARTITION_DATES[:1]).select(
        "id", "created_at", explode(lit([1, 2]))
    )
    with pytest.raises(VerificationError):
        update_payments(table, duplicate_keys_df, {"status": lit("failed")})
    assert values(table.rows(), "status") == ["pending"] * 8


def test_delete_drops_empty_partitions_and_refreshes_rollups(spark, warehouse, table):
    drill_payments = [
        payment("x", NOON - DAY, metadata=DRILL_METADATA),
        payment("y", metadata=DRILL_METADATA),
    ]
    table.append(make_input_df(spark, "payments", drill_payments))
    rebuild_rollups(warehouse, FACT_ROLLUPS, table.rows())
    unaffected_files = list_data_files(table, PARTITION_DATES[0])
    assert delete_payments(warehouse, is_drill_payment()) == [
        PARTITION_DATES[3] - DAY,
        PARTITION_DATES[3],
    ]
    assert (table.partitions(), list_data_files(table, PARTITION_DATES[0])) == (
        PARTITION_DATES,
        unaffected_files,
    )
    for rollup in FACT_ROLLUPS:
        assert values(warehouse[rollup.spec].rows()) == values(
            rollup.aggregate(table.rows())
        )
    assert delete_payments(warehouse, is_drill_payment()) == []
