"""Entry points that run the maintenance jobs on a folder of input tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from settlebook.functions.exact import money_sum
from settlebook.functions.times import utc_day
from settlebook.instants import DAY, HOUR, midnight
from settlebook.model import BOOLEAN, INT, LONG, build_schema
from settlebook.operators.combine import outer_join_by_key, union_by_name
from settlebook.operators.ranges import filter_time_range, newest
from settlebook.plans.ingest.backfill import append_payments
from settlebook.plans.ingest.platform import (
    LAYERS,
    build_platform,
    compute_daily_layer_totals,
)
from settlebook.plans.maintenance.compaction import (
    COMPACT_AFTER,
    compact_days,
    get_fact_table_sizes,
    get_file_sizes,
)
from settlebook.plans.maintenance.disaster import back_up_warehouse, restore_warehouse
from settlebook.plans.maintenance.increments import BackupChain
from settlebook.plans.maintenance.mutations import delete_payments, is_drill_payment
from settlebook.plans.maintenance.recovery import run_recovery_drill
from settlebook.plans.maintenance.retention import (
    RAW_RETENTION,
    apply_retention,
    expire_raw_days,
    get_purge_cutoff,
    purge_old_days,
)
from settlebook.plans.maintenance.snapshots import take_snapshot
from settlebook.plans.rollups.definitions import FACT_ROLLUPS, HOURLY_VOLUME, Rollup
from settlebook.plans.rollups.refresh import rebuild_rollups
from settlebook.plans.sync.drain import catch_up, sync_once
from settlebook.plans.versions.history import get_current_versions
from settlebook.session import map_concurrently, run_concurrently
from settlebook.sources.folders import materialize, create_scratch_folder
from settlebook.sources.inputs import create_literal_df, read_table
from settlebook.sources.warehouse import Table, Warehouse
from settlebook.tables import PAYMENT_VERSIONS, PAYMENTS, STORES, SYNC_WATERMARKS

PURGE_REPORT_SCHEMA = build_schema(
    attempt=INT,
    allowed=BOOLEAN,
    days_dropped=LONG,
    rows_dropped=LONG,
    raw_rows=LONG,
    hourly_rows=LONG,
    daily_rows=LONG,
)


def backup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and verify all operational, legacy and analytics tables, and return the manifest."""
    table_names = [name for store in STORES.values() for name in store]
    reader = partial(read_table, spark, data_dir)
    return take_snapshot(
        table_names, reader, create_scratch_folder(spark, "backups")
    ).manifest()


def backup_incremental_restore(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = 36 * HOUR,
    num_increments: int = 7,
) -> DataFrame:
    """Restore the analytics table from backups to `lookback` before its last load; report totals."""
    versions = read_table(spark, data_dir, "payment_versions")
    last_loaded_at = newest(versions, "loaded_at")
    chain = BackupChain(create_scratch_folder(spark, "backups"))
    chain.extend(
        versions, [last_loaded_at - days * DAY for days in range(num_increments + 1)]
    )
    restored = chain.restore(
        Warehouse.scratch(spark)[PAYMENT_VERSIONS], last_loaded_at - lookback
    ).rows()
    group_keys = [utc_day("created_at").alias("day"), "status"]
    return outer_join_by_key(
        ["day", "status"],
        restored.groupBy(*group_keys).agg(
            F.count("*").alias("row_count"),
            money_sum("amount").alias("total_amount"),
            F.max("loaded_at").alias("max_loaded_at"),
        ),
        get_current_versions(restored)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("current_rows")),
    ).fillna(0, "current_rows")


def recover_lost_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill on the fact table partition two days before the latest one."""
    payments = read_table(spark, data_dir, "payments")
    table = Warehouse.scratch(spark)[PAYMENTS].replace(payments)
    day = (table.newest() - 2 * DAY).date()
    return run_recovery_drill(
        table, payments, day, create_scratch_folder(spark, "exports")
    )


def restore_platform_and_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a day-old backup as a drill; report daily layer totals before and after resync."""
    source, warehouse = read_table(spark, data_dir, "payments"), Warehouse.scratch(
        spark
    )
    as_of = newest(source)
    specs = [SYNC_WATERMARKS, *LAYERS]
    build_platform(filter_time_range(source, end=as_of - DAY), warehouse)
    expire_raw_days(warehouse[PAYMENTS], (as_of - RAW_RETENTION).date())
    backup = back_up_warehouse(
        warehouse, specs, create_scratch_folder(spark, "backups")
    ).folder
    new_payments = filter_time_range(source, as_of - DAY)
    run_concurrently(
        spark,
        lambda: warehouse[PAYMENTS].append(new_payments),
        lambda: sync_once(source, warehouse),
    )
    for spec in LAYERS:
        warehouse[spec].drop()
    warehouse.reclaim()

    def build_report(phase: str) -> DataFrame:
        return union_by_name(
            daily_totals.select(
                lit(phase).alias("phase"), lit(layer).alias("layer"), "*"
            )
            for layer, daily_totals in compute_daily_layer_totals(warehouse).items()
        )

    warehouse = warehouse.reopened()
    restore_warehouse(backup, warehouse, specs)
    restored_report = build_report("restored")
    run_concurrently(
        spark,
        lambda: append_payments(new_payments, warehouse),
        lambda: catch_up(source, warehouse),
    )
    return restored_report.union(build_report("caught_up"))


def retention_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return the remaining daily totals of the fact table and its rollups."""
    payments = read_table(spark, data_dir, "payments")
    warehouse = _build_scratch_warehouse(payments, rolled_up=payments)
    apply_retention(warehouse, warehouse[PAYMENTS].newest())

    def aggregate_by_day(
        name: str, table: Table, count: Column, amount_column: str
    ) -> DataFrame:
        grouped = table.rows().groupBy(
            lit(name).alias("table_name"), table.spec.day().alias("day")
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            count.alias("tx_count"),
            money_sum(amount_column).alias("total_amount"),
        )

    raw_totals = aggregate_by_day("raw", warehouse[PAYMENTS], F.count("*"), "amount")
    rollup_totals = [
        aggregate_by_day(
            rollup.name, warehouse[rollup.spec], F.sum("tx_count"), "total_amount"
        )
        for rollup in FACT_ROLLUPS
    ]
    return union_by_name([raw_totals, *rollup_totals])


def guarded_storage_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a purge with only 90 days of rollup coverage, then retry with full coverage."""
    payments = read_table(spark, data_dir, "payments")
    as_of = newest(payments)
    recent = filter_time_range(payments, midnight((as_of - RAW_RETENTION).date()))
    warehouse = _build_scratch_warehouse(payments, rolled_up=recent)
    backup_root = create_scratch_folder(spark, "backups")
    specs = [PAYMENTS, *(rollup.spec for rollup in FACT_ROLLUPS)]

    def attempt_purge(attempt: int) -> tuple:
        result = purge_old_days(warehouse, get_purge_cutoff(as_of), backup_root)
        remaining_counts = map_concurrently(
            spark, lambda spec: warehouse[spec].rows().count(), specs
        )
        return (
            attempt,
            result.allowed,
            len(result.days),
            result.row_count,
            *remaining_counts,
        )

    first_attempt = attempt_purge(1)
    rebuild_rollups(warehouse, FACT_ROLLUPS, warehouse[PAYMENTS].rows())
    return create_literal_df(
        spark, [first_attempt, attempt_purge(2)], PURGE_REPORT_SCHEMA
    )


def compact_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact cold fact table partitions and return daily totals with sizes before and after."""
    table = Warehouse.scratch(spark).load(data_dir, PAYMENTS)[PAYMENTS]

    def get_daily_sizes(size_column: str) -> DataFrame:
        return (
            get_file_sizes(table)
            .select("partition_start", "size_bytes")
            .toDF("day", size_column)
        )

    sizes_before = materialize(get_daily_sizes("bytes_before"), "sizes")
    compacted_days = compact_days(table, (table.newest() - COMPACT_AFTER).date())
    daily_totals = (
        table.read()
        .groupBy("day")
        .agg(
            col("day").isin(compacted_days).alias("compacted"),
            F.count("*").alias("row_count"),
            money_sum("amount").alias("total_amount"),
            count_distinct("type", "source_institution").alias("segments"),
        )
    )
    return outer_join_by_key(
        ["day"], daily_totals, sizes_before, get_daily_sizes("bytes_after")
    )


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact and analytics tables and return their partition statistics and totals."""
    return get_fact_table_sizes(
        Warehouse.scratch(spark).load(data_dir, PAYMENTS, PAYMENT_VERSIONS)
    )


def delete_marked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete drill payments and return daily totals for the fact table and hourly rollup."""
    payments = read_table(spark, data_dir, "payments")
    warehouse = _build_scratch_warehouse(
        payments, rolled_up=payments, rollups=[HOURLY_VOLUME]
    )
    delete_payments(warehouse, is_drill_payment(), [HOURLY_VOLUME])
    warehouse.reclaim()
    fact_table = warehouse[PAYMENTS]
    rollup_table = warehouse[HOURLY_VOLUME.spec]
    return outer_join_by_key(
        ["day"],
        payments.groupBy(PAYMENTS.day().alias("day")).agg(
            F.count("*").alias("rows_before")
        ),
        fact_table.read().groupBy("day").agg(F.count("*").alias("rows_after")),
        rollup_table.rows()
        .groupBy(rollup_table.spec.day().alias("day"))
        .agg(
            F.sum("tx_count").alias("rollup_tx_count"),
            money_sum("total_amount").alias("rollup_amount"),
        ),
        absent=0,
    ).select(
        "day",
        "rows_before",
        (col("rows_before") - col("rows_after")).alias("rows_deleted"),
        "rows_after",
        "rollup_tx_count",
        "rollup_amount",
    )


def _build_scratch_warehouse(
    payments: DataFrame, rolled_up: DataFrame, rollups: Iterable[Rollup] = FACT_ROLLUPS
) -> Warehouse:
    """Build a scratch warehouse with `payments` partitioned by day and rollups of `rolled_up`."""
    warehouse = Warehouse.scratch(payments.sparkSession)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[PAYMENTS].replace(payments),
        lambda: rebuild_rollups(warehouse, rollups, rolled_up),
    )
    return warehouse
