"""Entry points that run the migration on a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from settlebook.operators.combine import union_by_name
from settlebook.operators.ranges import split_by_arrival
from settlebook.plans.migration.replication import (
    replicate_changes,
    verify_cutover,
    write_with_outbox,
)
from settlebook.plans.migration.transfer import (
    LEGACY_TABLES,
    copy_tables,
    migrate,
    read_legacy_tables,
)
from settlebook.sources.inputs import read_table, read_tables
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def migrate_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the five legacy tables and report row parity, orphan rows and next IDs."""
    result = migrate(
        read_tables(spark, data_dir, *LEGACY_TABLES), Warehouse.scratch(spark)
    )
    log.info(
        "the new store is %s for cut-over", "ready" if result.ready else "not ready"
    )
    return result.checks


def legacy_live_cutover(
    spark: SparkSession, data_dir: str, cutover_batches: int = 2
) -> DataFrame:
    """Replay the change log through a cutover and a rollback, and return each phase's checks."""
    old_store = Warehouse.scratch(spark)
    new_store = Warehouse.scratch(spark)
    copy_tables(read_tables(spark, data_dir, *LEGACY_TABLES), old_store)
    copy_tables(read_legacy_tables(old_store), new_store)
    changes = read_table(spark, data_dir, "legacy_changes")
    reports = []
    for phase, origin, leader, follower, num_batches in (
        ("cutover", "old", old_store, new_store, cutover_batches),
        ("rollback", "new", new_store, old_store, 1),
    ):
        for batch_df in split_by_arrival(
            changes.filter(col("origin") == origin), num_batches
        ):
            write_with_outbox(leader, batch_df)
            replicate_changes(follower, leader)
        checks = verify_cutover(follower, frozen=leader).checks
        reports.append(checks.select(lit(phase).alias("phase"), "*"))
    return union_by_name(reports)
