"""Entry points that run the privacy jobs on a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, lit

from settlebook.functions.documents import top_level_keys
from settlebook.model import PAYMENT_KEY
from settlebook.operators.combine import union_by_name
from settlebook.operators.compare import verify_same_rows
from settlebook.plans.maintenance.disaster import back_up_warehouse, restore_warehouse
from settlebook.plans.privacy import discovery, erasure, register
from settlebook.sources.folders import create_scratch_folder
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import ACCOUNTS, PAYMENTS

log = logging.getLogger(__name__)


def mask_account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the holders who requested erasure and return the stored accounts."""
    table = erasure.mask_holders(
        Warehouse.scratch(spark).load(data_dir, ACCOUNTS)[ACCOUNTS]
    )
    table.reclaim()
    return table.rows()


def scrub_payment_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrub the erasure subjects' payments and return them with their remaining metadata keys."""
    table = Warehouse.scratch(spark).load(data_dir, PAYMENTS)[PAYMENTS]
    matched_payments = erasure.subject_payments(
        table.rows(), read_table(spark, data_dir, "accounts")
    )
    erasure.scrub_payments(table, matched_payments)
    table.reclaim()
    change_flags = matched_payments.select(
        *PAYMENT_KEY, col("personal").alias("changed")
    ).distinct()
    return (
        table.rows()
        .join(change_flags, list(PAYMENT_KEY))
        .select(
            *PAYMENT_KEY,
            "changed",
            array_join(top_level_keys("metadata"), ",").alias("kept_keys"),
            "metadata",
        )
    )


def erasure_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending erasure requests in one batch and return the audit rows."""
    warehouse = Warehouse.scratch(spark).load(data_dir, PAYMENTS, ACCOUNTS)
    erasure.process_erasure_requests(warehouse)
    return warehouse[erasure.ERASURE_AUDIT].rows().drop("scrubbed_at", "served_at")


def erase_across_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII exposure per table before and after erasure, after a reload and after a restore."""
    warehouse = Warehouse.scratch(spark)
    backups = create_scratch_folder(spark, "backups")
    specs = [ACCOUNTS, erasure.LEGACY_USERS, PAYMENTS]
    snapshots = {}

    def capture_snapshot(phase: str) -> None:
        snapshots[phase] = {spec.name: warehouse[spec].rows() for spec in specs}

    register.load_tables(
        warehouse.reopened(), data_dir, *specs, erasure.LEGACY_ACCOUNTS
    )
    backup = back_up_warehouse(warehouse.reopened(), specs, backups).folder
    capture_snapshot("before")
    residual_copies = erasure.process_erasure_requests(warehouse.reopened(), backups)
    log.warning(
        "%d superseded folders and backups still hold erased values",
        residual_copies.count(),
    )
    capture_snapshot("erased")
    register.load_tables(warehouse.reopened(), data_dir, *specs)
    capture_snapshot("reloaded")
    restore_warehouse(backup, warehouse.reopened(), specs)
    capture_snapshot("restored")
    expected_amounts = read_table(spark, data_dir, "payments").select(
        *PAYMENT_KEY, "amount"
    )
    verify_same_rows(
        "payments after the restore",
        snapshots["restored"][PAYMENTS.name],
        expected_amounts,
    )

    def summarize_exposure(phase: str, table_name: str) -> DataFrame:
        df = snapshots[phase][table_name].withColumn(
            "exposed", register.has_exposed_pii(table_name)
        )
        is_subject = col("is_subject")
        is_exposed = col("exposed")
        return register.with_subject_flag(df, table_name, warehouse).agg(
            lit(phase).alias("phase"),
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(is_subject).alias("subject_rows"),
            count_if(is_subject & is_exposed).alias("exposed_subjects"),
            count_if(~is_subject & is_exposed).alias("exposed_others"),
        )

    return union_by_name(
        summarize_exposure(phase, spec.name) for phase in snapshots for spec in specs
    )


def metadata_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which institutions include PII in payment metadata."""
    return discovery.find_metadata_pii(read_table(spark, data_dir, "payments"))


def holder_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group legacy users into identity clusters, one per person."""
    return discovery.cluster_identities(read_table(spark, data_dir, "legacy_users"))
