"""Reconciliation jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from settlebook.model import PAYMENT_KEY
from settlebook.plans.reconciliation import closing, events
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import PAYMENTS


def reconciliation_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.2
) -> DataFrame:
    """Write and return a deterministic sample of all payments for the counterparties."""
    sample = events.draw_sample(read_table(spark, data_dir, "payments"), rate)
    return Warehouse.scratch(spark)[events.RECONCILIATION_SAMPLE].replace(sample).rows()


def reconcile_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lines as match, mismatch, missing or duplicate, and return the stored events."""
    table = events.store_events(
        read_table(spark, data_dir, "reconciliation_lines"),
        read_table(spark, data_dir, "payments"),
        Warehouse.scratch(spark),
    )
    return table.rows().select(
        "id",
        *events.PAYMENT_JOIN_KEY,
        "event_type",
        "difference",
        "divergent",
        "payment_amount",
        "reason",
    )


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, divergent count and net difference per event type."""
    return events.summarize_events(
        events.classify_lines(read_table(spark, data_dir, "reconciliation_lines"))
    )


def reconciliation_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest divergences of the last 30 days, with holder and institution names."""
    return closing.find_largest_divergences(
        read_table(spark, data_dir, "reconciliation_lines"),
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "institutions"),
    )


def reconciliation_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day position of each institution."""
    return closing.compute_daily_close(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "reconciliation_lines"),
    )


def settle_confirmed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle fully confirmed pending payments in place and return the updated fact table."""
    table = Warehouse.scratch(spark).load(data_dir, PAYMENTS)[PAYMENTS]
    confirmed = closing.settle_confirmed(
        table, read_table(spark, data_dir, "reconciliation_lines")
    )
    table.reclaim()
    is_changed = isnotnull("confirmed_at").alias("changed")
    return (
        table.rows()
        .join(confirmed, list(PAYMENT_KEY), "left")
        .select(*PAYMENT_KEY, "amount", "status", "settled_at", is_changed)
    )
