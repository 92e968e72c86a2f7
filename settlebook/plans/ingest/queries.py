"""Entry points that run the bulk loads on a folder of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from settlebook.functions.exact import money_sum
from settlebook.model import PAYMENT_KEY
from settlebook.operators.combine import outer_join_by_key
from settlebook.operators.ranges import split_by_time
from settlebook.plans.ingest.analytics import reload_store
from settlebook.plans.ingest.backfill import backfill
from settlebook.plans.ingest.files import (
    LOADED_PAYMENTS,
    load_lines,
    parse_lines,
    quarantine_rejected_lines,
)
from settlebook.plans.ingest.platform import build_platform, compute_daily_layer_totals
from settlebook.plans.maintenance.compaction import get_fact_table_sizes
from settlebook.plans.rollups.definitions import DAILY_SUMMARY, STATUS_FUNNEL
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import PAYMENT_VERSIONS, PAYMENTS

log = logging.getLogger(__name__)


def load_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw payment files and return the resulting fact table."""
    warehouse = Warehouse.scratch(spark)
    counts = load_lines(read_table(spark, data_dir, "payment_files"), warehouse)
    log.info("loaded %d lines and rejected %d", *counts)
    return warehouse[LOADED_PAYMENTS].rows()


def load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines with their file name, line number and first failed rule."""
    parsed = parse_lines(read_table(spark, data_dir, "payment_files"))
    return quarantine_rejected_lines(parsed, Warehouse.scratch(spark)).rows()


def load_analytics_store(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the analytics store in batches and compare monthly totals across its three tables."""
    warehouse = Warehouse.scratch(spark)
    reload_store(
        split_by_time(read_table(spark, data_dir, "payments"), num_batches), warehouse
    )
    versions_by_month, summary_by_month, funnel_by_month = (
        warehouse[spec].read().groupBy("month")
        for spec in (PAYMENT_VERSIONS, DAILY_SUMMARY.spec, STATUS_FUNNEL.spec)
    )
    return outer_join_by_key(
        ["month"],
        versions_by_month.agg(
            count("*").alias("row_count"),
            money_sum("amount").alias("total_amount"),
            F.max("version").alias("max_version"),
        ),
        summary_by_month.agg(
            count_distinct(*DAILY_SUMMARY.key).alias("summary_groups"),
            money_sum("total_amount").alias("summary_amount"),
        ),
        funnel_by_month.agg(
            count_distinct(*STATUS_FUNNEL.key).alias("funnel_groups"),
            F.sum("tx_count").alias("funnel_rows"),
        ),
    )


def build_platform_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven layers and return their reconciled totals."""
    return build_platform(
        read_table(spark, data_dir, "payments"), Warehouse.scratch(spark)
    )


def backfill_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the platform, backfill the payment files and return daily totals by layer."""
    warehouse = Warehouse.scratch(spark)
    build_platform(read_table(spark, data_dir, "payments"), warehouse)
    result = backfill(
        read_table(spark, data_dir, "payment_files"), warehouse.reopened()
    )
    for size in get_fact_table_sizes(warehouse).collect():
        log.info("%s", size.asDict())

    loaded = (
        warehouse[PAYMENTS].read().join(result.payments, list(PAYMENT_KEY), "left_semi")
    )
    layers = compute_daily_layer_totals(warehouse)
    prefixes = {
        "fact": "fact",
        "hourly_volume": "hourly",
        "daily_settlement": "daily",
        "analytics": "synced",
    }
    return outer_join_by_key(
        ["day"],
        loaded.groupBy("day").agg(count("*").alias("loaded_rows")),
        *(
            layers[layer].toDF("day", f"{prefix}_count", f"{prefix}_amount")
            for layer, prefix in prefixes.items()
        ),
        absent=0,
    )
