"""Version history jobs that run on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from settlebook.functions.exact import money_sum
from settlebook.model import PAYMENT_KEY
from settlebook.plans.versions.history import get_current_versions, transitions
from settlebook.plans.versions.store import merge_versions
from settlebook.sources.folders import materialize
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import PAYMENT_VERSIONS


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each payment in the analytical table."""
    return get_current_versions(read_table(spark, data_dir, "payment_versions"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status transitions in the version history, with mean and maximum durations."""
    return transitions(read_table(spark, data_dir, "payment_versions"))


def merge_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a scratch copy of the analytical table and compare each month before and after."""
    table = Warehouse.scratch(spark)[PAYMENT_VERSIONS]
    table.replace(read_table(spark, data_dir, "payment_versions"))
    before = materialize(
        table.read()
        .groupBy("month")
        .agg(
            count("*").alias("rows_before"),
            count_distinct(*PAYMENT_KEY).alias("current_before"),
        ),
        "before-merge",
    )
    merge_versions(table)
    after = (
        table.read()
        .groupBy("month")
        .agg(
            count("*").alias("rows_after"),
            count_if(col("status") == "pending").alias("pending_after"),
            count_if(col("status") == "settled").alias("settled_after"),
            money_sum("amount").alias("amount_after"),
        )
    )
    return before.join(after, "month", "full")
