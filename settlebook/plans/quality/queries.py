"""Data quality checks that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from settlebook.operators.combine import union_by_name
from settlebook.plans.quality import integrity, parity, profile
from settlebook.sources.inputs import read_table


def type_and_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of payments by type and by status."""
    return profile.compute_value_distribution(
        read_table(spark, data_dir, "payments"), "type", "status"
    )


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per day of the week."""
    return profile.count_by_weekday(read_table(spark, data_dir, "payments"))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per hour of the day."""
    return profile.count_by_hour(read_table(spark, data_dir, "payments"))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for payment amounts as a single row."""
    return profile.compute_amount_stats(read_table(spark, data_dir, "payments"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared value constraint."""
    return union_by_name(
        _with_table_name(
            table_name,
            integrity.violations(read_table(spark, data_dir, table_name), constraints),
        )
        for table_name, constraints in integrity.get_value_constraints().items()
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate IDs and idempotency keys in the source and the unmerged analytical table."""
    return union_by_name(
        _with_table_name(
            table_name,
            integrity.count_duplicate_keys(read_table(spark, data_dir, table_name)),
        )
        for table_name in ("payments", "payment_versions")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in payments, reconciliation lines and accounts."""
    return integrity.find_orphan_references(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "reconciliation_lines"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "institutions"),
    )


def source_target_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and mismatched rows in the analytical table, per day."""
    return parity.compute_daily_parity(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "payment_versions"),
    )


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")
