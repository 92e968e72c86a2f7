"""Check settled payments against the account limits stored in the legacy database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, trunc

from settlebook.functions.times import utc_day
from settlebook.model import MONEY_TOTAL
from settlebook.operators.latest import get_latest_records
from settlebook.operators.skew import salted_join

# Natural key that identifies an account in both databases.
ACCOUNT_NUMBER_KEY = ("institution_code", "account_number")


def limits_by_account(
    accounts: DataFrame, legacy_accounts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return limits for accounts that have them, using the highest legacy ID if several match."""
    legacy_limits = legacy_accounts.select(
        col("id").alias("legacy_account_id"), *ACCOUNT_NUMBER_KEY
    ).join(
        limits.withColumnRenamed("account_id", "legacy_account_id"), "legacy_account_id"
    )
    deduplicated_limits = get_latest_records(
        legacy_limits, ACCOUNT_NUMBER_KEY, ["legacy_account_id"]
    )
    account_keys = accounts.select(col("id").alias("account_id"), *ACCOUNT_NUMBER_KEY)
    return salted_join(
        account_keys, deduplicated_limits, ACCOUNT_NUMBER_KEY, spread_by=["account_id"]
    ).select(
        "account_id",
        "legacy_account_id",
        "per_tx_limit",
        "daily_limit",
        "monthly_limit",
    )


def find_limit_breaches(payments: DataFrame, limits: DataFrame) -> DataFrame:
    """Return accounts that exceeded a limit, with per-payment, daily and monthly breach counts."""
    outgoing = payments.filter(
        (col("status") == "settled") & (col("amount") > 0)
    ).select(col("source_account_id").alias("account_id"), "amount", "created_at")
    account_cols = ["account_id", "legacy_account_id"]
    daily_totals = (
        salted_join(
            outgoing, limits, ["account_id"], spread_by=["created_at", "amount"]
        )
        .groupBy(
            *account_cols,
            "daily_limit",
            "monthly_limit",
            utc_day("created_at").alias("day"),
        )
        .agg(
            count_if(col("amount") > col("per_tx_limit")).alias("payments_over"),
            F.sum("amount").alias("amount"),
        )
    )
    monthly_totals = daily_totals.groupBy(
        *account_cols, "monthly_limit", trunc("day", "month")
    ).agg(
        F.sum("payments_over").alias("payments_over"),
        count_if(col("amount") > col("daily_limit")).alias("days_over"),
        F.max("amount").alias("worst_day_amount"),
        F.sum("amount").alias("amount"),
    )
    return (
        monthly_totals.groupBy(*account_cols)
        .agg(
            F.sum("payments_over").alias("payments_over"),
            F.sum("days_over").alias("days_over"),
            count_if(col("amount") > col("monthly_limit")).alias("months_over"),
            F.max("worst_day_amount").cast(MONEY_TOTAL).alias("worst_day_amount"),
        )
        .filter(greatest("payments_over", "days_over", "months_over") > 0)
    )
