"""Reports on accounts in the legacy customer database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from settlebook.functions.exact import money_sum, rounded_ratio
from settlebook.model import MONEY
from settlebook.operators.sizes import coalesce_if_small
from settlebook.operators.skew import salted_join


def summarize_active_balances(
    accounts: DataFrame, institutions: DataFrame, institution: str | None = None
) -> DataFrame:
    """Return the count, total and mean balance of active accounts per institution and account type."""
    active_accounts = coalesce_if_small(accounts).filter(col("status") == "active")
    if institution is not None:
        active_accounts = active_accounts.filter(col("institution_code") == institution)
    totals = active_accounts.groupBy("institution_code", "account_type").agg(
        count("*").alias("active_accounts"), money_sum("balance").alias("total_balance")
    )
    return totals.join(institutions, "institution_code").select(
        "institution_code",
        "account_type",
        "institution_name",
        "active_accounts",
        "total_balance",
        rounded_ratio("total_balance", "active_accounts", MONEY).alias("avg_balance"),
    )


def find_accounts_over_daily_limit(
    accounts: DataFrame,
    users: DataFrame,
    limits: DataFrame,
    institutions: DataFrame,
    partners: DataFrame,
    settlement_window: str = "D+1",
    institution: str | None = None,
    top: int = 100,
) -> DataFrame:
    """Return the top active accounts by balance whose balance exceeds their daily limit.

    The result has one row per account and acquirer. Only active institutions with the given
    settlement window are included.
    """
    acquirers = partners.filter(
        (col("contract_status") == "active") & (col("partnership_type") == "acquirer")
    ).select("institution_code", col("id").alias("partner_id"), "partner_name")
    eligible_institutions = institutions.filter(
        col("active") & (col("settlement_window") == settlement_window)
    ).select("institution_code", "institution_name", "settlement_window")
    active_accounts = accounts.filter(col("status") == "active").select(
        col("id").alias("account_id"), "user_id", "institution_code", "balance"
    )
    if institution is not None:
        active_accounts = active_accounts.filter(col("institution_code") == institution)
    over_limit_accounts = (
        active_accounts.join(eligible_institutions, "institution_code")
        .join(acquirers, "institution_code")
        .join(limits.select("account_id", "daily_limit"), "account_id")
        .filter(col("balance") > col("daily_limit"))
    )
    holders = users.select(col("id").alias("user_id"), "full_name")
    return (
        salted_join(
            over_limit_accounts,
            holders,
            ["user_id"],
            spread_by=["account_id"],
            keys_from=active_accounts,
        )
        .select(
            "account_id",
            "partner_id",
            "user_id",
            "full_name",
            "balance",
            "institution_code",
            "institution_name",
            "settlement_window",
            "daily_limit",
            "partner_name",
        )
        .orderBy(desc("balance"), "account_id", "partner_id")
        .limit(top)
    )
