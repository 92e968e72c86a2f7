"""Fee calculation for settled payments, based on each institution's fee schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from settlebook.functions.documents import member
from settlebook.functions.exact import money_sum
from settlebook.functions.times import utc_month
from settlebook.model import DOUBLE

# Fee schedule key per payment type. Card fees are a fraction of the amount; the others are flat.
SCHEDULE_KEYS = {"pix": "pix", "ted": "ted", "boleto": "boleto", "card": "card_pct"}


def get_fee_rates(institutions: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the fee `rate` and active partners' total `share` per institution and payment type."""
    partner_shares = (
        partners.filter(col("contract_status") == "active")
        .groupBy("institution_code")
        .agg(F.sum("fee_share").cast("double").alias("share"))
    )
    rates = institutions.select(
        "institution_code",
        *(
            member("fee_schedule", key, DOUBLE).alias(payment_type)
            for payment_type, key in SCHEDULE_KEYS.items()
        ),
    ).unpivot("institution_code", list(SCHEDULE_KEYS), "type", "rate")
    return rates.join(partner_shares, "institution_code", "left").fillna(0.0, ["share"])


def compute_monthly_fees(
    payments: DataFrame, institutions: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute fees per month, institution and type. Fees are null for types with no rate."""
    join_keys = ["source_institution", "type"]
    billable_totals = (
        payments.filter((col("status") == "settled") & (col("amount") > 0))
        .groupBy(utc_month("created_at").alias("month"), *join_keys)
        .agg(count("*").alias("tx_count"), money_sum("amount").alias("total_amount"))
    )
    rates = get_fee_rates(institutions, partners).withColumnRenamed(
        "institution_code", join_keys[0]
    )
    fee_basis = when(col("type") == "card", col("total_amount")).otherwise(
        col("tx_count")
    )
    fee = fee_basis.cast("double") * col("rate")
    return billable_totals.join(rates, join_keys).select(
        "month",
        *join_keys,
        "tx_count",
        "total_amount",
        fee.alias("fee_total"),
        (fee * col("share")).alias("partner_total"),
    )
