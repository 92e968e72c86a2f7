"""Detect suspected duplicates: the same amount between the same institutions within minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlebook.functions.times import micros_between, seconds_between
from settlebook.instants import MINUTE, TICK
from settlebook.model import PAYMENT_KEY
from settlebook.operators.neighbours import close_pairs, with_previous
from settlebook.operators.sizes import coalesce_if_small

DUPLICATE_KEY = ("amount", "source_institution", "destination_institution")
CREATION_ORDER = ("created_at", "id")
DUPLICATE_GAP = 5 * MINUTE


def find_repeated_payments(
    payments: DataFrame, gap: timedelta = DUPLICATE_GAP
) -> DataFrame:
    """Return payments within `gap` of the previous match on `DUPLICATE_KEY`, with that match."""
    projected = coalesce_if_small(payments.select(*PAYMENT_KEY, *DUPLICATE_KEY))
    return (
        with_previous(projected, DUPLICATE_KEY, CREATION_ORDER)
        .filter(micros_between("previous.created_at", "created_at") <= gap // TICK)
        .select(
            *PAYMENT_KEY,
            *DUPLICATE_KEY,
            col("previous.id").alias("prev_id"),
            col("previous.created_at").alias("prev_created_at"),
            seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
        )
    )


def find_duplicate_pairs(
    payments: DataFrame, gap: timedelta = DUPLICATE_GAP
) -> DataFrame:
    """Return all payment pairs that match on `DUPLICATE_KEY` within `gap`, consecutive or not."""
    account_cols = ("source_account_id", "destination_account_id")
    projected = payments.select(*DUPLICATE_KEY, *CREATION_ORDER, *account_cols)
    same_payer, same_payee = (
        col(f"first.{name}") == col(f"second.{name}") for name in account_cols
    )
    return close_pairs(projected, DUPLICATE_KEY, CREATION_ORDER, gap).select(
        col("first.id").alias("first_id"),
        col("first.created_at").alias("first_created_at"),
        col("second.id").alias("second_id"),
        col("second.created_at").alias("second_created_at"),
        "amount",
        seconds_between("first.created_at", "second.created_at").alias("gap_seconds"),
        (same_payer & same_payee).eqNullSafe(True).alias("same_accounts"),
    )
