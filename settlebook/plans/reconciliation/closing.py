"""Divergence reporting, the daily close and settlement of confirmed payments."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, count_if, explode, isnull, lit

from settlebook.functions.exact import money_sum
from settlebook.functions.times import utc_day
from settlebook.instants import DAY
from settlebook.model import PAYMENT_KEY
from settlebook.operators.latest import get_latest_records
from settlebook.operators.lookup import lookup
from settlebook.operators.ranges import newest, filter_trailing_window
from settlebook.operators.skew import salted_join
from settlebook.plans.maintenance.mutations import update_payments
from settlebook.plans.reconciliation.events import (
    PAYMENT_JOIN_KEY,
    is_divergent,
    select_with_join_key,
    with_outcome,
)
from settlebook.plans.reports.names import with_institution
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import Table

SIDES = ("source", "destination")
CANDIDATE_MULTIPLIER = 10


def find_largest_divergences(
    lines: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    institutions: DataFrame,
    lookback: timedelta = 30 * DAY,
    top: int = 100,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the largest recent divergences, with holder and institution names for both sides.

    The time filter applies to both lines and payments, so both scans are pruned. Names are looked
    up only for the top rows, and the accounts table is scanned but not shuffled.
    """
    as_of = as_of or newest(payments)
    recent_lines = filter_trailing_window(
        lines, lookback, as_of, "transaction_created_at"
    )
    divergent_lines = with_outcome(recent_lines, is_repeat=lit(False)).filter(
        "divergent"
    )
    account_id_cols = [f"{side}_account_id" for side in SIDES]
    payment_cols = [
        "amount",
        "type",
        *account_id_cols,
        *(f"{side}_institution" for side in SIDES),
    ]
    recent_payments = select_with_join_key(
        filter_trailing_window(payments, lookback, as_of), *payment_cols
    )
    report = _get_top_matched_lines(
        divergent_lines.drop("external_reference", "notes"), recent_payments, top
    )
    account_ids = report.select(explode(array(*account_id_cols)).alias("id"))
    holders = accounts.join(account_ids, "id", "left_semi")
    for side in SIDES:
        holder_cols = {f"{side}_holder": "holder_name"}
        institution_cols = {f"{side}_name": "short_name"}
        report = lookup(report, f"{side}_account_id", holders, "id", holder_cols)
        report = with_institution(
            report, institutions, code=f"{side}_institution", **institution_cols
        )
    report = report.select(
        "line_id",
        "transaction_id",
        "reconciled_at",
        "event_type",
        "amount",
        "type",
        "amount_expected",
        "amount_received",
        "difference",
        *(f"{side}_holder" for side in SIDES),
        *(f"{side}_name" for side in SIDES),
    )
    return report.orderBy(*_order_by_abs_difference()).limit(top)


def _get_top_matched_lines(
    lines: DataFrame, payments: DataFrame, top: int
) -> DataFrame:
    """Return the `top` lines by absolute difference that have a matching payment.

    Nearly all lines match, so a small set of top candidates is joined first to avoid shuffling
    the payments. Falls back to joining all lines if too few candidates match.
    """
    lines = lines.withColumnRenamed("id", "line_id")
    candidate_limit = CANDIDATE_MULTIPLIER * top

    def get_top_n(df: DataFrame, n: int) -> DataFrame:
        return df.orderBy(*_order_by_abs_difference()).limit(n)

    matched = materialize(
        get_top_n(
            get_top_n(lines, candidate_limit).join(payments, list(PAYMENT_JOIN_KEY)),
            top,
        ),
        "largest",
    )
    if matched.count() < top and lines.count() > candidate_limit:
        joined = salted_join(lines, payments, PAYMENT_JOIN_KEY, spread_by=["line_id"])
        matched = materialize(get_top_n(joined, top), "largest")
    return matched


def _order_by_abs_difference() -> list[Column]:
    return [F.abs("difference").desc(), asc("line_id")]


def compute_daily_close(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute daily settled and confirmed totals per institution, using each payment's latest line."""
    settled = payments.filter(col("status") == "settled")
    confirmations = get_latest_records(lines, PAYMENT_JOIN_KEY, ["reconciled_at", "id"])
    return (
        select_with_join_key(settled, "source_institution", "amount")
        .join(
            confirmations.select(*PAYMENT_JOIN_KEY, "amount_received"),
            list(PAYMENT_JOIN_KEY),
            "left",
        )
        .groupBy(utc_day("transaction_created_at").alias("day"), "source_institution")
        .agg(
            count("*").alias("settled_count"),
            money_sum("amount").alias("settled_amount"),
            count("amount_received").alias("confirmed_count"),
            money_sum("amount_received").alias("received_amount"),
            count_if(is_divergent(col("amount_received") - col("amount"))).alias(
                "divergent_count"
            ),
            money_sum("amount", isnull("amount_received")).alias("unconfirmed_amount"),
        )
    )


def settle_confirmed(table: Table, lines: DataFrame) -> DataFrame:
    """Mark fully confirmed pending payments as settled, as of their earliest full confirmation.

    Returns the keys of the updated payments with `confirmed_at`.
    """
    join_keys = [*PAYMENT_KEY, "amount"]
    confirmations = (
        lines.groupBy(*PAYMENT_JOIN_KEY, "amount_received")
        .agg(F.min("reconciled_at"))
        .toDF(*join_keys, "confirmed_at")
    )
    pending = table.rows().filter(col("status") == "pending").select(join_keys)
    confirmed = materialize(
        pending.join(confirmations, join_keys).drop("amount"), "confirmed"
    )
    assignments = {"status": lit("settled"), "settled_at": col("confirmed_at")}
    update_payments(table, confirmed, assignments)
    return confirmed
