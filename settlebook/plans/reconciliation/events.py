"""Payment sampling for reconciliation and classification of confirmation lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from settlebook.functions import ColumnOrName
from settlebook.functions.exact import CENT, money_sum
from settlebook.model import (
    BOOLEAN,
    MONEY,
    PAYMENT_KEY,
    SCHEMAS,
    TEXT,
    select_fields,
    build_schema,
)
from settlebook.operators.skew import HotKeys, salted_join
from settlebook.sources.warehouse import Table, TableSpec, Warehouse

# Foreign key from a reconciliation line to its payment.
PAYMENT_JOIN_KEY = ("transaction_id", "transaction_created_at")
# Differences up to this amount are treated as rounding errors, not divergences.
TOLERANCE = CENT
DIFFERENCE_TYPE = DecimalType(19, 2)

REASONS = {
    "missing": "nothing was received",
    "mismatch": "the amount received is not the amount expected",
    "duplicate": "an earlier line already confirms this payment",
}

RECONCILIATION_SAMPLE = TableSpec(
    "reconciliation_sample",
    select_fields(
        SCHEMAS["reconciliation_lines"], *PAYMENT_JOIN_KEY, "amount_expected"
    ),
)
RECONCILIATION_EVENTS = TableSpec(
    "reconciliation_events",
    build_schema(
        SCHEMAS["reconciliation_lines"],
        event_type=TEXT,
        difference=DIFFERENCE_TYPE,
        divergent=BOOLEAN,
        payment_amount=MONEY,
        reason=TEXT,
    ),
    "month",
    "transaction_created_at",
    # Cluster the few divergent lines so that scans filtering on them can skip the other pages.
    sort_by=("divergent", "transaction_created_at"),
)


def select_with_join_key(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` plus the payment key, aliased to match the reconciliation lines."""
    key_cols = [
        col(payment_col).alias(line_col)
        for payment_col, line_col in zip(PAYMENT_KEY, PAYMENT_JOIN_KEY)
    ]
    return payments.select(*key_cols, *columns)


def is_divergent(difference: ColumnOrName) -> Column:
    """Return whether the absolute difference exceeds the tolerance."""
    return F.abs(difference) > lit(TOLERANCE)


def with_outcome(lines: DataFrame, is_repeat: Column) -> DataFrame:
    """Add `difference`, `divergent` and `event_type` to confirmation lines."""
    difference = (col("amount_received") - col("amount_expected")).cast(DIFFERENCE_TYPE)
    event_type = (
        when(col("amount_received") == 0, "missing")
        .when(difference != 0, "mismatch")
        .when(is_repeat, "duplicate")
        .otherwise("match")
    )
    return lines.withColumns(
        {
            "difference": difference,
            "divergent": is_divergent(difference),
            "event_type": event_type,
        }
    )


def classify_lines(lines: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Classify each line, treating every line after a payment's first as a repeat.

    First lines are found by aggregation and joined back only for payments with multiple lines.
    This keeps one side of the join small and avoids sorting the lines of a hot key.
    """
    first_id = F.min(struct("reconciled_at", "id"))["id"]
    duplicate_keys = (
        lines.groupBy(*PAYMENT_JOIN_KEY)
        .agg(when(count("*") > 1, first_id).alias("first_id"))
        .dropna(subset="first_id")
    )
    joined = salted_join(
        lines, duplicate_keys, PAYMENT_JOIN_KEY, "left", spread_by=["id"], hot=hot_keys
    )
    return with_outcome(joined, col("first_id") != col("id")).drop("first_id")


def store_events(lines: DataFrame, payments: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the events table with the classified lines and their payment amounts."""
    amounts = select_with_join_key(payments, col("amount").alias("payment_amount"))
    reason_map = create_map(*(lit(text) for entry in REASONS.items() for text in entry))
    hot_keys = HotKeys.of(lines, PAYMENT_JOIN_KEY)
    events = salted_join(
        classify_lines(lines, hot_keys),
        amounts,
        PAYMENT_JOIN_KEY,
        "left",
        spread_by=["id"],
        hot=hot_keys,
    )
    return warehouse[RECONCILIATION_EVENTS].replace(
        events.withColumn("reason", try_element_at(reason_map, "event_type"))
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Return the line count, divergent count and net difference per event type."""
    return events.groupBy("event_type").agg(
        count("*").alias("line_count"),
        count_if("divergent").alias("divergent_count"),
        money_sum("difference").alias("sum_difference"),
    )


def draw_sample(payments: DataFrame, rate: float = 0.2) -> DataFrame:
    """Return a deterministic sample of payments to send for reconciliation.

    Sampling is based on a hash of the key, so it is independent of row order and file layout, and
    a higher rate yields a superset of the sample.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must be between 0 and 1, not {rate}")
    key_hash = shiftrightunsigned(xxhash64(*PAYMENT_KEY), 32)
    sampled = payments.filter(key_hash < int(rate * 2**32))
    return select_with_join_key(sampled, col("amount").alias("amount_expected"))
