"""Trace funds forward in time from blocked accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from settlebook.functions.exact import money_sum
from settlebook.instants import DAY
from settlebook.operators.combine import union_by_name
from settlebook.operators.graph import earliest_arrivals
from settlebook.operators.ranges import filter_trailing_window
from settlebook.operators.skew import salted_join


def trace_from_blocked_accounts(
    payments: DataFrame,
    accounts: DataFrame,
    lookback: timedelta = 7 * DAY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return accounts that funds from a blocked account could have reached in any number of hops.

    Each row has the earliest possible arrival time and the count and total of the account's
    outgoing payments from that time on.
    """
    transfers = (
        filter_trailing_window(payments, lookback, as_of)
        .filter((col("status") == "settled") & (col("amount") > 0))
        .select("source_account_id", "destination_account_id", "created_at", "amount")
        .toDF("node", "neighbour", "at", "amount")
        .dropna(subset=["node", "neighbour"])
    )
    blocked = accounts.filter(col("status") == "blocked").select(
        col("id").alias("node")
    )
    arrivals = earliest_arrivals(transfers.drop("amount"), blocked)
    outgoing = salted_join(transfers, arrivals, ["node"], spread_by=["neighbour", "at"])
    return (
        union_by_name([arrivals, outgoing.filter(col("at") >= col("reached_at"))])
        .groupBy(col("node").alias("account_id"), "reached_at")
        .agg(
            count("amount").alias("onward_count"),
            money_sum("amount").alias("onward_amount"),
        )
    )
