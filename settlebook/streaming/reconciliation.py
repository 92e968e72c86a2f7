"""Stream-stream join of payments and confirmations, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from settlebook.functions.times import micros_between, seconds_between
from settlebook.instants import DAY, TICK
from settlebook.model import (
    BOOLEAN,
    DOUBLE,
    MONEY,
    SCHEMAS,
    TEXT,
    select_fields,
    build_schema,
)
from settlebook.plans.reconciliation.events import (
    DIFFERENCE_TYPE,
    PAYMENT_JOIN_KEY,
    is_divergent,
    select_with_join_key,
)
from settlebook.sources.warehouse import TableSpec
from settlebook.streaming.service import StreamJob, make_append_step

INTRADAY_WINDOW = DAY

_LINES_SCHEMA = SCHEMAS["reconciliation_lines"]
_CREATED_AT_COLUMN = "transaction_created_at"

INTRADAY_MATCHES = TableSpec(
    "intraday_matches",
    build_schema(
        build_schema(line_id=TEXT),
        select_fields(_LINES_SCHEMA, *PAYMENT_JOIN_KEY),
        type=TEXT,
        amount=MONEY,
        difference=DIFFERENCE_TYPE,
        divergent=BOOLEAN,
        delay_seconds=DOUBLE,
    ),
    "month",
    _CREATED_AT_COLUMN,
    sort_by=(_CREATED_AT_COLUMN,),
)


def matches(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Join payments to confirmations made within a day, emitting a match once both have arrived.

    Both sides are buffered in the state store without a watermark, so either can be arbitrarily late.
    """
    intraday_df = lines.filter(
        micros_between(_CREATED_AT_COLUMN, "reconciled_at").between(
            0, INTRADAY_WINDOW // TICK
        )
    )
    intraday_df = intraday_df.select(
        "id", *PAYMENT_JOIN_KEY, "amount_received", "reconciled_at"
    )
    difference = col("amount_received") - col("amount")
    return intraday_df.join(
        select_with_join_key(payments, "type", "amount"), list(PAYMENT_JOIN_KEY)
    ).select(
        col("id").alias("line_id"),
        *PAYMENT_JOIN_KEY,
        "type",
        "amount",
        difference.alias("difference"),
        is_divergent(difference).alias("divergent"),
        seconds_between(_CREATED_AT_COLUMN, "reconciled_at").alias("delay_seconds"),
    )


INTRADAY_RECONCILIATION = StreamJob(
    "intraday_matches",
    ("payments", "reconciliation_lines"),
    make_append_step(INTRADAY_MATCHES),
    matches,
    stateful=True,
)
