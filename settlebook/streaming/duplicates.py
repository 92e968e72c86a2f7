"""Streaming detection of suspected duplicate payments."""

from __future__ import annotations

from pyspark.sql.functions import array, explode

from settlebook.functions.times import shift_timestamp, time_bucket
from settlebook.model import PAYMENT_KEY, SCHEMAS, select_fields
from settlebook.operators.ranges import collect_time_spans
from settlebook.operators.skew import salted_join
from settlebook.plans.fraud.duplicates import (
    DUPLICATE_GAP,
    DUPLICATE_KEY,
    find_repeated_payments,
)
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import TableSpec, TableWrite
from settlebook.streaming.service import MicroBatch, StreamJob, make_column_selector

DUPLICATE_CANDIDATE_SCHEMA = select_fields(
    SCHEMAS["payments"], *PAYMENT_KEY, *DUPLICATE_KEY
)

SEEN_PAYMENTS = TableSpec(
    "duplicate_candidates", DUPLICATE_CANDIDATE_SCHEMA, "day", sort_by=("created_at",)
)
DUPLICATE_FLAGS = TableSpec(
    "duplicate_flags", DUPLICATE_CANDIDATE_SCHEMA, "month", sort_by=("created_at",)
)


def flag_duplicates(batch: MicroBatch) -> None:
    """Flag payments that repeat a `DUPLICATE_KEY` within `DUPLICATE_GAP`, in any arrival order.

    The batch is compared with stored payments that share a key and fall within the gap, so a late
    payment also flags the stored one that follows it. No other stored rows are read.
    """
    seen_table = batch.warehouse[SEEN_PAYMENTS]
    flags_table = batch.warehouse[DUPLICATE_FLAGS]
    batch_df = batch.rows
    lookup_times = array(
        *(
            shift_timestamp("created_at", offset * DUPLICATE_GAP)
            for offset in (-1, 0, 1)
        )
    )
    lookup_df = batch_df.select(
        *DUPLICATE_KEY, explode(lookup_times).alias("created_at")
    )
    spans = [
        (first - DUPLICATE_GAP, last + DUPLICATE_GAP)
        for first, last in collect_time_spans(batch_df)
    ]

    bucket = time_bucket("created_at", DUPLICATE_GAP)
    join_keys = [*DUPLICATE_KEY, "slot"]
    lookup_keys_df = lookup_df.withColumn("slot", bucket).select(join_keys).distinct()
    existing_df = seen_table.extent().around(spans).withColumn("slot", bucket)
    candidates_df = salted_join(
        existing_df, lookup_keys_df, join_keys, "left_semi", spread_by=PAYMENT_KEY
    ).drop("slot")
    candidates_df = materialize(candidates_df, "nearby")
    # Duplicates among the stored candidates were already flagged by an earlier batch.
    all_flags_df = find_repeated_payments(candidates_df.unionByName(batch_df))
    new_flags_df = all_flags_df.join(
        find_repeated_payments(candidates_df), list(PAYMENT_KEY), "left_anti"
    )
    batch.commit(
        TableWrite(flags_table, new_flags_df), TableWrite(seen_table, batch_df)
    )


FLAG_DUPLICATES = StreamJob(
    "duplicate_flags",
    ("payments",),
    flag_duplicates,
    make_column_selector(*DUPLICATE_CANDIDATE_SCHEMA.names),
)
