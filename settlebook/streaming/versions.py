"""Deduplication and upserts for the at-least-once stream of payment versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from settlebook.model import PAYMENT_KEY, SCHEMAS, VERSION_ORDER
from settlebook.plans.versions.store import STATE_COLUMNS
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import TableSpec, Warehouse
from settlebook.streaming.service import MicroBatch, StreamJob, make_append_step

# Two statuses can share a version, for example when a pending payment fails.
CHANGE_KEY = (*PAYMENT_KEY, "version", "status")

VERSIONS_SCHEMA = SCHEMAS["payment_versions"]
PAYMENT_CHANGES = TableSpec(
    "payment_changes", VERSIONS_SCHEMA, "month", sort_by=("created_at",)
)


def first_deliveries(versions: DataFrame) -> DataFrame:
    """Deduplicate on `CHANGE_KEY` with no time limit, keeping one row from the earliest batch."""
    return versions.dropDuplicates(list(CHANGE_KEY))


def newest_rows(versions: DataFrame) -> DataFrame:
    """Return each payment's latest version. The aggregation state is the current payments table."""
    return versions.groupBy(*PAYMENT_KEY).agg(
        F.max(struct(*VERSION_ORDER, *STATE_COLUMNS)).alias("row")
    )


def save_state(batch: MicroBatch) -> None:
    """Consume a batch to update the aggregation state without writing to any table."""
    batch.commit()


def current_payments(warehouse: Warehouse) -> DataFrame:
    """Read one row per payment from the `UPSERT_CURRENT` state, as of its last committed batch.

    The data lives in the state store because, in Parquet, one late status change would rewrite a
    whole file. Each batch reads and writes only its own keys.
    """
    checkpoint_dir = UPSERT_CURRENT.progress(warehouse)
    if not any(name.isdigit() for name in (checkpoint_dir / "commits").names()):
        return create_literal_df(warehouse.spark, [], VERSIONS_SCHEMA)
    state_df = warehouse.spark.read.format("statestore").load(checkpoint_dir.path)
    return state_df.select("key.*", "value.max.*").select(VERSIONS_SCHEMA.names)


DROP_REDELIVERIES = StreamJob(
    "payment_changes",
    ("payment_versions",),
    make_append_step(PAYMENT_CHANGES),
    first_deliveries,
    stateful=True,
)
UPSERT_CURRENT = StreamJob(
    "current_payments",
    ("payment_versions",),
    save_state,
    newest_rows,
    stateful=True,
    output_mode="update",
)
