"""Payment validation and dead-letter handling for invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json, when

from settlebook.functions.text import first_failed_rule, normalize_text
from settlebook.instants import now
from settlebook.model import PAYMENT_CORE, PAYMENT_KEY, PAYMENT_TYPES, STATUSES
from settlebook.operators.latest import get_latest_records
from settlebook.operators.ranges import collect_time_spans
from settlebook.plans.sync.runlog import FACT_SYNC
from settlebook.plans.sync.summaries import update_summaries
from settlebook.plans.versions.store import (
    append_versions,
    to_versions,
    find_corrections,
)
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS

# Spark truncates JSON timestamps to milliseconds by default, which would change a payment's key.
PAYLOAD_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def validation_error() -> Column:
    """Return the first validation rule that a payment fails, or null if it is valid."""
    return first_failed_rule(
        {
            "amount": col("amount") > 0,
            "status": col("status").isin(*STATUSES),
            "type": col("type").isin(*PAYMENT_TYPES),
            "created_at": col("created_at").isNotNull(),
        }
    )


def is_valid() -> Column:
    """Return a predicate that is true for payments that pass validation."""
    return validation_error().isNull()


def normalize_payments(payments: DataFrame) -> DataFrame:
    """Normalize case and trim whitespace in the status and type columns."""
    return payments.withColumns(
        {"status": normalize_text("status"), "type": normalize_text("type")}
    )


def to_dead_letters(payments: DataFrame, job: str = FACT_SYNC) -> DataFrame:
    """Convert each invalid payment to a dead letter with a lossless JSON payload."""
    # Serialize the amount as a string so that JSON readers do not parse it as a float.
    fields = [
        col(name).cast("string").alias(name) if name == "amount" else name
        for name in PAYMENT_CORE.names
    ]
    return payments.filter(~is_valid()).select(
        *PAYMENT_KEY,
        lit(job).alias("job"),
        validation_error().alias("error"),
        lit(0).alias("retries"),
        to_json(struct(*fields), PAYLOAD_JSON_OPTIONS).alias("payload"),
        lit(now()).alias("failed_at"),
    )


def deduplicate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the latest dead letter per payment, since a restarted sync may write duplicates."""
    return get_latest_records(dead_letters, PAYMENT_KEY, ["failed_at", "retries"])


def parse_payload() -> Column:
    """Parse a dead letter's JSON payload into a payment struct."""
    return from_json("payload", PAYMENT_CORE, PAYLOAD_JSON_OPTIONS)


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Normalize case and whitespace in all dead letters and revalidate them.

    Recovered payments become current versions in the analytical table and update its summaries.
    The rest remain dead letters, with their original payload and an incremented retry count. The
    target is written first, so a failure between writes causes reprocessing but no data loss.
    Returns the normalized payments with their `outcome` and remaining `error`.
    """
    dead_letter_snapshot = warehouse[DEAD_LETTERS].extent()
    dead_letters = deduplicate_dead_letters(dead_letter_snapshot.rows()).withColumn(
        "payment", parse_payload()
    )
    replayed_df = normalize_payments(
        dead_letters.select("payment.*", "job", "retries", "payload")
    )
    replayed_df = replayed_df.withColumn("error", validation_error())
    is_recovered = col("error").isNull()
    target = warehouse[PAYMENT_VERSIONS]
    versions = to_versions(replayed_df.filter(is_recovered))
    if time_spans := collect_time_spans(versions):
        append_versions(
            target, find_corrections(versions, target.extent().around(time_spans))
        )
    update_summaries(warehouse)
    retry_updates = {"retries": col("retries") + 1, "failed_at": lit(now())}
    dead_letter_snapshot.replace(
        replayed_df.filter(~is_recovered).withColumns(retry_updates)
    )
    outcome = when(is_recovered, "recovered").otherwise("rejected")
    return replayed_df.select(*PAYMENT_CORE.names, outcome.alias("outcome"), "error")
