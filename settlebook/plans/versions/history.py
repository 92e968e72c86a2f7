"""Query the version history for current state, point-in-time state and status transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from settlebook.functions.exact import exact_seconds, mean_of, wide_sum
from settlebook.functions.times import micros_between, seconds_between
from settlebook.model import PAYMENT_KEY, VERSION_ORDER
from settlebook.operators.latest import get_latest_records
from settlebook.operators.neighbours import with_previous
from settlebook.operators.ranges import partition_columns


def get_current_versions(
    versions: DataFrame, loaded_by: datetime | None = None
) -> DataFrame:
    """Return the latest version of each payment, optionally as of the load time `loaded_by`.

    Downstream filters on `created_at` or the partition column are still pushed down to the scan,
    because both are part of the deduplication key. The timestamp comes first in the key because
    rows arrive roughly in that order, which speeds up the sort.
    """
    if loaded_by is not None:
        versions = versions.filter(col("loaded_at") <= loaded_by)
    return get_latest_records(
        versions, ["created_at", "id", *partition_columns(versions)], VERSION_ORDER
    )


def transitions(versions: DataFrame) -> DataFrame:
    """Return the count and mean and maximum duration of each status transition by payment type."""
    status_history = versions.select(*PAYMENT_KEY, *VERSION_ORDER, "type", "status")
    status_changes = with_previous(
        status_history, PAYMENT_KEY, VERSION_ORDER, carry=["status"]
    ).filter(col("status") != col("previous.status"))
    total_seconds = exact_seconds(
        wide_sum(micros_between("previous.version", "version"))
    )
    return status_changes.groupBy(
        "type",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
    ).agg(
        count("*").alias("transitions"),
        mean_of(total_seconds, count("*")).alias("avg_seconds"),
        F.max(seconds_between("previous.version", "version")).alias("max_seconds"),
    )
