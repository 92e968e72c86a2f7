"""DataFrame size estimates from Spark's plan statistics. These do not trigger a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark does not split a file of this size across tasks either.
SINGLE_PARTITION_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes and the projected columns.

    Spark falls back to a very large value when it has no statistics.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the DataFrame is small enough, as most rollups are.

    Subsequent aggregations then need no shuffle, which saves one job per shuffle.
    """
    return df.coalesce(1) if estimated_bytes(df) <= SINGLE_PARTITION_BYTES else df
