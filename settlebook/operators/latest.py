"""Select the latest or earliest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by `order_cols`.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits at
    most one row per key, so a hot key's rows are never all shuffled to a single task.
    """
    return _first(df, key_cols, [desc(name) for name in order_cols])


def get_earliest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key. See `get_latest_records`."""
    return _first(df, key_cols, [asc(name) for name in order_cols])


def _first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
