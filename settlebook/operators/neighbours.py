"""Skew-aware lag and self-join operators for rows that are close in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from settlebook.functions.times import micros_between, shift_timestamp, time_bucket
from settlebook.instants import TICK
from settlebook.operators.latest import get_latest_records
from settlebook.operators.skew import ROWS_PER_TASK, SALT, SLICES, HotKeys
from settlebook.sources.folders import materialize

# Rows per key and time bucket that one task may self-join, which yields a million pairs.
PAIRED_ROWS_PER_TASK = 1_000
# Wider buckets shuffle fewer rows twice; narrower ones compare fewer non-matching rows.
GAPS_PER_SLOT = 4


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a `previous` struct with the `order_cols` and `carry` values of the key's preceding row.

    The struct is null for each key's first row. Rows are deduplicated on the key and order columns.

    A plain window would sort all rows for a key in one task, so hot keys are range partitioned
    into slices. Each slice includes a copy of the preceding slice's last row.
    """
    hot_keys = HotKeys.of(df, key_cols, rows_per_task)
    slice_defaults = {"_slice": lit(0), "_borrowed": lit(False)}
    sliced = df.withColumns(slice_defaults)
    if hot_keys:
        with_slice_counts = hot_keys.with_slices(df, key_cols)
        is_hot = col(SLICES) > 1
        non_hot_df, hot_df = (
            with_slice_counts.filter(condition).drop(SLICES)
            for condition in (~is_hot, is_hot)
        )
        sliced = non_hot_df.withColumns(slice_defaults).unionByName(
            _slices(hot_df, key_cols, order_cols)
        )
    window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    is_duplicate = struct(*order_cols) == struct(
        *(f"previous.{name}" for name in order_cols)
    )
    return (
        sliced.withColumn("previous", lag(struct(*order_cols, *carry)).over(window))
        .filter(~col("_borrowed") & (isnull("previous") | ~is_duplicate))
        .drop("_slice", "_borrowed")
    )


def _slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    partitioned = df.dropDuplicates([*key_cols, *order_cols]).repartitionByRange(
        *key_cols, *order_cols
    )
    # Range bounds are sampled, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    next_slice = lead("_slice").over(Window.partitionBy(*key_cols).orderBy("_slice"))
    boundary_rows = get_latest_records(
        sliced, [*key_cols, "_slice"], order_cols
    ).withColumn("_slice", next_slice)
    return sliced.withColumn("_borrowed", lit(False)).unionByName(
        boundary_rows.withColumn("_borrowed", lit(True))
    )


def close_pairs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    gap: timedelta,
    rows_per_task: int = PAIRED_ROWS_PER_TASK,
) -> DataFrame:
    """Return (key..., first, second) for pairs of rows with the same key at most `gap` apart.

    `order_cols` must start with the time column and determines which row of a pair comes first.

    Rows are assigned to time buckets a few gaps wide. Each row is joined to its own bucket, and to
    the next one if it is within `gap` of the boundary. The cost therefore scales with the number
    of matching pairs instead of quadratically with rows per key. Hot buckets are salted.
    """
    time_col = order_cols[0]
    bucket_width = max(GAPS_PER_SLOT * gap, TICK)
    bucket = time_bucket(time_col, bucket_width)
    join_key = [*key_cols, "_slot"]
    candidate_buckets = array_distinct(
        array(bucket, time_bucket(shift_timestamp(time_col, gap), bucket_width))
    )
    payload = struct(*(name for name in df.columns if name not in key_cols))
    first_df = df.select(
        *key_cols, explode(candidate_buckets).alias("_slot"), payload.alias("first")
    )
    second_df = df.select(*key_cols, bucket.alias("_slot"), payload.alias("second"))
    first, second = (
        struct(*(f"{side}.{name}" for name in order_cols))
        for side in ("first", "second")
    )
    hot_keys = HotKeys.of(second_df, join_key, rows_per_task)
    if hot_keys:
        # Spark would coalesce this small input into one task, ignoring the join's fan-out.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        second_df = hot_keys.scatter(second_df, join_key, ["second"]).repartition(
            num_partitions, *join_key, SALT
        )
        first_df = hot_keys.replicate(first_df, join_key)
        join_key = [*join_key, SALT]
    return (
        second_df.join(first_df.hint("merge"), join_key)
        .filter(
            (first < second)
            & (micros_between(first[time_col], second[time_col]) <= gap // TICK)
        )
        .select(*key_cols, "first", "second")
    )
