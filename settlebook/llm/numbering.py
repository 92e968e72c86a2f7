"""Distributed row numbering for data too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from settlebook.llm.runtime import checkpoint_to_storage

NUM_BUCKETS = 4_096
# Duplicate rows are run-length encoded, with at most this many rows per run.
RUN_ROWS = 4_096


def add_shuffled_index(
    df: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    seed: int = 0,
    cells: int = NUM_BUCKETS,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Add a contiguous zero-based index within each group, in seeded pseudorandom order.

    Duplicate rows are run-length encoded, and each group's runs are hashed into `cells` buckets.
    Rows are numbered within each bucket, then offset by a prefix sum of the bucket sizes. For a
    given seed the order depends only on row values, so reruns are deterministic. Null is treated
    as a regular group key.
    """
    count = col("_count")
    run_start = col("_first")
    run_key = struct(*df.columns, run_start).cast("string")
    run_hash = xxhash64(lit(seed), run_key)
    bucket_key = struct(
        struct(*group_cols).alias("group"), pmod(run_hash, lit(cells)).alias("cell")
    )
    runs = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_count"))
        .withColumn("_first", explode(sequence(lit(0), count - 1, lit(run_rows))))
        .withColumns(
            {"_place": bucket_key, "_count": least(count - run_start, lit(run_rows))}
        )
    )
    group_window = Window.partitionBy("_place.group").orderBy("_place.cell")
    offsets = runs.groupBy("_place").agg(F.sum(count).alias("_count"))
    offsets = offsets.select(
        "_place", _exclusive_prefix_sum(count, group_window).alias("_start")
    )

    bucket_window = Window.partitionBy("_place").orderBy(run_hash, F.hash(run_key))
    offset = col("_start")
    runs = runs.join(offsets, "_place").withColumn(
        "_start", offset + _exclusive_prefix_sum(count, bucket_window)
    )
    return runs.select(
        *df.columns, explode(sequence(offset, offset + count - 1)).alias(index_col)
    )


def add_ordered_index(df: DataFrame, sort_key: Column, index_col: str) -> DataFrame:
    """Add a zero-based index to distinct rows, ordered by `sort_key`.

    Rows are numbered within range partitions, so only the partition counts go to a single task.
    """
    partitioned_df = df.repartitionByRange(sort_key).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = checkpoint_to_storage(partitioned_df, "ranges")
    offset = _exclusive_prefix_sum(col("count"), Window.orderBy("_range"))
    offsets = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_start"))
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(sort_key))
    index = col("_start") + row_number - 1
    return partitioned_df.join(offsets, "_range").select(
        *df.columns, index.alias(index_col)
    )


def _exclusive_prefix_sum(count: Column, window: WindowSpec) -> Column:
    """Sum `count` over the preceding rows in the window, excluding the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(count).over(running_window) - count
