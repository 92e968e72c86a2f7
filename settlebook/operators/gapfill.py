"""Fill gaps in sparse time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from settlebook.instants import EPOCH, TICK


def gapfill(
    series_df: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta,
    key_cols: Sequence[str] = (),
    zero: Sequence[str] = (),
    carry: Sequence[str] = (),
    interpolate: Sequence[str] = (),
) -> DataFrame:
    """Fill missing time buckets, returning one row per key and step in [start, end).

    The input must have at most one row per key and `bucket`. Each measure is filled using every
    strategy it is listed under:

    - `zero`: fill empty buckets with 0; the column keeps its name.
    - `carry`: forward-fill the last observation, as `<name>_locf`; null before the first one.
    - `interpolate`: interpolate linearly between the surrounding observations, as
      `<name>_interp`; null if either is missing.

    Each observation is exploded into the buckets up to the next one. This avoids joining to a time
    grid, and a task never holds more rows per key than there are steps in the range.
    """
    start_us = (start - EPOCH) // TICK
    end_us = (end - EPOCH) // TICK
    step_us = step // TICK
    observed_df = series_df.withColumn("_at", unix_micros("bucket")).drop("bucket")
    observed_df = observed_df.filter(col("_at").between(start_us, end_us - 1))
    if not key_cols:
        # Add a null sentinel row before the range so that even empty input yields every bucket.
        sentinel_df = series_df.sparkSession.range(
            start_us - step_us, start_us, step_us, 1
        ).toDF("_at")
        observed_df = observed_df.unionByName(sentinel_df, allowMissingColumns=True)

    window = Window.partitionBy(*key_cols).orderBy("_at")
    intervals_df = observed_df.withColumns(
        {
            "_from": when(row_number().over(window) == 1, least("_at", lit(start_us))),
            "_until": lead("_at", default=end_us).over(window),
            **{f"_next_{name}": lead(name).over(window) for name in interpolate},
        }
    )
    steps = sequence(coalesce("_from", "_at"), col("_until") - 1, lit(step_us))
    elapsed_us = col("_step") - col("_at")

    def interpolate_column(name: str) -> Column:
        value = col(name).cast("double")
        next_value = col(f"_next_{name}").cast("double")
        interpolated = value + (next_value - value) * (
            elapsed_us / (col("_until") - col("_at"))
        )
        return when(elapsed_us == 0, value).when(elapsed_us > 0, interpolated)

    return (
        intervals_df.withColumn("_step", explode(steps))
        .filter(col("_step") >= start_us)
        .select(
            *key_cols,
            timestamp_micros("_step").alias("bucket"),
            *(
                when(elapsed_us == 0, col(name)).otherwise(0).alias(name)
                for name in zero
            ),
            *(when(elapsed_us >= 0, col(name)).alias(f"{name}_locf") for name in carry),
            *(interpolate_column(name).alias(f"{name}_interp") for name in interpolate),
        )
    )
