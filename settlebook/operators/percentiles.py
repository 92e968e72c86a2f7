"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from settlebook.functions.exact import wide_sum
from settlebook.operators.combine import union_by_name
from settlebook.sources.folders import materialize

# Bands are about 1.6% wide, so fewer than 6,000 cover the full 64-bit range.
BANDS_PER_LOG_UNIT = 64
CELLS_PER_TASK = 50_000

# Columns that identify a rank search: percentile name, target rank and interpolation weight.
SEARCH_COLUMNS = ("_name", "_rank", "_weight")


def exact_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Compute exact percentiles and summary statistics for each key.

    Each entry in `fractions` becomes a decimal column. The statistics are `row_count` and, over
    the values, `value_count`, `least`, `greatest` and `total`. `value` must be an integer, such as
    cents or microseconds; nulls are ignored. A fraction p is linearly interpolated at position
    1 + p(n - 1) among the n sorted values.

    Spark's built-in `percentile` holds all of a group's values in one task's memory. This instead
    uses a histogram to locate the narrow band containing each target rank, then refines only those
    bands. Only counts are shuffled, and no task sorts more than `cells_per_task` of them per search.
    """
    values = df.select(*key_cols, value.cast("long").alias("_value"))
    magnitude = floor(log1p(F.abs(col("_value").cast("double"))) * BANDS_PER_LOG_UNIT)
    values = values.withColumn("_band", (signum("_value") * magnitude).cast("int"))

    ranges = materialize(
        _find_rank_bands(values, key_cols, fractions), "percentile-ranges"
    )
    summary = ranges.select(*key_cols, *_summary_aggregates())
    needs_narrowing = (col("_size") > cells_per_task) & (col("_low") < col("_high"))
    while not ranges.filter(needs_narrowing).isEmpty():
        offset = col("_value") - col("_low")
        cell = floor(offset / (col("_high") - col("_low") + 1) * cells_per_task)
        ranges = materialize(
            _narrow_ranges(values, ranges, key_cols, cell), "percentile-ranges"
        )

    rank_values = _narrow_ranges(values, ranges, key_cols, col("_value"))
    weighted_value = col("_low") * col("_weight")
    return (
        union_by_name([summary, rank_values])
        .groupBy(*key_cols)
        .agg(
            *(F.max(name).alias(name) for name in _summary_aggregates()),
            *(
                F.sum(when(col("_name") == name, weighted_value)).alias(name)
                for name in fractions
            ),
        )
        .fillna(0, ["row_count", "value_count"])
    )


def _summary_aggregates() -> dict[str, Column]:
    return {
        "row_count": F.sum("_rows"),
        "value_count": F.sum("_size"),
        "least": F.min("_low"),
        "greatest": F.max("_high"),
        "total": F.sum("_sum"),
    }


def _find_rank_bands(
    values: DataFrame, key_cols: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per search, with its key's statistics and the band containing its rank."""
    targets = [
        struct(
            lit(name).alias("_name"),
            lit(Decimal(str(fraction))).cast("decimal(7,6)").alias("_fraction"),
            lit(side).alias("_side"),
        )
        for name, fraction in fractions.items()
        for side in (0, 1)
    ]
    position = 1 + col("_fraction") * (col("value_count") - 1)
    rank = (floor(position) + col("_side")).cast("long")
    search_cols = [*key_cols, "_name", "_side"]
    bands = (
        _histogram(values, [*key_cols, "_band"])
        .select("*", inline(array(*targets)), lit(0).alias("_below"))
        .withColumns(
            {
                name: agg.over(Window.partitionBy(*search_cols))
                for name, agg in _summary_aggregates().items()
            }
        )
        .withColumns(
            {
                "_rank": rank,
                "_weight": (1 - F.abs(position - rank)).cast("decimal(7,6)"),
            }
        )
    )
    return _find_rank_cells(bands, search_cols).drop("_fraction", "_side")


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, key_cols: Sequence[str], cell: Column
) -> DataFrame:
    """Split each search range into cells and keep the cell containing the target rank."""
    key_conditions = [values[name].eqNullSafe(ranges[name]) for name in key_cols]
    in_range = values["_value"].between(ranges["_low"], ranges["_high"])
    candidates = values.join(
        ranges, [*key_conditions, values["_band"] == ranges["_band"], in_range]
    )
    candidates = candidates.select(ranges["*"], "_value", cell.alias("_cell"))
    cells = _histogram(
        candidates, [*key_cols, "_band", *SEARCH_COLUMNS, "_below", "_cell"]
    )
    return _find_rank_cells(cells, [*key_cols, *SEARCH_COLUMNS]).drop("_cell")


def _histogram(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        count("*").alias("_rows"),
        count("_value").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        wide_sum(col("_value")).alias("_sum"),
    )


def _find_rank_cells(cells: DataFrame, search_cols: Sequence[str]) -> DataFrame:
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*search_cols).orderBy("_low")
    )
    with_offsets = cells.withColumn(
        "_below", col("_below") + cumulative_count - col("_size")
    )
    contains_rank = (col("_rank") - col("_below")).between(1, col("_size"))
    # Keep the null cell so that keys with only null values retain their summary statistics.
    return with_offsets.filter(contains_rank | (col("_size") == 0))
