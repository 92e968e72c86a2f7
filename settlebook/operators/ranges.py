"""Time range filters that support Parquet predicate pushdown and partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, isnull, lit, unix_micros

from settlebook.functions.times import time_bucket
from settlebook.instants import DAY, EPOCH, MINUTE, TICK, UTC, ceil_instant, from_micros
from settlebook.model import DATE
from settlebook.operators.sizes import SINGLE_PARTITION_BYTES, estimated_bytes

# Metadata key of a partition column; its value names the time column it is derived from.
PARTITION_OF = "partition_of"
# Below this size, a full column scan is cheaper than running a second job to avoid it.
PLAIN_SCAN_BYTES = 256 << 20
SAMPLED_FILES = 1_000
# A scan cannot skip less than a Parquet page, so allow one span per this many bytes, up to a limit.
BYTES_PER_SPAN = 128 << 10
MAX_SPANS = 512

Span = tuple[datetime, datetime]


def newest(df: DataFrame, column: str = "created_at") -> datetime:
    """Return the maximum timestamp in a column, or the epoch if there is none.

    Reports look back from this timestamp instead of the current time so they are reproducible.
    Using it as a literal also enables file skipping.

    For a large table, the last file is read first to get a lower bound. Finding the exact maximum
    then only requires scanning the few row groups whose statistics reach that bound.
    """

    def get_max_micros(subset: DataFrame) -> int | None:
        return subset.agg(unix_micros(F.max(column))).first()[0]

    size_bytes = estimated_bytes(df.select(column))
    if (
        size_bytes > PLAIN_SCAN_BYTES
        and (lower_bound := get_max_micros(_filter_to_last_file(df))) is not None
    ):
        df = df.filter(col(column) >= from_micros(lower_bound))
    return from_micros(
        get_max_micros(df.coalesce(1) if size_bytes <= SINGLE_PARTITION_BYTES else df)
        or 0
    )


def _filter_to_last_file(df: DataFrame) -> DataFrame:
    """Filter to the last sampled input file by path. Return no rows if `df` is not file-backed."""
    try:
        file_name = df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return df.limit(0)
    paths = df._jdf.inputFiles()
    sampled_paths = (
        paths[i] for i in range(0, len(paths), len(paths) // SAMPLED_FILES + 1)
    )
    return df.filter(file_name == max(sampled_paths, default="").rpartition("/")[2])


def partition_columns(df: DataFrame, column: str = "created_at") -> list[str]:
    """Return the partition columns derived from a time column. Only stored tables have any."""
    return [
        field.name for field in df.schema if field.metadata.get(PARTITION_OF) == column
    ]


def filter_time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    column: str = "created_at",
) -> DataFrame:
    """Filter to rows where `start <= column < end`. Dates are treated as midnight UTC.

    Spark only prunes partitions using predicates on the partition column, so stored tables get an
    additional filter on that column.
    """
    partition_cols = partition_columns(df, column)
    is_date = df.schema[column].dataType == DATE

    def to_bound(instant: datetime) -> datetime | date:
        return ceil_instant(instant.astimezone(UTC), DAY).date() if is_date else instant

    if start is not None:
        df = df.filter(col(column) >= to_bound(start))
        start_date = start.astimezone(UTC).date()
        for name in partition_cols:
            df = df.filter(
                col(name)
                >= (start_date if name == "day" else start_date.replace(day=1))
            )
    if end is not None:
        df = df.filter(col(column) < to_bound(end))
        for name in partition_cols:
            df = df.filter(col(name) <= (end - TICK).astimezone(UTC).date())
    return df


def filter_trailing_window(
    df: DataFrame,
    duration: timedelta,
    as_of: datetime | None = None,
    column: str = "created_at",
    include_start: bool = True,
) -> DataFrame:
    """Filter to the `duration` up to and including `as_of` (default: the latest timestamp)."""
    as_of = as_of or newest(df, column)
    start = as_of - duration
    return filter_time_range(
        df, start if include_start else start + TICK, as_of + TICK, column
    )


def collect_time_spans(df: DataFrame, column: str = "created_at") -> list[Span]:
    """Collect the minimum and maximum timestamp of each non-empty ten-minute bucket.

    The result size is bounded by the time range covered, regardless of the row count.
    """
    micros = unix_micros(column)
    bounds = df.groupBy(time_bucket(column, 10 * MINUTE).alias("bucket"))
    bounds = (
        bounds.agg(F.min(micros), F.max(micros)).dropna(subset="bucket").drop("bucket")
    )
    return [
        (from_micros(first), from_micros(last))
        for first, last in sorted(bounds.collect())
    ]


def filter_by_spans(
    df: DataFrame, spans: Sequence[Span], column: str = "created_at"
) -> DataFrame:
    """Return a superset of the rows within the sorted, inclusive `spans`.

    A pushed-down predicate excludes the widest gaps between spans. If the files are sorted by
    time, the scan skips the row groups and pages in those gaps.
    """
    if not spans:
        return df.limit(0)
    gaps = [
        (before[1], after[0])
        for before, after in pairwise(spans)
        if before[1] < after[0]
    ]
    max_gaps = min(MAX_SPANS, estimated_bytes(df) // BYTES_PER_SPAN)
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:max_gaps])

    def build_predicate(excluded_gaps: list[Span]) -> str:
        """Build SQL that excludes the gaps, nested as a binary search to limit comparisons."""
        if not excluded_gaps:
            return "true"
        middle = len(excluded_gaps) // 2
        start, end = (
            f"timestamp_micros({(bound - EPOCH) // TICK})"
            for bound in excluded_gaps[middle]
        )
        earlier = build_predicate(excluded_gaps[:middle])
        later = build_predicate(excluded_gaps[middle + 1 :])
        return f"({column} <= {start} AND {earlier} OR {column} >= {end} AND {later})"

    return df.filter(col(column).between(spans[0][0], spans[-1][1])).filter(
        build_predicate(widest_gaps)
    )


def split_by_arrival(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a Parquet-backed DataFrame into `num_splits` equal parts by file path and row index."""
    if num_splits < 2:
        return [df]
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    file_counts = df.groupBy(file_path.alias("file")).count()
    file_offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    total_rows = F.sum("count").over(Window.partitionBy())
    split_offsets = array(
        *(
            floor(total_rows * i / num_splits) - file_offset
            for i in range(1, num_splits)
        )
    )
    bounds = file_counts.withColumn("places", split_offsets).withColumn(
        "row", explode("places")
    )
    bounds = (
        bounds.filter(col("row").between(0, col("count") - 1))
        .select("file", "row")
        .collect()
    )
    bounds_reached = [
        ((file_path > b.file) | ((file_path == b.file) & (row_index >= b.row))).cast(
            "int"
        )
        for b in bounds
    ]
    return [df.filter(sum(bounds_reached, lit(0)) == i) for i in range(num_splits)]


def split_by_time(
    df: DataFrame, num_splits: int, column: str = "created_at"
) -> list[DataFrame]:
    """Split a DataFrame into `num_splits` consecutive time ranges with similar row counts."""
    fractions = [i / num_splits for i in range(1, num_splits)]
    micros = df.select(unix_micros(column).alias(column))
    quantiles = micros.approxQuantile(column, fractions, 0.01) or [0] * len(fractions)
    bounds = [from_micros(int(quantile)) for quantile in quantiles]
    splits = [
        filter_time_range(df, start, end, column)
        for start, end in pairwise([None, *bounds, None])
    ]
    if bounds:
        splits[0] = df.filter((col(column) < bounds[0]) | isnull(column))
    return splits
