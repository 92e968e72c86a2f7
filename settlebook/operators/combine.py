"""Combine the results of multiple aggregations into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_by_key(
    key_cols: Sequence[str], *dfs: DataFrame, absent: int | None = None
) -> DataFrame:
    """Full outer join any number of DataFrames on `key_cols` in a single shuffle.

    Each input must have at most one row per key. Where an input has no row for a key, its columns
    are filled with `absent`. `key_cols` may be empty.
    """
    union_df = union_by_name(dfs)
    measures = [field for field in union_df.schema if field.name not in key_cols]
    return union_df.groupBy(*key_cols).agg(
        *(
            coalesce(F.max(m.name), lit(absent).cast(m.dataType)).alias(m.name)
            for m in measures
        )
    )
