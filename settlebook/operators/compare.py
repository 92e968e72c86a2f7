"""Check whether two DataFrames contain the same rows, and count the differences."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from settlebook.errors import verify_equal
from settlebook.functions.exact import count_sum, wide_sum
from settlebook.functions.text import row_hash
from settlebook.session import map_concurrently


class Fingerprint(NamedTuple):
    """A row count and a content checksum, independent of row order and file layout."""

    row_count: int
    checksum: str


def compute_fingerprints(rows: DataFrame, group_col: Column) -> dict[Any, Fingerprint]:
    """Fingerprint each group in one scan. `group_col` must have low cardinality, such as a date."""
    totals_df = rows.groupBy(group_col).agg(
        F.count("*"), wide_sum(row_hash(sorted(rows.columns)))
    )
    return {
        group_key: Fingerprint(count, f"{int(hash_sum) % 2**64:016x}")
        for group_key, count, hash_sum in totals_df.collect()
    }


def fingerprint(rows: DataFrame) -> Fingerprint:
    """Compute the fingerprint of an entire DataFrame."""
    return compute_fingerprints(rows, lit(True)).get(True, Fingerprint(0, f"{0:016x}"))


def verify_same_rows(label: str, actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Raise VerificationError unless the fingerprints match on the columns of `expected_df`."""
    dfs = [actual_df.select(expected_df.columns), expected_df]
    verify_equal(label, *map_concurrently(actual_df.sparkSession, fingerprint, dfs))


def has_same_schema(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same column names and types, in the same order."""
    return left_df.dtypes == right_df.dtypes


def surplus_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with `surplus` = left count minus right count.

    The comparison is null-safe. Duplicates are aggregated before the shuffle, however many
    there are.
    """
    signed_df = left_df.withColumn("surplus", lit(1)).unionByName(
        right_df.withColumn("surplus", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*left_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts_df.filter(col("surplus") != 0)


def count_differing(left_df: DataFrame, right_df: DataFrame) -> int:
    """Count the unmatched rows on both sides, including extra duplicates."""
    return surplus_rows(left_df, right_df).agg(count_sum(F.abs("surplus"))).first()[0]
