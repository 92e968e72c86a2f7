"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from settlebook.operators.sizes import estimated_bytes, will_be_broadcast
from settlebook.sources.folders import materialize

ROWS_PER_TASK = 100_000
SAMPLES_PER_TASK = 50
# Assumed row size, used to skip hot key detection for tables that fit in one task.
BYTES_PER_ROW = 32
# Maximum hot keys to inline in the plan as literals. Any more are stored in a table and joined.
LITERAL_KEYS = 1_000

SALT = "_salt"
SLICES = "_slices"
_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of slices (salt buckets) for each.

    Hot keys are detected by sampling and only affect how work is distributed. False positives and
    false negatives do not change results.
    """

    by_slices: Mapping[int, Sequence[int]] = field(default_factory=dict)
    others: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ) -> HotKeys:
        """Detect keys whose estimated row count exceeds `rows_per_task`."""
        if estimated_bytes(df) < rows_per_task * BYTES_PER_ROW:
            return cls()
        fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
        estimated_tasks = count("*") / (fraction * rows_per_task)
        hot_keys_df = (
            df.select(*key_cols)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*key_cols).alias(_KEY_HASH))
            .agg(F.pow(lit(2), ceil(log2(estimated_tasks))).cast("int").alias(SLICES))
            .filter(col(SLICES) > 1)
        )
        top_keys = hot_keys_df.orderBy(desc(SLICES)).take(LITERAL_KEYS)
        by_slices = defaultdict(list)
        for key_hash, num_slices in top_keys:
            by_slices[num_slices].append(key_hash)
        lookup_df = (
            materialize(hot_keys_df, "hot-keys")
            if len(top_keys) == LITERAL_KEYS
            else None
        )
        return cls(dict(by_slices), lookup_df)

    def __bool__(self) -> bool:
        return bool(self.by_slices)

    def with_slices(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add a `SLICES` column with each key's slice count, which is 1 unless the key is hot."""
        key_hash = xxhash64(*key_cols)
        slice_counts = [
            when(key_hash.isin(hashes), n) for n, hashes in self.by_slices.items()
        ]
        if self.others is not None:
            df = df.join(self.others, key_hash == col(_KEY_HASH), "left").drop(
                _KEY_HASH
            )
            slice_counts.append(col(SLICES))
        return df.withColumn(SLICES, coalesce(*slice_counts, lit(1)))

    def scatter(
        self, df: DataFrame, key_cols: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Salt each row by hashing the `by` columns, which keeps task retries deterministic."""
        salt = pmod(F.hash(*by), col(SLICES))
        return self.with_slices(df, key_cols).withColumn(SALT, salt).drop(SLICES)

    def replicate(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = explode(sequence(lit(0), col(SLICES) - 1))
        return self.with_slices(df, key_cols).withColumn(SALT, salts).drop(SLICES)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of `left` to distribute them across tasks.

    `spread_by` names columns that vary within a key. Key columns must have the same types on both
    sides. Rows of `right` are replicated, so joins that keep its unmatched rows are not supported.

    If `hot` is omitted, hot keys are detected in `keys_from` (a table that is cheaper to sample),
    falling back to `left`. Detection is skipped if Spark will broadcast `right`, since key skew
    does not affect a broadcast join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    if hot is None and not will_be_broadcast(right):
        hot = HotKeys.of(left if keys_from is None else keys_from, key_cols)
    if not hot:
        return left.join(right, list(key_cols), how)
    salted = hot.scatter(left, key_cols, spread_by)
    return salted.join(hot.replicate(right, key_cols), [*key_cols, SALT], how).drop(
        SALT
    )
