"""Row-level comparison of payments between the operational store and its analytical copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, isnull, struct

from settlebook.functions.exact import money_sum
from settlebook.functions.text import row_hash
from settlebook.functions.times import utc_day
from settlebook.model import PAYMENT_CORE, PAYMENT_KEY, VERSION_ORDER
from settlebook.plans.versions.history import get_current_versions


def compute_daily_parity(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the missing, extra and mismatched payments in the analytical copy per day.

    Each row is reduced to its key, amount and a 64-bit hash before the shuffle.
    """

    def hash_rows(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        digest = struct("amount", row_hash(PAYMENT_CORE.names).alias("hash"))
        return df.select(*PAYMENT_KEY, *extra_columns, digest.alias(side))

    target = get_current_versions(hash_rows(versions, "target", *VERSION_ORDER))
    daily_stats = (
        hash_rows(payments, "source")
        .join(target, list(PAYMENT_KEY), "full")
        .groupBy(utc_day("created_at").alias("day"))
        .agg(
            count("source").alias("source_rows"),
            money_sum("source.amount").alias("source_amount"),
            count("target").alias("target_rows"),
            money_sum("target.amount").alias("target_amount"),
            count_if(isnull("target")).alias("missing_rows"),
            count_if(isnull("source")).alias("extra_rows"),
            count_if(col("source.hash") != col("target.hash")).alias("differing_rows"),
        )
    )
    in_sync = greatest("missing_rows", "extra_rows", "differing_rows") == 0
    return daily_stats.withColumn("in_sync", in_sync)
