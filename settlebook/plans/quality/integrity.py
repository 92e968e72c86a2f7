"""Check the value, uniqueness and foreign key constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from settlebook import model
from settlebook.functions.exact import count_sum
from settlebook.operators.combine import union_by_name
from settlebook.operators.skew import salted_join
from settlebook.plans.reconciliation.events import (
    PAYMENT_JOIN_KEY,
    select_with_join_key,
)

PAYMENT_KEYS = (
    ("id",),
    ("external_id",),
    ("id", "created_at"),
    ("external_id", "created_at"),
)


def get_value_constraints() -> dict[str, dict[str, Column]]:
    """Return the value constraints, keyed by table and column."""
    has_settled = col("status").isin("settled", "reversed")
    account_constraints = {
        "account_type": col("account_type").isin(*model.ACCOUNT_TYPES),
        "status": col("status").isin(*model.ACCOUNT_STATUSES),
    }
    return {
        "payments": {
            "amount": col("amount") > 0,
            "status": col("status").isin(*model.STATUSES),
            "type": col("type").isin(*model.PAYMENT_TYPES),
            "settled_at": when(
                has_settled, col("settled_at") >= col("created_at")
            ).otherwise(isnull("settled_at")),
        },
        "accounts": account_constraints,
        "legacy_accounts": account_constraints,
        "institution_partners": {
            "partnership_type": col("partnership_type").isin(*model.PARTNERSHIP_TYPES),
            "contract_status": col("contract_status").isin(*model.PARTNER_STATUSES),
            "fee_share": col("fee_share").between(0, 1),
        },
        "account_limits": {
            name: col(name) >= 0
            for name in ("daily_limit", "monthly_limit", "per_tx_limit")
        },
    }


def violations(df: DataFrame, constraints: Mapping[str, Column]) -> DataFrame:
    """Count the rows violating each constraint in one scan. A null result counts as a violation."""
    counts = df.agg(
        count("*").alias("rows_checked"),
        *(
            count_if(~predicate.eqNullSafe(True)).alias(name)
            for name, predicate in constraints.items()
        ),
    )
    return counts.unpivot(
        "rows_checked", list(constraints), "column_name", "violations"
    ).select("column_name", "rows_checked", "violations")


def count_duplicate_keys(
    df: DataFrame, keys: Sequence[Sequence[str]] = PAYMENT_KEYS
) -> DataFrame:
    """Count duplicates for each candidate key. All keys share one scan and one shuffle."""
    columns = sorted({name for key in keys for name in key})
    key_counts = df.groupingSets([list(key) for key in keys], *columns).agg(
        grouping_id().alias("key"), count("*").alias("rows")
    )

    def build_key_stats(key: Sequence[str]) -> Column:
        grouping_bits = "".join("0" if name in key else "1" for name in columns)
        row_count = when(col("key") == int(grouping_bits, 2), col("rows"))
        return struct(
            lit(",".join(key)).alias("key_name"),
            count(row_count).alias("distinct_keys"),
            count_if(row_count > 1).alias("repeated_keys"),
            count_sum(row_count - 1).alias("surplus_rows"),
            coalesce(F.max(row_count), lit(0)).alias("max_rows"),
        )

    return key_counts.agg(array(*map(build_key_stats, keys)).alias("keys")).select(
        inline("keys")
    )


def find_orphan_references(
    payments: DataFrame, lines: DataFrame, accounts: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Return (link, row_id, row_time, missing_value) for each foreign key with no parent row."""
    join_key = ["missing_value"]
    row_key = ["row_id", "row_time"]
    account_refs = _explode_foreign_keys(
        payments, "payments", "source_account_id", "destination_account_id"
    )
    institution_refs = _explode_foreign_keys(
        payments, "payments", "source_institution", "destination_institution"
    ).unionByName(_explode_foreign_keys(accounts, "accounts", "institution_code"))
    unmatched_lines = salted_join(
        lines,
        select_with_join_key(payments),
        PAYMENT_JOIN_KEY,
        "left_anti",
        spread_by=["id"],
    )
    known_accounts = accounts.select("id").toDF(*join_key)
    known_institutions = institutions.select("institution_code").toDF(*join_key)
    orphans = [
        salted_join(
            account_refs, known_accounts, join_key, "left_anti", spread_by=row_key
        ),
        institution_refs.join(known_institutions, join_key, "left_anti"),
        _explode_foreign_keys(
            unmatched_lines,
            "reconciliation_lines",
            "transaction_id",
            time="transaction_created_at",
        ),
    ]
    return union_by_name(orphans).select("link", *row_key, *join_key)


def _explode_foreign_keys(
    df: DataFrame, table_name: str, *columns: str, time: str = "created_at"
) -> DataFrame:
    references = [
        struct(
            lit(f"{table_name}.{name}").alias("link"), col(name).alias("missing_value")
        )
        for name in columns
    ]
    return df.select(
        col("id").alias("row_id"),
        col(time).alias("row_time"),
        inline(array(*references)),
    ).dropna(subset="missing_value")
