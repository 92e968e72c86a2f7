"""Erase account holders' PII by masking their details and scrubbing their payment metadata.

IDs, amounts and timestamps are preserved, so references stay valid and totals are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from settlebook.functions.documents import has_top_level_key, drop_top_level_keys
from settlebook.functions.exact import count_sum
from settlebook.functions.times import utc_day
from settlebook.instants import now
from settlebook.model import DATE, INSTANT, LONG, PAYMENT_KEY, TEXT, build_schema
from settlebook.operators.compare import verify_same_rows
from settlebook.operators.skew import salted_join
from settlebook.plans.maintenance.mutations import update_payments
from settlebook.plans.migration.transfer import LEGACY_TABLES
from settlebook.plans.privacy.discovery import find_linked_legacy_users
from settlebook.plans.privacy.register import (
    MASK,
    PII_COLUMNS,
    PII_METADATA_KEYS,
    register,
    apply_erasures,
)
from settlebook.plans.privacy.remnants import remnants
from settlebook.session import run_concurrently
from settlebook.sources.folders import Folder, materialize
from settlebook.sources.warehouse import Table, TableSpec, Warehouse
from settlebook.tables import ACCOUNTS, PAYMENTS

LEGACY_USERS = LEGACY_TABLES["legacy_users"]
LEGACY_ACCOUNTS = LEGACY_TABLES["legacy_accounts"]

# `scrubbed_at` is set once the live tables are scrubbed, and `served_at` once no known file
# still contains erased values.
ERASURE_AUDIT = TableSpec(
    "erasure_audit",
    build_schema(
        account_id=TEXT,
        requested_at=INSTANT,
        payments_seen=LONG,
        payments_scrubbed=LONG,
        days_scrubbed=LONG,
        first_day=DATE,
        last_day=DATE,
        scrubbed_at=INSTANT,
        served_at=INSTANT,
    ),
)


def get_erasure_subjects(accounts: DataFrame) -> DataFrame:
    """Return (account_id, requested_at) for each account with an erasure request."""
    return accounts.dropna(subset="erasure_requested_at").select(
        col("id").alias("account_id"), col("erasure_requested_at").alias("requested_at")
    )


def mask_holders(table: Table) -> Table:
    """Atomically rewrite the accounts table with the erasure subjects' PII masked."""
    is_subject = isnotnull("erasure_requested_at")
    pii_columns = PII_COLUMNS[ACCOUNTS.name]
    masks = {name: when(is_subject, MASK).otherwise(col(name)) for name in pii_columns}
    return _publish_masked(table, lambda accounts: accounts.withColumns(masks))


def _publish_masked(table: Table, mask_fn: Callable[[DataFrame], DataFrame]) -> Table:
    """Publish the masked rows after verifying that only PII columns have changed."""
    snapshot = table.extent()
    staged = table.draft(mask_fn(snapshot.rows()))
    non_pii_df = snapshot.rows().drop(*PII_COLUMNS[table.spec.name])
    verify_same_rows(f"{table.spec.name} after masking", staged.rows(), non_pii_df)
    table.publish(staged, replacing=snapshot)
    return table


def subject_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per erasure subject and payment; `personal` flags those that need scrubbing.

    Only the keys and the flag go through the join, not the metadata.
    """
    account_ids = array_distinct(array("source_account_id", "destination_account_id"))
    parties = payments.withColumn(
        "personal", has_top_level_key("metadata", PII_METADATA_KEYS)
    ).select(*PAYMENT_KEY, "personal", explode(account_ids).alias("account_id"))
    subjects = get_erasure_subjects(accounts)
    matched_payments = salted_join(
        parties, subjects, ["account_id"], "left_semi", spread_by=PAYMENT_KEY
    )
    return materialize(matched_payments, "subject-payments")


def scrub_payments(table: Table, matched_payments: DataFrame) -> None:
    """Remove top-level PII metadata keys from the matched payments, rewriting each day once."""
    keys = matched_payments.filter("personal").select(*PAYMENT_KEY).distinct()
    update_payments(
        table, keys, {"metadata": drop_top_level_keys("metadata", PII_METADATA_KEYS)}
    )


def build_audit_trail(accounts: DataFrame, matched_payments: DataFrame) -> DataFrame:
    """Build an audit row of the planned erasure for each subject, identified by account ID only."""
    daily_counts = matched_payments.groupBy(
        "account_id", utc_day("created_at").alias("day")
    ).agg(count("*").alias("seen"), count_if("personal").alias("scrubbed"))
    scrubbed_day = when(col("scrubbed") > 0, col("day"))
    return (
        get_erasure_subjects(accounts)
        .join(daily_counts, "account_id", "left")
        .groupBy("account_id", "requested_at")
        .agg(
            count_sum("seen").alias("payments_seen"),
            count_sum("scrubbed").alias("payments_scrubbed"),
            count(scrubbed_day).alias("days_scrubbed"),
            F.min(scrubbed_day).alias("first_day"),
            F.max(scrubbed_day).alias("last_day"),
            *(
                lit(None).cast(INSTANT).alias(name)
                for name in ("scrubbed_at", "served_at")
            ),
        )
    )


def process_erasure_requests(
    warehouse: Warehouse, backups: Folder | None = None
) -> DataFrame:
    """Process pending requests in one batch and return the copies that still contain erased values.

    Subjects are registered and audited before any data is modified, so rerunning after an
    interruption completes the work and preserves the counts. If the warehouse has the legacy
    tables, legacy users linked to the same person are erased too. A request is marked as served
    only once a run finds no subject's PII in any superseded file or any backup in `backups`.
    """
    spark = warehouse.spark
    audit = warehouse[ERASURE_AUDIT]
    accounts = warehouse[ACCOUNTS]
    payments = warehouse[PAYMENTS]
    requests = accounts.rows().dropna(subset="erasure_requested_at")
    register(warehouse, ACCOUNTS.name, requests.select("id"))

    def erase_payments() -> None:
        matched_payments = subject_payments(payments.rows(), requests)
        audit.append(
            build_audit_trail(requests, matched_payments).join(
                audit.rows(), "account_id", "left_anti"
            )
        )
        scrub_payments(payments, matched_payments)

    def erase_legacy_users() -> None:
        if LEGACY_USERS in warehouse:
            users = warehouse[LEGACY_USERS]
            linked_users = find_linked_legacy_users(
                requests, warehouse[LEGACY_ACCOUNTS].rows(), users.rows()
            )
            register(warehouse, LEGACY_USERS.name, linked_users)
            _publish_masked(
                users, lambda df: apply_erasures(df, LEGACY_USERS.name, warehouse)
            )

    run_concurrently(
        spark, erase_payments, erase_legacy_users, lambda: mask_holders(accounts)
    )
    warehouse.reclaim()
    residual_copies = materialize(remnants(warehouse, backups), "remnants")
    completion_columns = [
        "scrubbed_at",
        *(["served_at"] if residual_copies.isEmpty() else []),
    ]
    audit.replace(
        audit.rows().withColumns(
            {name: coalesce(name, lit(now())) for name in completion_columns}
        )
    )
    return residual_copies
