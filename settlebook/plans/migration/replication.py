"""Live migration of the legacy tables using outbox-based change data capture (CDC).

The active store records every write in its outbox. After a full load, the new store replicates
the old store's outbox in micro-batches. Once replication lag is zero, writes are frozen, the
stores are reconciled and the new store becomes the leader. Replication then runs in reverse, so
a rollback loses no data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from settlebook.errors import verify_equal
from settlebook.model import LONG, SCHEMAS, TEXT, build_schema
from settlebook.operators.latest import get_latest_records
from settlebook.plans.migration.transfer import (
    LEGACY_TABLES,
    PRIMARY_KEYS,
    MigrationCheckResult,
    validate_copies,
    read_legacy_tables,
)
from settlebook.sources.feeds import Feed
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import TableSpec, Warehouse, TableWrite, commit
from settlebook.streaming.service import MicroBatch, StreamJob

CHANGE_SCHEMA = SCHEMAS["legacy_changes"]
OPERATIONS = ("insert", "update", "delete")
# The change record column that holds each table's primary key.
KEY_COLUMNS = {
    "institutions": "institution_code",
    "institution_partners": "partner_id",
    "legacy_users": "user_id",
    "legacy_accounts": "account_id",
    "account_limits": "account_id",
}
ROW_KEY_COLUMNS = ["table_name", "row_key"]

# Applied change log positions for each row, including deleted rows. Used to skip stale changes
# that arrive out of order.
APPLIED_POSITIONS = TableSpec(
    "applied_positions", build_schema(table_name=TEXT, row_key=TEXT, applied=LONG)
)
# Dead-letter table for changes with an unknown table, an unknown operation or a missing key.
INVALID_CHANGES = TableSpec("unusable_changes", CHANGE_SCHEMA)


def get_outbox(store: Warehouse) -> Feed:
    """Return the store's feed of client writes for the other store to replicate."""
    return Feed(store.folder / "_outbox", CHANGE_SCHEMA)


def write_with_outbox(store: Warehouse, changes: DataFrame) -> None:
    """Apply changes to the active store, writing the outbox first so replication misses none."""
    get_outbox(store).deliver(changes)
    commit(*_build_change_writes(changes, store))


def apply_batch(batch: MicroBatch) -> None:
    """Apply a micro-batch of replicated changes to the affected tables."""
    batch.commit(*_build_change_writes(batch.rows, batch.warehouse))


REPLICATION_JOB = StreamJob("legacy_changes", ("legacy_changes",), apply_batch)


def replicate_changes(follower: Warehouse, leader: Warehouse) -> None:
    """Apply new changes from the leader's outbox. Use `REPLICATION_JOB.start` to run continuously."""
    REPLICATION_JOB.drain(follower, get_outbox(leader).stream())


def lag(follower: Warehouse, leader: Warehouse) -> int:
    """Count the rows whose latest change on the leader has not been applied to the follower."""
    outbox = get_outbox(leader)
    return (
        _get_pending_changes(outbox.delivered(), follower).count()
        if outbox.folder.names()
        else 0
    )


def verify_cutover(follower: Warehouse, frozen: Warehouse) -> MigrationCheckResult:
    """Verify that the follower can replace the frozen leader in a cutover or rollback.

    Raises VerificationError if there is replication lag or any row differs.
    """
    verify_equal("rows with changes not yet applied", lag(follower, frozen), 0)
    result = validate_copies(read_legacy_tables(frozen), follower)
    verify_equal("rows that differ between the stores", result.differing_rows, 0)
    return result


def _row_key() -> Column:
    """Return the changed row's primary key as a string, or null if the change is invalid."""
    key_exprs = (
        when(col("table_name") == name, col(column).cast("string"))
        for name, column in KEY_COLUMNS.items()
    )
    return when(col("operation").isin(*OPERATIONS), coalesce(*key_exprs))


def _get_pending_changes(changes: DataFrame, store: Warehouse) -> DataFrame:
    """Return the latest change per row, unless the store has already applied it or a later one."""
    valid_df = changes.withColumn("row_key", _row_key()).dropna(subset="row_key")
    applied_df = (
        store[APPLIED_POSITIONS]
        .rows()
        .groupBy(ROW_KEY_COLUMNS)
        .agg(F.max("applied").alias("applied"))
    )
    latest_df = get_latest_records(valid_df, ROW_KEY_COLUMNS, ["position"]).join(
        applied_df, ROW_KEY_COLUMNS, "left"
    )
    return latest_df.filter(isnull("applied") | (col("position") > col("applied")))


def _build_change_writes(changes: DataFrame, store: Warehouse) -> list[TableWrite]:
    """Build the writes that merge `changes`. Positions are written last so retries are idempotent."""
    pending_df = materialize(_get_pending_changes(changes, store), "changes")
    writes = [TableWrite(store[INVALID_CHANGES], changes.filter(_row_key().isNull()))]
    for (name,) in pending_df.select("table_name").distinct().collect():
        key = PRIMARY_KEYS[name]
        snapshot = store[LEGACY_TABLES[name]].extent()
        table_changes = pending_df.filter(col("table_name") == name).withColumn(
            key, col(KEY_COLUMNS[name])
        )
        upserts = table_changes.filter(col("operation") != "delete").select(
            SCHEMAS[name].names
        )
        unchanged_df = snapshot.rows().join(table_changes.select(key), key, "left_anti")
        writes.append(
            TableWrite(
                snapshot.table,
                unchanged_df.unionByName(upserts).hint("rebalance"),
                snapshot,
            )
        )
    positions = pending_df.withColumn("applied", col("position"))
    return [*writes, TableWrite(store[APPLIED_POSITIONS], positions)]
