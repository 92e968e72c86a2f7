"""Full load of the legacy tables and the validation checks required for cutover."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from settlebook.functions.exact import count_sum
from settlebook.model import LONG, SCHEMAS, TEXT, build_schema
from settlebook.operators.combine import outer_join_by_key, union_by_name
from settlebook.operators.compare import surplus_rows
from settlebook.operators.skew import salted_join
from settlebook.session import map_concurrently
from settlebook.sources.warehouse import TableSpec, Warehouse, TableWrite, commit

PRIMARY_KEYS = {
    "institutions": "institution_code",
    "institution_partners": "id",
    "legacy_users": "id",
    "legacy_accounts": "id",
    "account_limits": "account_id",
}
# For each table, maps its foreign key columns to their parent tables.
FOREIGN_KEYS = {
    "institution_partners": {"institution_code": "institutions"},
    "legacy_accounts": {"institution_code": "institutions", "user_id": "legacy_users"},
    "account_limits": {"account_id": "legacy_accounts"},
}

LEGACY_TABLES = {name: TableSpec(name, SCHEMAS[name]) for name in PRIMARY_KEYS}

# ID sequences are not copied with the data; the new store seeds them from `next_id`.
MIGRATION_CHECKS = TableSpec(
    "migration_checks",
    build_schema(
        table_name=TEXT,
        source_rows=LONG,
        target_rows=LONG,
        differing_rows=LONG,
        orphan_rows=LONG,
        next_id=LONG,
    ),
)


class MigrationCheckResult(NamedTuple):
    """Persisted per-table migration checks and their totals."""

    checks: DataFrame
    differing_rows: int
    orphan_rows: int

    @property
    def ready(self) -> bool:
        """Whether the new store is ready for cutover."""
        return self.differing_rows == 0 and self.orphan_rows == 0


def read_legacy_tables(store: Warehouse) -> dict[str, DataFrame]:
    """Read the store's current legacy tables, keyed by table name."""
    return {name: store[spec].rows() for name, spec in LEGACY_TABLES.items()}


def copy_tables(sources: Mapping[str, DataFrame], store: Warehouse) -> None:
    """Overwrite the store's legacy tables with the sources, preserving IDs and data types."""
    tables = [store[spec] for spec in LEGACY_TABLES.values()]
    commit(
        *(
            TableWrite(table, sources[table.spec.name], table.extent())
            for table in tables
        )
    )


def validate_copies(
    sources: Mapping[str, DataFrame], store: Warehouse
) -> MigrationCheckResult:
    """Check row-level parity and referential integrity, and persist the results with next IDs."""
    targets = read_legacy_tables(store)
    table_checks = map_concurrently(
        store.spark, lambda name: _compare_table(name, sources[name], targets), targets
    )
    checks = store[MIGRATION_CHECKS].replace(union_by_name(table_checks)).rows()
    return MigrationCheckResult(
        checks, *checks.agg(F.sum("differing_rows"), F.sum("orphan_rows")).first()
    )


def migrate(sources: Mapping[str, DataFrame], store: Warehouse) -> MigrationCheckResult:
    """Copy and validate the legacy tables. Assumes no concurrent writes to the sources."""
    copy_tables(sources, store)
    return validate_copies(sources, store)


def _compare_table(
    name: str, source_df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    target_df, is_orphan = targets[name], lit(False)
    joined_df = target_df
    for foreign_key, parent in FOREIGN_KEYS.get(name, {}).items():
        parent_keys = targets[parent].select(
            col(PRIMARY_KEYS[parent]).alias(foreign_key), lit(True).alias(parent)
        )
        primary_key = [PRIMARY_KEYS[name]]
        joined_df = salted_join(
            joined_df,
            parent_keys,
            [foreign_key],
            "left",
            spread_by=primary_key,
            keys_from=target_df,
        )
        is_orphan |= isnull(parent)
    next_id = (
        coalesce(F.max("id"), lit(0)) + 1 if "id" in target_df.columns else lit(None)
    )
    return outer_join_by_key(
        [],
        source_df.agg(lit(name).alias("table_name"), count("*").alias("source_rows")),
        surplus_rows(source_df, target_df).agg(
            count_sum(F.abs("surplus")).alias("differing_rows")
        ),
        joined_df.agg(
            count("*").alias("target_rows"),
            count_if(is_orphan).alias("orphan_rows"),
            next_id.cast(LONG).alias("next_id"),
        ),
    )
