"""Test offline and online migration of the legacy tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from settlebook.errors import VerificationError
from settlebook.plans.migration import replication, transfer
from settlebook.sources.inputs import read_tables
from settlebook.sources.warehouse import Warehouse
from tests.building import make_input_df, values


@pytest.fixture
def sources(spark, data_root):
    """The sample legacy tables, filtered to rows whose foreign keys match a parent row."""
    tables = read_tables(spark, str(data_root / "sf0.001"), *transfer.LEGACY_TABLES)
    for name, foreign_keys in transfer.FOREIGN_KEYS.items():
        for column, parent in foreign_keys.items():
            parent_keys = values(tables[parent], transfer.PRIMARY_KEYS[parent])
            tables[name] = tables[name].filter(col(column).isin(parent_keys))
    return tables


def test_target_is_ready_only_when_it_matches_source(warehouse, sources):
    assert transfer.migrate(sources, warehouse).ready
    users_df = sources["legacy_users"]
    modified_sources = {
        **sources,
        "legacy_users": users_df.withColumn("full_name", lit("Someone Else")),
    }
    result = transfer.validate_copies(modified_sources, warehouse)
    assert (result.ready, result.differing_rows) == (False, 2 * users_df.count())


def make_user_changes(spark, *changes: tuple):
    """Build a CDC DataFrame from (position, operation, user_id, full_name). Names are fictitious."""
    column_names = ("position", "operation", "user_id", "full_name")
    rows = [
        {"table_name": "legacy_users", **dict(zip(column_names, change))}
        for change in changes
    ]
    return make_input_df(spark, "legacy_changes", rows)


def users(warehouse: Warehouse) -> dict[int, str]:
    return dict(
        values(
            transfer.read_legacy_tables(warehouse)["legacy_users"], "id", "full_name"
        )
    )


def test_changes_replicate_incrementally_and_rollback_preserves_new_writes(
    spark, warehouse
):
    legacy = Warehouse.scratch(spark)
    target = warehouse
    first_batch = [
        (30, "update", 1, "Third"),
        (40, "delete", 2, None),
        (50, "insert", None, "No key"),
    ]
    replication.write_with_outbox(legacy, make_user_changes(spark, *first_batch))
    replication.replicate_changes(target, legacy)
    assert users(target) == {1: "Third"}

    late_batch = [
        (10, "insert", 1, "First"),
        (20, "insert", 2, "Deleted"),
        (60, "insert", 3, "Added"),
    ]
    replication.write_with_outbox(
        legacy, make_user_changes(spark, *late_batch, late_batch[-1])
    )
    assert replication.lag(target, legacy) == 1
    with pytest.raises(VerificationError, match="not yet applied"):
        replication.verify_cutover(target, frozen=legacy)
    replication.replicate_changes(target.reopened(), legacy)
    assert replication.verify_cutover(target, frozen=legacy).ready
    assert users(target) == {1: "Third", 3: "Added"}
    assert values(target[replication.INVALID_CHANGES].rows(), "position") == [50]

    replication.write_with_outbox(
        target,
        make_user_changes(spark, (70, "insert", 2, "Back"), (80, "delete", 3, None)),
    )
    replication.replicate_changes(legacy, target)
    assert replication.verify_cutover(legacy, frozen=target).ready
    assert users(legacy) == {1: "Third", 2: "Back"}
