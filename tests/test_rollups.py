"""Tests for refreshing materialized rollups."""

from __future__ import annotations

import pytest

from settlebook.instants import DAY, HOUR, MINUTE
from settlebook.plans.rollups.definitions import HOURLY_VOLUME
from settlebook.plans.rollups.refresh import (
    RefreshPolicy,
    rebuild_rollup,
    refresh_changed_days,
    refresh_recent,
)
from settlebook.plans.versions.history import get_current_versions
from tests.building import (
    NOON,
    list_data_files,
    make_input_df,
    payment,
    values,
    version,
)

LAST_MONTH = NOON - 40 * DAY


def test_refresh_replaces_only_complete_buckets_in_window(spark, warehouse):
    hours = [LAST_MONTH, NOON - 3 * HOUR, NOON - 2 * HOUR, NOON - HOUR]

    def make_payments_df(status: str):
        return make_input_df(
            spark, "payments", [payment(ts, ts, status=status) for ts in hours]
        )

    table = rebuild_rollup(warehouse, HOURLY_VOLUME, make_payments_df("pending"))
    old_files = list_data_files(table, table.partitions()[0])
    for _ in range(2):
        policy = RefreshPolicy(start_offset=3 * HOUR, end_offset=HOUR)
        refresh_recent(
            warehouse, HOURLY_VOLUME, make_payments_df("settled"), NOON + MINUTE, policy
        )
        actual = values(table.rows(), "bucket", "status")
        assert actual == list(zip(hours, ["pending", "pending", "settled", "pending"]))
    assert list_data_files(table, table.partitions()[0]) == old_files


def test_refresh_changed_days_updates_days_outside_refresh_window(spark, warehouse):
    old_payment = payment("old", LAST_MONTH, status="pending")
    rows = [
        version(old_payment),
        version(payment("new")),
        version(old_payment, NOON + DAY, status="failed"),
    ]
    versions_df = make_input_df(spark, "payment_versions", rows)
    table = rebuild_rollup(
        warehouse,
        HOURLY_VOLUME,
        get_current_versions(versions_df, loaded_by=NOON + HOUR),
    )
    refreshed_days = refresh_changed_days(
        warehouse, HOURLY_VOLUME, versions_df, loaded_after=NOON + HOUR
    )
    assert refreshed_days == [LAST_MONTH.date()]
    assert values(table.rows(), "bucket", "status") == [
        (LAST_MONTH, "failed"),
        (NOON, "settled"),
    ]


def test_refresh_policy_rejects_inverted_window():
    with pytest.raises(ValueError):
        RefreshPolicy(start_offset=HOUR, end_offset=DAY)
