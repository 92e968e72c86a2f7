"""Check that summary tables match the current payment versions after writes and failures."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from settlebook.instants import DAY, HOUR
from settlebook.plans.rollups.definitions import DAILY_SUMMARY, STATUS_FUNNEL
from settlebook.plans.rollups.readers import daily_figures, funnel_trend
from settlebook.plans.sync.dead_letters import replay_dead_letters
from settlebook.plans.sync.drain import sync_once
from settlebook.plans.sync.repair import repair
from settlebook.plans.sync.summaries import update_summaries, enable_summaries
from settlebook.plans.versions import store
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.warehouse import Warehouse, commit
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS
from tests.building import NOON, list_data_files, make_input_df, payment, values


def assert_summaries_are_exact(warehouse: Warehouse) -> None:
    current_df = get_current_versions(warehouse[PAYMENT_VERSIONS].rows())
    for rollup, finalize in (
        (DAILY_SUMMARY, daily_figures),
        (STATUS_FUNNEL, funnel_trend),
    ):
        assert values(finalize(warehouse[rollup.spec].rows())) == values(
            finalize(rollup.aggregate(current_df))
        )


def load(warehouse: Warehouse, *payments: dict):
    versions_df = store.to_versions(
        make_input_df(warehouse.spark, "payments", payments)
    )
    return store.build_versions_write(warehouse[PAYMENT_VERSIONS], versions_df)


def test_summaries_stay_exact_after_sync_repair_and_replay(spark, warehouse):
    enable_summaries(warehouse)
    unchanged_payment = payment("untouched", NOON - 300 * DAY)
    old_timestamp = NOON - 100 * DAY
    rows = [
        unchanged_payment,
        payment("settles", status="pending"),
        payment("corrected", old_timestamp),
    ]
    sync_once(make_input_df(spark, "payments", rows), warehouse)
    initial_files = list_data_files(
        warehouse[DAILY_SUMMARY.spec],
        unchanged_payment["created_at"].date().replace(day=1),
    )

    rows = [
        unchanged_payment,
        payment("settles"),
        payment("new", NOON + HOUR),
        payment("corrected", old_timestamp, "7.00", type="ted"),
        payment("late and padded", old_timestamp, type=" PIX"),
    ]
    source_df = make_input_df(spark, "payments", rows)
    for write_fn in (
        sync_once,
        repair,
        lambda _, warehouse: replay_dead_letters(warehouse),
    ):
        write_fn(source_df, warehouse.reopened())
        assert_summaries_are_exact(warehouse)
    assert get_current_versions(warehouse[PAYMENT_VERSIONS].rows()).count() == len(rows)
    assert (
        repair(source_df, warehouse).isEmpty()
        and warehouse[DEAD_LETTERS].rows().isEmpty()
    )
    month = unchanged_payment["created_at"].date().replace(day=1)
    assert list_data_files(warehouse[DAILY_SUMMARY.spec], month) == initial_files


def test_failure_between_rollup_commits_does_not_double_count(warehouse, monkeypatch):
    enable_summaries(warehouse)
    commit(load(warehouse, payment(1, status="pending")))
    monkeypatch.setattr(
        warehouse[STATUS_FUNNEL.spec], "publish", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        update_summaries(warehouse)
    commit(load(warehouse, payment(1), payment(2)))
    update_summaries(warehouse.reopened())
    assert_summaries_are_exact(warehouse)


def test_summaries_include_loads_committed_out_of_order(warehouse):
    enable_summaries(warehouse)
    delayed_write = load(warehouse, payment(1, status="pending"), payment(2))
    for write in (load(warehouse, payment(1)), delayed_write):
        commit(write)
        update_summaries(warehouse)
    assert_summaries_are_exact(warehouse)


def test_rollups_are_rebuilt_when_behind_retained_load_history(warehouse, monkeypatch):
    monkeypatch.setattr(store, "LOADS_NOTED", 2)
    enable_summaries(warehouse)
    for payment_id in range(2):
        commit(load(warehouse, payment(payment_id)))
    update_summaries(warehouse)
    assert_summaries_are_exact(warehouse)
