"""Tests for incremental sync across runs, covering source changes, failures and repairs."""

from __future__ import annotations

import json

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from settlebook.errors import VerificationError
from settlebook.instants import DAY, HOUR, SECOND, TICK, now
from settlebook.model import PAYMENT_CORE
from settlebook.plans.sync import drain
from settlebook.plans.sync.dead_letters import (
    parse_payload,
    replay_dead_letters,
    to_dead_letters,
)
from settlebook.plans.sync.drain import catch_up, has_converged, sync_once
from settlebook.plans.sync.institutions import INSTITUTION_LOOKUP, refresh_institutions
from settlebook.plans.sync.repair import repair_recent
from settlebook.plans.sync.watermarks import (
    INSERT_PASS,
    MUTATE_PASS,
    get_latest_watermarks,
)
from settlebook.plans.versions.history import get_current_versions
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import DEAD_LETTERS, JOB_RUNS, PAYMENT_VERSIONS, SYNC_WATERMARKS
from tests.building import (
    NOON,
    list_data_files,
    make_input_df,
    payment,
    records,
    values,
    version,
)
from tests.odd_tables import MAX_AMOUNT, generate_edge_case_tables


def get_current_statuses(warehouse: Warehouse) -> dict[str, str]:
    return dict(
        values(get_current_versions(warehouse[PAYMENT_VERSIONS].rows()), "id", "status")
    )


def get_run_log(warehouse: Warehouse) -> list[tuple]:
    runs = values(
        warehouse[JOB_RUNS].rows(), "started_at", "status", "rows_read", "rows_written"
    )
    return [run[1:] for run in runs]


def test_sync_loads_new_payments_and_settlements_then_is_noop(spark, warehouse):
    settled_at = NOON + 2 * SECOND
    rows = [payment("m"), payment("z", status="pending"), payment("bad", amount=0)]
    sync_once(make_input_df(spark, "payments", rows), warehouse)
    watermarks = get_latest_watermarks(warehouse[SYNC_WATERMARKS].rows())
    assert watermarks[INSERT_PASS].last_value == NOON + TICK
    assert (watermarks[MUTATE_PASS].last_value, watermarks[MUTATE_PASS].last_id) == (
        settled_at,
        "m",
    )
    initial_files = list_data_files(warehouse[PAYMENT_VERSIONS])

    rows[1:2] = [payment("z", settled_at=settled_at), payment("new", NOON + TICK)]
    source_df = make_input_df(spark, "payments", rows)
    assert not has_converged(source_df, warehouse[PAYMENT_VERSIONS])
    sync_once(source_df, warehouse)
    assert sync_once(source_df, warehouse).lag_seconds == 0

    assert has_converged(source_df, warehouse[PAYMENT_VERSIONS])
    assert get_current_statuses(warehouse) == {
        "m": "settled",
        "new": "settled",
        "z": "settled",
    }
    assert get_run_log(warehouse) == [("ok", 3, 2), ("ok", 2, 2), ("ok", 0, 0)]
    assert values(warehouse[DEAD_LETTERS].rows(), "id", "error") == [("bad", "amount")]
    assert initial_files < list_data_files(warehouse[PAYMENT_VERSIONS])


def test_future_dated_payments_sync_once_without_skipping_later_changes(
    spark, warehouse
):
    far_future = NOON.replace(year=2099)
    future_rows = [
        payment("ahead", far_future),
        payment("bad", far_future, 0),
        payment("settles ahead", settled_at=far_future),
    ]
    initial_rows = [*future_rows, payment("first", status="pending")]
    catch_up(make_input_df(spark, "payments", initial_rows), warehouse, now())
    updated_rows = [*future_rows, payment("first"), payment("next", NOON + HOUR)]
    catch_up(make_input_df(spark, "payments", updated_rows), warehouse, now())
    assert get_current_statuses(warehouse) == dict.fromkeys(
        ["ahead", "settles ahead", "first", "next"], "settled"
    )
    assert warehouse[PAYMENT_VERSIONS].rows().count() == 5
    assert values(warehouse[DEAD_LETTERS].rows(), "id") == ["bad"]


def test_target_behind_watermarks_fails_until_watermarks_are_rewound(spark, warehouse):
    source_df = make_input_df(
        spark, "payments", [payment(1), payment(2, NOON + 9 * DAY)]
    )
    sync_once(source_df, warehouse)
    warehouse[PAYMENT_VERSIONS].drop(warehouse[PAYMENT_VERSIONS].partitions()[-1:])
    with pytest.raises(VerificationError, match="still behind"):
        catch_up(source_df, warehouse)
    drain.rewind_watermarks(warehouse, now())
    catch_up(source_df, warehouse)
    assert get_current_statuses(warehouse) == {"1": "settled", "2": "settled"}


def test_sync_captures_first_settlement(spark, warehouse):
    sync_once(
        make_input_df(spark, "payments", [payment(1, status="pending")]), warehouse
    )
    sync_once(make_input_df(spark, "payments", [payment(1)]), warehouse)
    assert get_current_statuses(warehouse) == {"1": "settled"}


@pytest.mark.parametrize("failing_step", ["write_batch", "commit_marks"])
def test_sync_recovers_after_failed_run(spark, warehouse, monkeypatch, failing_step):
    def fail(*_):
        raise OSError("made to fail")

    source_df = make_input_df(
        spark, "payments", [payment(1), payment(2, status="failed")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(drain, failing_step, fail)
        sync_once(source_df, warehouse)
    assert warehouse[SYNC_WATERMARKS].rows().isEmpty()

    sync_once(source_df, Warehouse(spark, warehouse.folder.path))
    assert get_current_statuses(warehouse) == {"1": "settled", "2": "failed"}
    assert get_run_log(warehouse) == [("error", 0, 0), ("ok", 2, 2)]


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    source_df = make_input_df(
        spark, "payments", [payment(n, amount=n % 10) for n in range(100)]
    ).coalesce(2)
    sync_once(source_df.mapInArrow(fail_first_attempt, source_df.schema), warehouse)
    stored_ids = [
        values(warehouse[spec].rows(), "id")
        for spec in (PAYMENT_VERSIONS, DEAD_LETTERS)
    ]
    assert sorted(stored_ids[0] + stored_ids[1]) == values(source_df, "id")
    assert get_run_log(warehouse) == [("ok", 100, 90)]


def test_dead_letter_payload_round_trips_payment(spark):
    rows = [
        payment(
            '"é\n',
            NOON + TICK,
            "-" + MAX_AMOUNT,
            source_account_id=None,
            settled_at=None,
        ),
        {**payment("undated"), "created_at": None},
    ]
    source_df = make_input_df(spark, "payments", rows)
    dead_letters_df = to_dead_letters(source_df)
    parsed_df = dead_letters_df.select(parse_payload().alias("payment")).select(
        "payment.*"
    )
    assert values(parsed_df) == values(source_df.drop("metadata"))
    assert values(dead_letters_df, "error") == ["amount", "created_at"]
    assert all(
        list(json.loads(payload)) == PAYMENT_CORE.names
        for payload in values(dead_letters_df, "payload")
    )


def test_replay_recovers_fixable_dead_letters_and_counts_retries(spark, warehouse):
    rows = [payment("padded", status=" FAILED "), payment("hopeless", type="Cheque")]
    for _ in range(2):
        warehouse[DEAD_LETTERS].append(
            to_dead_letters(make_input_df(spark, "payments", rows))
        )
    replay_dead_letters(warehouse)
    replay_dead_letters(warehouse)
    assert values(warehouse[PAYMENT_VERSIONS].rows(), "id", "status") == [
        ("padded", "failed")
    ]
    (dead_letter,) = records(warehouse[DEAD_LETTERS].rows())
    assert (dead_letter["id"], dead_letter["retries"], dead_letter["error"]) == (
        "hopeless",
        2,
        "type",
    )
    assert json.loads(dead_letter["payload"])["type"] == "Cheque"


def test_repair_supersedes_higher_version_and_future_load_time(spark, warehouse):
    reverted_payment = payment("undone", status="failed")
    late_payment = payment("late", NOON - DAY)
    source_df = make_input_df(
        spark,
        "payments",
        [reverted_payment, late_payment, payment("older", NOON - DAY - TICK)],
    )
    stored_versions = [
        version(
            reverted_payment,
            NOON.replace(year=2200),
            status="settled",
            settled_at=NOON + HOUR,
        ),
        version(payment("only here")),
    ]
    warehouse[PAYMENT_VERSIONS].replace(
        make_input_df(spark, "payment_versions", stored_versions)
    )
    repairs_df = repair_recent(source_df, warehouse, DAY)
    assert values(repairs_df, "id", "reason") == [
        ("late", "missing"),
        ("undone", "stale"),
    ]
    assert get_current_statuses(warehouse) == {
        "late": "settled",
        "only here": "settled",
        "undone": "failed",
    }
    assert repair_recent(source_df, warehouse, DAY).isEmpty()


def test_institution_lookup_is_replaced_atomically(spark, warehouse):
    institutions_df = make_input_df(
        spark, "institutions", generate_edge_case_tables()["institutions"]
    )
    refresh_institutions(institutions_df, warehouse)
    refresh_institutions(
        institutions_df.filter(col("institution_code") == "002"), warehouse
    )
    with pytest.raises(KeyError):
        refresh_institutions(institutions_df.drop("active"), warehouse)
    for lookup_df in (
        spark.table("institution_lookup"),
        warehouse[INSTITUTION_LOOKUP].rows(),
    ):
        assert values(lookup_df, "institution_code", "active") == [("002", 0)]
    assert get_run_log(warehouse) == [("ok", 5, 5), ("ok", 1, 1), ("error", 0, 0)]
