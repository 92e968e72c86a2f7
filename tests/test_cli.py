"""End-to-end CLI tests of operator workflows. Each invocation reopens the warehouse."""

from __future__ import annotations

import pytest

from settlebook import cli
from settlebook.instants import DAY, HOUR, now
from settlebook.plans.privacy.erasure import ERASURE_AUDIT
from settlebook.plans.reports import served
from settlebook.plans.rollups.definitions import DAILY_SETTLEMENT, PAYER_SKETCHES
from settlebook.plans.versions.history import get_current_versions
from settlebook.tables import ACCOUNTS, JOB_RUNS, PAYMENT_VERSIONS, PAYMENTS
from tests.building import (
    NOON,
    make_account,
    make_input_df,
    line,
    payment,
    values,
    write_tables,
)

PENDING_PAYMENT = payment("pending", NOON - 2 * DAY, status="pending")
PAYMENT_ROWS = [
    payment("ancient", NOON - 200 * DAY),
    payment("old", NOON - 100 * DAY),
    payment("padded", type="PIX "),
    payment("drill", metadata='{"incident_demo": true}'),
    PENDING_PAYMENT,
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands each ``@name`` argument to ``--name=<tmp_path>/name``."""

    def run_command(command: str, *literal_args: str, status: int = 0) -> str:
        args = [
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        assert cli.main([*args, *literal_args]) == status
        return capsys.readouterr().out.strip()

    write_tables(
        tmp_path / "source", payments=PAYMENT_ROWS, accounts=[make_account("a1")]
    )
    return run_command


def test_builds_and_incrementally_updates_warehouse(run, warehouse, tmp_path):
    assert "dead_letters" in run("build @source @warehouse")
    new_payments = [payment("new", NOON + HOUR), payment("late", NOON - 3 * DAY)]
    lines = [line(1, PENDING_PAYMENT)]
    write_tables(
        tmp_path / "source",
        payments=PAYMENT_ROWS + new_payments,
        reconciliation_lines=lines,
    )
    assert run("sync @source @warehouse") == "1 rows read, 1 written, caught up"
    assert "missing" in run("repair @source @warehouse")
    assert "recovered" in run("replay-dead-letters @warehouse")
    assert get_current_versions(warehouse[PAYMENT_VERSIONS].rows()).count() == 7
    assert values(served.status_funnel(warehouse), "status", "tx_count") == [
        ("pending", 1),
        ("settled", 6),
    ]
    assert values(served.busiest_pairs(warehouse), "tx_count", "total_amount") == [
        (7, 70)
    ]

    run("load-recent @source @warehouse")
    run("refresh-rollups @warehouse")
    assert "|pending" in run("draw-sample @warehouse --rate 1")
    assert "match" in run("reconcile @source @warehouse --settle")
    assert run("delete-drill-payments @warehouse") == "1 days rewritten"
    payments_df = warehouse[PAYMENTS].rows()
    assert values(payments_df, "status") == ["settled"] * 6
    rollup_df = warehouse[DAILY_SETTLEMENT.spec].rows()
    assert values(rollup_df) == values(DAILY_SETTLEMENT.aggregate(payments_df))

    for report in (
        "monthly-volume",
        "busiest-pairs",
        "status-funnel",
        "realtime-volume",
    ):
        assert "|pix" in run(f"report {report} @warehouse")
    for report in (
        "top-institutions",
        "pix-success",
        "institution-health --institution 001",
    ):
        assert "|001" in run(f"report {report} @warehouse")
    for report in ("monthly-latency", "monthly-payers"):
        assert "|2025-08-01|001" in run(f"report {report} @warehouse")
    assert "prev_id" in run("report near-duplicates @warehouse")
    assert "source_holder" in run("report divergences @warehouse")
    assert run("report hourly-series @warehouse --hours 3").count("|2025-08-29") == 3
    statement = (
        "SELECT count(*) AS payments, count(DISTINCT time_bucket(INTERVAL 1 DAY, created_at)) "
        "AS days FROM latest_versions"
    )
    assert "|7|5|" in run("sql @warehouse --statement", statement).replace(" ", "")
    assert "fact_sync" in run("status @warehouse")
    assert "|payment_versions|" in run("report partition-sizes @warehouse")
    assert "|001" not in run("report dead-letters @warehouse")
    alerts_output = run("alerts @source @warehouse")
    assert "backup_source" in alerts_output and "zero_volume" in alerts_output
    tomorrow = (now() + DAY).isoformat()
    assert "backup_source" in run(f"watch @warehouse --until {tomorrow}")
    assert "backup_source" not in run(f"watch @warehouse --until {tomorrow}")


def test_erasure_persists_across_loads_and_restores_and_reports_remaining_copies(
    run, warehouse, tmp_path
):
    # The holder name is synthetic.
    account = make_account("a1", holder_name="Fulano", erasure_requested_at=NOON)
    rows = [payment(1, metadata='{"holder_name": "Fulano"}')]
    write_tables(tmp_path / "source", payments=rows, accounts=[account])
    run("build @source @warehouse")
    snapshot = run("backup @source @backups @warehouse --store-name source")
    export = run(
        f"export-day @warehouse --exports {tmp_path}/backups --day {NOON.date()}"
    )

    erase_output = run("erase @warehouse @backups")
    assert (
        snapshot in erase_output
        and export in erase_output
        and f"day={NOON.date()}" in erase_output
    )
    assert values(
        warehouse[ERASURE_AUDIT].rows(), "payments_scrubbed", "served_at"
    ) == [(1, None)]
    for command in (
        "load-recent @source @warehouse",
        f"restore @warehouse --snapshot {snapshot}",
        f"restore-day @warehouse --export {export}",
    ):
        run(command)
        assert "Fulano" not in str(
            [values(warehouse[spec].rows()) for spec in (ACCOUNTS, PAYMENTS)]
        )


def test_rollups_survive_raw_partition_expiry_and_sync_resumes_after_restore(
    run, warehouse, tmp_path
):
    def sum_tx_count(spec) -> int:
        return sum(values(warehouse[spec].rows(), "tx_count"))

    run("build @source @warehouse")
    warehouse[PAYER_SKETCHES.spec].drop()
    run("retain @warehouse")
    snapshot = run("backup @source @backups @warehouse --store-name analytics")
    write_tables(
        tmp_path / "source", payments=[*PAYMENT_ROWS, payment("new", NOON + HOUR)]
    )
    run("sync @source @warehouse")
    warehouse[DAILY_SETTLEMENT.spec].drop()

    run(f"restore @warehouse --snapshot {snapshot}")
    assert run("sync @source @warehouse") == "1 rows read, 1 written, caught up"
    assert values(served.busiest_pairs(warehouse), "tx_count") == [5]

    (tmp_path / "folder").mkdir()
    timestamps = [f"{NOON - days * DAY:%Y-%m-%dT%H:%M:%S}+00" for days in (100, 2)]
    lines = [
        f"1.00\tfailed\tpix\t001\t002\ta1\ta2\t{timestamp}\t\\N\n"
        for timestamp in timestamps
    ]
    (tmp_path / "folder" / "history.tsv").write_text("".join([*lines, "broken\n"]))
    assert run("load-files @folder @warehouse") == "2 payments added, 1 lines rejected"
    assert run("load-files @folder @warehouse") == "0 payments added, 0 lines rejected"
    run("refresh-range @warehouse --start 2024-01-01 --end 2026-01-01")
    assert (
        sum_tx_count(DAILY_SETTLEMENT.spec)
        == sum_tx_count(PAYER_SKETCHES.spec)
        == len(PAYMENT_ROWS) + 2
    )
    assert values(served.busiest_pairs(warehouse), "tx_count") == [7]


def test_compacts_purges_and_restores_old_partitions(run, warehouse):
    run("build @source @warehouse")
    snapshot = run("backup @source @backups @warehouse --store-name source")
    export = run(f"export-day @warehouse @exports --day {(NOON - 100 * DAY).date()}")
    assert run("compact @warehouse") == "2 days compacted, 3 months merged"
    assert "true" in run("purge @warehouse @backups --check-only")
    summary, *pending_cleanup = run("purge @warehouse @backups").splitlines()
    assert (
        summary == "1 days with 1 payments dropped"
        and "wait to be cleared" in pending_cleanup[0]
    )
    assert any(
        path.endswith(f"day={(NOON - 200 * DAY).date()}") for path in pending_cleanup
    )
    assert "1 partitions of payments expired" in run("retain @warehouse")
    assert f"day={(NOON - 200 * DAY).date()}" in run("unused-folders @warehouse")
    assert warehouse[PAYMENTS].rows().count() == 3
    run(f"restore-day @warehouse --export {export}")
    assert warehouse[PAYMENTS].rows().count() == 4
    run(f"restore @warehouse --snapshot {snapshot}")
    assert warehouse[PAYMENTS].rows().count() == 5


def test_stream_once_then_point_in_time_restore(spark, run, warehouse, tmp_path):
    versions_table = warehouse[PAYMENT_VERSIONS]
    for payment_id in ("first", "second"):
        batch_df = make_input_df(spark, "payments", [payment(payment_id)])
        batch_df.write.parquet(f"{tmp_path}/feeds/payments", mode="append")
        run("stream --job sync @feeds @warehouse --once")
        run("backup-increment @warehouse @backups")
    first_loaded_at = values(versions_table.rows(), "loaded_at")[0]
    run(f"restore-versions @backups @warehouse --point {first_loaded_at.isoformat()}")
    assert values(versions_table.rows(), "id") == ["first"]


def test_query_writes_output_and_refuses_to_overwrite_directory(spark, run, tmp_path):
    command = f"query volume-by-hour --data-dir {tmp_path}/source @output"
    run(command)
    run(command, status=1)
    assert values(spark.read.parquet(str(tmp_path / "output"))) == [(12, 5)]


def test_truncated_result_suggests_output_option(run, tmp_path, monkeypatch):
    command = f"query volume-by-weekday --data-dir {tmp_path}/source"
    assert "--output" not in run(command)
    monkeypatch.setattr(cli, "ROWS_SHOWN", 2)
    assert "--output" in run(command)


def test_report_fails_on_nonexistent_warehouse(run):
    run("report monthly-volume @warehouse", status=1)


def test_future_dated_payment_does_not_skew_purge_cutoff(spark, run, warehouse):
    ages_in_days = {"future": -9_000, "recent": 1, "old": 400}
    rows = [
        payment(payment_id, now() - age * DAY)
        for payment_id, age in ages_in_days.items()
    ]
    table = warehouse[PAYMENTS].replace(make_input_df(spark, "payments", rows))
    run("purge @warehouse @backups", status=1)
    run("purge @warehouse @backups --roll-up-first")
    assert values(table.rows(), "id") == ["future", "recent"]


def test_periodic_command_continues_after_failures(run, warehouse, monkeypatch):
    sleep_calls = []

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        run("refresh-institutions --source /no/such/folder @warehouse --every 300")
    assert sleep_calls == [300, 300]
    assert (
        values(warehouse[JOB_RUNS].rows(), "job", "status")
        == [("ref_sync", "error")] * 2
    )
