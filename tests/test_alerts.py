"""Tests for alert rule thresholds and the list of currently firing alerts."""

from __future__ import annotations

import math
from datetime import datetime

from settlebook.instants import DAY, HOUR, MINUTE, SECOND, TICK
from settlebook.plans.monitoring import watchdog
from settlebook.plans.monitoring.alerts import get_firing_alerts
from settlebook.plans.monitoring.queries import firing_alerts, lag_alert_episodes
from settlebook.sources.warehouse import Warehouse
from tests.building import (
    NOON,
    make_input_df,
    payment,
    records,
    values,
    version,
    write_tables,
)


def run(
    job: str, started_at: datetime, lag_seconds: float = 0.0, status: str = "ok"
) -> dict:
    return {
        "run_id": f"{job} {started_at}",
        "job": job,
        "started_at": started_at,
        "finished_at": started_at,
        "lag_seconds": lag_seconds,
        "status": status,
    }


BACKUP_RUNS = [
    run(f"backup_{store}", NOON) for store in ("source", "legacy", "analytics")
]
BASELINE_HOURLY_PAYMENTS = [payment(n, NOON - n * HOUR) for n in range(1, 7)]


def test_nan_lag_fires_alert_even_though_file_statistics_omit_nan(spark, tmp_path):
    runs = [run("fact_sync", NOON, math.nan), run("fact_sync", NOON + 5 * MINUTE)]
    (episode,) = records(
        lag_alert_episodes(spark, write_tables(tmp_path, job_runs=runs))
    )
    assert (episode["pending_at"], episode["ongoing"]) == (NOON, True)


def test_no_alerts_fire_just_below_thresholds(spark, tmp_path):
    lagging_runs = [
        run("fact_sync", NOON + TICK, 301),
        run("fact_sync", NOON + 5 * MINUTE),
    ]
    data_dir = write_tables(
        tmp_path,
        payments=[payment("waiting", NOON + 10 * MINUTE)],
        payment_versions=map(
            version, [*BASELINE_HOURLY_PAYMENTS[1:], payment("last", status="failed")]
        ),
        job_runs=[*BACKUP_RUNS, *lagging_runs],
    )
    assert firing_alerts(spark, data_dir).isEmpty()


def test_all_alerts_fire_just_above_thresholds(spark, tmp_path):
    lagging_runs = [run("fact_sync", NOON, 301), run("fact_sync", NOON + 5 * MINUTE)]
    data_dir = write_tables(
        tmp_path,
        payments=[payment("waiting", NOON + 10 * MINUTE + TICK)],
        payment_versions=map(
            version, [*BASELINE_HOURLY_PAYMENTS, payment("last", status="failed")]
        ),
        job_runs=[
            *BACKUP_RUNS,
            *lagging_runs,
            run("backup_legacy", NOON + MINUTE, status="error"),
        ],
    )
    assert values(firing_alerts(spark, data_dir)) == [
        ("backup", "backup_legacy", NOON + MINUTE),
        ("failure_rate", "001", NOON),
        ("lag", "fact_sync", NOON),
        ("zero_volume", "fact_sync", NOON),
    ]


def test_stalled_platform_fires_alerts_based_on_as_of_time(spark):
    payments_df = make_input_df(spark, "payments", [payment(1)])
    versions_df = make_input_df(spark, "payment_versions", [version(payment(1))])
    runs_df = make_input_df(
        spark, "job_runs", [run("fact_sync", NOON - HOUR, 999), *BACKUP_RUNS[:2]]
    )
    assert values(
        get_firing_alerts(payments_df, versions_df, runs_df, as_of=NOON + 400 * DAY)
    ) == [
        ("backup", "backup_analytics", NOON - HOUR),
        ("backup", "backup_legacy", NOON + DAY),
        ("backup", "backup_source", NOON + DAY),
        ("zero_volume", "fact_sync", NOON),
    ]


def test_watchdog_logs_same_episodes_for_single_and_incremental_runs(spark):
    load_times = [NOON, NOON + 10 * MINUTE + SECOND, NOON + 30 * MINUTE]
    versions_df = make_input_df(
        spark,
        "payment_versions",
        [version(payment(1), loaded_at) for loaded_at in load_times],
    )
    legacy_backup_runs = [
        run("backup_legacy", NOON + SECOND, status="error"),
        run("backup_legacy", NOON + HOUR),
    ]
    runs_df = make_input_df(spark, "job_runs", [*BACKUP_RUNS[:2], *legacy_backup_runs])
    monday = NOON + 3 * DAY
    for cutoffs in ([monday], [NOON + 20 * MINUTE, NOON + HOUR - TICK, NOON, monday]):
        warehouse = Warehouse.scratch(spark)
        for cutoff in cutoffs:
            watchdog.watch(versions_df, runs_df, warehouse.reopened(), cutoff)
        alert_log_df = warehouse[watchdog.ALERT_LOG].rows()
        assert values(watchdog.build_alert_episodes(alert_log_df).drop("severity")) == [
            ("backup", "backup_analytics", NOON, None),
            ("backup", "backup_legacy", NOON + MINUTE, NOON + HOUR),
            ("backup", "backup_legacy", NOON + DAY + HOUR + MINUTE, None),
            ("backup", "backup_source", NOON + DAY + MINUTE, None),
            ("zero_volume", "analytics", NOON + 21 * MINUTE, NOON + 30 * MINUTE),
            ("zero_volume", "analytics", NOON + 41 * MINUTE, NOON + 6 * HOUR),
            ("zero_volume", "analytics", monday - 4 * HOUR + 11 * MINUTE, None),
        ]
