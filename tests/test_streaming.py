"""Tests for streaming jobs with out-of-order data and mid-batch failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from settlebook.errors import VerificationError
from settlebook.instants import DAY, HOUR, SECOND
from settlebook.model import SCHEMAS
from settlebook.plans.sync.summaries import enable_summaries
from settlebook.sources import gathering
from settlebook.sources.feeds import Feed
from settlebook.sources.folders import create_scratch_folder
from settlebook.sources.inputs import read_table
from settlebook.sources.warehouse import Warehouse, TableWrite
from settlebook.streaming import queries, versions, windows
from settlebook.streaming.service import MicroBatch, StreamJob
from settlebook.streaming.sync import CONTINUOUS_SYNC
from settlebook.tables import JOB_RUNS, PAYMENT_VERSIONS
from tests.building import NOON, make_input_df, payment, values, version, write_tables
from tests.comparing import connect_duckdb
from tests.odd_tables import generate_edge_case_tables
from tests.test_summaries import assert_summaries_are_exact

LOSSLESS_QUERIES = [
    queries.sync_continuous,
    queries.stream_hourly_volume,
    queries.stream_closed_hours,
    queries.stream_funnel_states,
    queries.stream_pix_success,
    queries.stream_drop_redeliveries,
    queries.stream_upsert_current,
    queries.stream_near_duplicates,
    queries.stream_intraday_reconciliation,
]
# Columns whose values depend on arrival order.
ORDER_DEPENDENT_COLUMNS = {
    queries.stream_drop_redeliveries: ["amount", "loaded_at"],
    queries.stream_closed_hours: ["late_count"],
}


class FailingMicroBatch(MicroBatch):
    """A micro-batch that fails after its first write (batch 1) or all writes (other batches)."""

    def commit(self, *writes: TableWrite) -> None:
        super().commit(*(writes[:1] if self.number == 1 else writes))
        raise InterruptedError("made to stop")


def with_injected_failures(job: StreamJob) -> StreamJob:
    return replace(job, step=lambda batch: job.step(FailingMicroBatch(**vars(batch))))


def rough_replay(job: StreamJob, spark, data_dir: str) -> Warehouse:
    """Replay rows out of order, injecting one failure into each batch after the first."""
    warehouse_path = Warehouse.scratch(spark).folder.path
    feeds = {
        name: Feed(create_scratch_folder(spark, name), SCHEMAS[name])
        for name in job.inputs
    }
    for batch_id in range(3):
        for name, feed in feeds.items():
            df = read_table(spark, data_dir, name)
            feed.deliver(
                df.filter(pmod(F.hash("_metadata.row_index"), lit(3)) == batch_id)
            )
        streams = [feed.stream() for feed in feeds.values()]
        if batch_id:
            with pytest.raises(StreamingQueryException, match="made to stop"):
                with_injected_failures(job).drain(
                    Warehouse(spark, warehouse_path), *streams
                )
        job.drain(Warehouse(spark, warehouse_path), *streams)
    return Warehouse(spark, warehouse_path)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def rough_results(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(queries, "replay", rough_replay)
        return {query: pool.submit(query, spark, odd_dir) for query in LOSSLESS_QUERIES}


def deliver(job: StreamJob, warehouse: Warehouse, *batches: list[dict]) -> None:
    (input_name,) = job.inputs
    feed = Feed(warehouse.folder / "feed", SCHEMAS[input_name])
    for rows in batches:
        feed.deliver(make_input_df(warehouse.spark, input_name, rows))
        job.drain(warehouse, feed.stream())


def test_continuous_sync_processes_new_files_while_polling(spark, warehouse, backups):
    feed = Feed(backups, SCHEMAS["payments"])
    feed.deliver(make_input_df(spark, "payments", [payment(1), payment(2, amount=0)]))
    streaming_query = CONTINUOUS_SYNC.start(warehouse, feed.stream(), poll=SECOND / 5)
    try:
        streaming_query.processAllAvailable()
        feed.deliver(make_input_df(spark, "payments", [payment(3)]).coalesce(1))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert values(warehouse[PAYMENT_VERSIONS].rows(), "id") == ["1", "3"]
    assert values(warehouse[JOB_RUNS].rows(), "rows_read", "rows_written") == [
        (1, 1),
        (2, 1),
    ]


def test_lost_checkpoint_raises_instead_of_being_treated_as_replay(spark, warehouse):
    df = make_input_df(spark, "payment_versions", [version(payment(1))])
    write = TableWrite(warehouse[PAYMENT_VERSIONS], df)
    MicroBatch("job", 5, df, warehouse).commit(write)
    with pytest.raises(VerificationError, match="ahead"):
        MicroBatch("job", 0, df, warehouse).commit(write)


def test_backlog_is_reported_as_lag_and_every_batch_updates_summaries(
    spark, warehouse, tmp_path
):
    enable_summaries(warehouse)
    feed = Feed(warehouse.folder / "landing zone", SCHEMAS["payments"])
    for rows in ([payment(1, status="pending")], [payment(1), payment(2, NOON + HOUR)]):
        feed.deliver(make_input_df(spark, "payments", rows).coalesce(1))
    CONTINUOUS_SYNC.drain(warehouse, feed.stream(batch_bytes=1))
    assert values(warehouse[JOB_RUNS].rows(), "rows_read", "lag_seconds") == [
        (1, 3_600),
        (2, 0),
    ]
    assert_summaries_are_exact(warehouse)


def test_small_batches_are_compacted_into_few_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr(gathering, "FAN_IN", 3)
    table = warehouse[versions.PAYMENT_CHANGES]
    for batch_id in range(10):
        df = make_input_df(spark, "payment_versions", [version(payment(batch_id))])
        MicroBatch("job", batch_id, df, warehouse).commit(TableWrite(table, df))
        assert len(table.extent().folders) <= 4
    assert (table.rows().count(), len(table.extent().folders)) == (10, 2)


def test_hourly_window_accepts_late_payments_until_closed_then_stores_them_separately(
    warehouse,
):
    far_future = NOON.replace(year=2099)
    deliver(
        windows.PUBLISH_CLOSED_HOURS,
        warehouse,
        [
            payment("on time"),
            payment("next day", NOON + DAY),
            payment("impossible", far_future),
        ],
        [payment("late"), payment("closing", NOON + 3 * DAY + HOUR)],
        [payment("too late")],
    )
    assert values(warehouse[windows.CLOSED_HOURS].rows(), "bucket", "tx_count") == [
        (NOON, 2)
    ]
    assert values(warehouse[windows.LATE_PAYMENTS].rows(), "id") == ["too late"]
    assert values(
        windows.read_all_hours(warehouse), "bucket", "closed", "tx_count", "late_count"
    ) == [
        (NOON, True, 3, 1),
        (NOON + DAY, False, 1, 0),
        (NOON + 3 * DAY + HOUR, False, 1, 0),
        (far_future, False, 1, 0),
    ]


def test_stateful_job_resumes_after_replaying_committed_batch(warehouse):
    job = windows.PUBLISH_CLOSED_HOURS
    with pytest.raises(StreamingQueryException, match="made to stop"):
        deliver(with_injected_failures(job), warehouse, [payment("first")])
    deliver(job, warehouse, [payment("second"), payment("closing", NOON + 4 * DAY)])
    assert values(warehouse[windows.CLOSED_HOURS].rows(), "bucket", "tx_count") == [
        (NOON, 2)
    ]


def test_deduplication_state_survives_batch_replay_and_long_delay(warehouse):
    job = versions.DROP_REDELIVERIES
    redelivered_at = NOON + 400 * DAY
    with pytest.raises(StreamingQueryException, match="made to stop"):
        deliver(with_injected_failures(job), warehouse, [version(payment(1))] * 2)
    deliver(
        job,
        warehouse,
        [
            version(payment(1), redelivered_at),
            version(payment(1), redelivered_at, status="reversed"),
        ],
    )
    assert values(warehouse[versions.PAYMENT_CHANGES].rows(), "status") == [
        "reversed",
        "settled",
    ]
