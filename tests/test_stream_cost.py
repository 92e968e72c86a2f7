"""Check that micro-batch I/O stays roughly constant as the day's row count grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from settlebook.functions.text import deterministic_uuid
from settlebook.instants import SECOND, midnight
from settlebook.model import SCHEMAS
from settlebook.session import using
from settlebook.sources.feeds import Feed
from settlebook.sources.warehouse import Warehouse
from settlebook.streaming import duplicates, reconciliation, rollups, versions
from settlebook.streaming.service import StreamJob
from tests.building import NOON, line, payment, version

JOBS = [
    versions.DROP_REDELIVERIES,
    versions.UPSERT_CURRENT,
    rollups.LIVE_PIX_SUCCESS,
    duplicates.FLAG_DUPLICATES,
    reconciliation.INTRADAY_RECONCILIATION,
]
# Small Parquet pages simulate large tables. Vectored I/O is disabled because Hadoop's filesystem
# statistics only count non-vectored reads.
IO_MEASUREMENT_SETTINGS = {
    "parquet.page.row.count.limit": "500",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def generate_input_df(
    spark, table_name: str, num_rows: int, start_second: int, duration_seconds: int
) -> DataFrame:
    """Generate input rows for `num_rows` payments, evenly spaced over an interval of one day."""
    start = midnight(NOON.date()).timestamp() + start_second
    event_time = timestamp_seconds(start + col("id") * duration_seconds / num_rows)
    payment_id = deterministic_uuid(col("id"), lit(start_second))
    defaults = {**line("", payment("")), **version(payment(""))}
    columns = {
        f.name: lit(defaults.get(f.name)).cast(f.dataType) for f in SCHEMAS[table_name]
    }
    for column in columns.keys() & {
        "created_at",
        "transaction_created_at",
        "reconciled_at",
    }:
        columns[column] = event_time
    columns.update(dict.fromkeys(columns.keys() & {"id", "transaction_id"}, payment_id))
    return spark.range(num_rows, numPartitions=1).select(
        *(c.alias(n) for n, c in columns.items())
    )


def measure_batch_io_bytes(spark, job: StreamJob, num_existing_rows: int) -> int:
    def get_total_io_bytes() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)

    def deliver_batch(*batch_args: int) -> None:
        for name, feed in feeds.items():
            feed.deliver(generate_input_df(spark, name, *batch_args))

    warehouse = Warehouse.scratch(spark)
    feeds = {
        name: Feed(warehouse.folder / f"_{name}", SCHEMAS[name]) for name in job.inputs
    }
    deliver_batch(num_existing_rows, 0, 80_000)
    streaming_query = job.start(
        warehouse, *(feed.stream() for feed in feeds.values()), poll=SECOND / 2
    )
    try:
        streaming_query.processAllAvailable()
        bytes_before = get_total_io_bytes()
        deliver_batch(200, 79_990, 20)
        streaming_query.processAllAvailable()
        return get_total_io_bytes() - bytes_before
    finally:
        streaming_query.stop()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_batch_io_stays_roughly_constant_with_10x_daily_volume(spark, job):
    with using(spark, {**IO_MEASUREMENT_SETTINGS, "spark.sql.shuffle.partitions": "1"}):
        baseline_bytes, scaled_bytes = (
            measure_batch_io_bytes(spark, job, num_rows)
            for num_rows in (10_000, 100_000)
        )
    assert scaled_bytes < 2 * baseline_bytes
