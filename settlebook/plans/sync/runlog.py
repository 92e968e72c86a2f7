"""The job run log, which the monitoring reports read."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from settlebook.instants import now
from settlebook.sources.gathering import compact_small_writes
from settlebook.sources.inputs import create_literal_df
from settlebook.sources.warehouse import Warehouse
from settlebook.tables import JOB_RUNS

log = logging.getLogger(__name__)

FACT_SYNC = "fact_sync"
REF_SYNC = "ref_sync"
REPAIR = "repair"
REPLAY = "dead_letter_replay"


@dataclass
class Run:
    """Metrics and error details for a single job run."""

    job: str
    rows_read: int = 0
    rows_written: int = 0
    lag_seconds: float = 0.0
    error: str = ""
    started_at: datetime = field(default_factory=now)

    def record(self, spark: SparkSession) -> DataFrame:
        """Build the run log row for this run, using the current time as `finished_at`."""
        finished_at = now()
        values = {
            **vars(self),
            "run_id": str(uuid.uuid4()),
            "finished_at": finished_at,
            "duration_ms": (finished_at - self.started_at) // timedelta(milliseconds=1),
            "status": "error" if self.error else "ok",
        }
        return create_literal_df(
            spark, [[values[n] for n in JOB_RUNS.schema.names]], JOB_RUNS.schema
        )


@contextmanager
def logged_run(warehouse: Warehouse, job: str) -> Iterator[Run]:
    """Record the enclosed run in the run log. Failures are recorded and re-raised."""
    with logged_failure(warehouse, job) as run:
        yield run
    warehouse[JOB_RUNS].append(run.record(warehouse.spark))
    compact_small_writes(warehouse[JOB_RUNS])
    log.info("%s read %d rows and wrote %d", job, run.rows_read, run.rows_written)


@contextmanager
def logged_failure(warehouse: Warehouse, job: str) -> Iterator[Run]:
    """Like `logged_run`, but record only failures, for jobs that log their own successful runs."""
    run = Run(job)
    try:
        yield run
    except Exception as error:
        failed_run = Run(
            job, error=f"{type(error).__name__}: {error}", started_at=run.started_at
        )
        warehouse[JOB_RUNS].append(failed_run.record(warehouse.spark))
        raise
