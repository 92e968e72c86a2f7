"""Compare every query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from settlebook.catalog import all_queries, sql_of
from tests.building import write_tables
from tests.comparing import assert_tables_equal, connect_duckdb
from tests.odd_tables import generate_edge_case_tables

QUERIES = all_queries()

# Columns with no single expected value, each mapped to an invariant that every row must satisfy.
# The error bounds of the approximate columns are checked in test_estimates.
NON_SQL_COLUMN_CHECKS = {
    "active_payers_estimate": {"payers": "payers BETWEEN 0 AND tx_count"},
    "backup_snapshot": {
        "checksum": "len(checksum) = 16",
        "size_bytes": "size_bytes > 0",
    },
    "compact_old_days": {
        "bytes_before": "bytes_before > 0",
        "bytes_after": "bytes_after > 0 AND (compacted OR bytes_after = bytes_before)",
    },
    "latency_sketch_rollup": {
        "p95_latency_s": "p95_latency_s <= p99_latency_s",
        "p99_latency_s": "p99_latency_s <= max_latency_s + 0.001",
    },
    "load_payment_files": {
        "id": "len(id) = 36 AND count(*) OVER (PARTITION BY id) = 1",
        "external_id": "external_id <> id AND count(*) OVER (PARTITION BY external_id) = 1",
    },
    "partition_sizes": {
        "file_count": "file_count > 0",
        "size_bytes": "size_bytes > 0",
        "table_bytes": "table_bytes = sum(size_bytes) OVER (PARTITION BY table_name)",
    },
    "reconcile_classify": {"reason": "(reason IS NULL) = (event_type = 'match')"},
    "refresh_institution_reference": {
        "synced_at": "synced_at = max(synced_at) OVER ()"
    },
    "rollup_daily_summary": {"p95_amount": "tx_count > 1 OR p95_amount = avg_amount"},
    "scrub_payment_metadata": {
        "metadata": "CASE WHEN changed THEN NOT json_exists(metadata, 'cpf') ELSE true END"
    },
    "stream_closed_hours": {
        "late_count": "late_count BETWEEN 0 AND if(closed, tx_count, 0)"
    },
    "stream_drop_redeliveries": dict.fromkeys(
        ("amount", "loaded_at"),
        "(id, created_at, version, status, amount, loaded_at) IN"
        " (SELECT (id, created_at, version, status, amount, loaded_at) FROM payment_versions)",
    ),
    "summary_top_institution_types": {"p95_amount": "p95_amount IS NOT NULL"},
    "sync_dead_letters": {
        "payload": "(payload ->> 'id') = id",
        "failed_at": "failed_at <= now()",
    },
}
# These return a fixed set of rows relative to the latest payment, so their reference SQL needs
# at least one payment.
QUERIES_REQUIRING_PAYMENTS = {"gapfill_48h", "recover_lost_day", "rollup_coverage"}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    """Map each selected test case to a future of its result and physical plans.

    Small jobs spend most of their time waiting, so they run in a thread pool. On the sample
    tables, the plans also cover each query's intermediate Parquet writes.
    """
    write_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)
    write_parquet = DataFrameWriter.parquet

    def get_physical_plan(df: DataFrame) -> str:
        return df._jdf.queryExecution().sparkPlan().toString()

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if write_plans.get() is not None:
            write_plans.get().append(get_physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    def run_query(dataset: str, name: str):
        write_plans.set([] if dataset == "sample" else None)
        df = QUERIES[name](spark, data_dirs[dataset])
        return df.toArrow(), "".join(
            [*(write_plans.get() or []), get_physical_plan(df)]
        )

    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(outcomes, data_dirs, tables, name):
    result, plan = outcomes[tables, name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    reference_sql = sql_of(QUERIES[name])
    if reference_sql and not (tables == "empty" and name in QUERIES_REQUIRING_PAYMENTS):
        conn = connect_duckdb(data_dirs[tables])
        column_checks = NON_SQL_COLUMN_CHECKS.get(name, {})
        assert_tables_equal(
            result, conn.sql(reference_sql).to_arrow_table(), column_checks
        )
        conn.register("found", result)
        for check in column_checks.values():
            assert set(conn.sql(f"SELECT {check} FROM found").fetchall()) <= {
                (True,)
            }, check


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == set(QUERIES)
