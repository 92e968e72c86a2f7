"""Tests for report parameters and for the scans and shuffles in report query plans."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from settlebook.instants import DAY, HOUR, MINUTE
from settlebook.operators.ranges import filter_time_range
from settlebook.plans.reconciliation.closing import find_largest_divergences
from settlebook.plans.reports import live, queries
from settlebook.plans.rollups.definitions import hourly_volume
from settlebook.plans.versions.history import get_current_versions
from settlebook.tables import PAYMENT_VERSIONS
from tests.building import NOON, make_input_df, line, payment, values, version


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "minutes"),
    [
        (queries.realtime_volume, 0),
        (queries.realtime_volume, 1_441),
        (queries.institution_health, 0),
        (queries.institution_health, 10_081),
    ],
)
def test_rejects_out_of_range_windows(spark, sample, query, minutes):
    with pytest.raises(ValueError, match="minutes"):
        query(spark, sample, minutes)


def test_window_start_is_exclusive(spark):
    rows = [version(payment(n, NOON - n * MINUTE)) for n in range(4)]
    assert values(
        live.get_recent_volume(make_input_df(spark, "payment_versions", rows), 2),
        "tx_count",
    ) == [2]


@pytest.mark.parametrize(
    ("query", "code"),
    [
        (queries.institution_health, "source_institution"),
        (queries.active_accounts_report, "institution_code"),
        (queries.accounts_over_limit, "institution_code"),
    ],
)
def test_institution_filter_returns_only_matching_rows(spark, sample, query, code):
    unfiltered_df = query(spark, sample)
    institution = values(unfiltered_df, code)[0]
    expected = values(unfiltered_df.filter(unfiltered_df[code] == institution))
    assert values(query(spark, sample, institution=institution)) == expected
    assert query(spark, sample, institution="nobody").isEmpty()


def test_unmatched_lines_do_not_displace_largest_divergences(spark):
    unmatched_lines = [
        line(f"stray {n}", payment("unknown", amount=1_000), 0) for n in range(30)
    ]
    lines_df = make_input_df(
        spark, "reconciliation_lines", [*unmatched_lines, line("real", payment(1), 9)]
    )
    other_tables = {"payments": [payment(1)], "accounts": [], "institutions": []}
    result_df = find_largest_divergences(
        lines_df,
        *(make_input_df(spark, *table) for table in other_tables.items()),
        top=2,
    )
    assert values(result_df, "line_id", "difference") == [("real", -1)]


def test_success_report_scans_once_with_filter_pushdown_and_column_pruning(
    spark, sample
):
    plan = get_query_plan(queries.pix_success_vs_yesterday(spark, sample))
    assert plan.count("payment_versions.parquet") == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)
    assert "external_id" not in plan


def test_versions_are_partially_deduplicated_before_shuffle(spark, sample):
    plan = get_query_plan(queries.pix_top_institutions(spark, sample))
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)


def test_time_range_filter_on_current_versions_prunes_partitions(spark, warehouse):
    rows = [version(payment(n, NOON - 40 * n * DAY)) for n in range(2)]
    table = warehouse[PAYMENT_VERSIONS].replace(
        make_input_df(spark, "payment_versions", rows)
    )
    plan = get_query_plan(
        hourly_volume(
            filter_time_range(get_current_versions(table.read()), NOON, NOON + HOUR)
        )
    )
    assert re.search(r"PartitionFilters: .*month#\d+ >= 2025-08-01", plan)
