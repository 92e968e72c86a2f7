"""Backfill payments of any age into every layer of an existing warehouse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from settlebook.model import PAYMENT_KEY
from settlebook.plans.ingest.files import (
    SOURCE_LINE_KEY,
    REJECTED_LINES,
    get_accepted_payments,
    parse_lines,
    get_rejected_lines,
)
from settlebook.plans.rollups.refresh import (
    get_first_raw_day,
    get_maintained_fact_rollups,
    refresh_days,
)
from settlebook.plans.sync.repair import repair
from settlebook.session import map_concurrently, run_concurrently
from settlebook.sources.folders import materialize
from settlebook.sources.warehouse import TableSnapshot, Warehouse, TableWrite, commit
from settlebook.tables import PAYMENTS


class BackfillResult(NamedTuple):
    """The accepted payments, with counts of newly inserted rows and newly quarantined lines."""

    payments: DataFrame
    added: int
    rejected: int


def backfill(lines: DataFrame, warehouse: Warehouse) -> BackfillResult:
    """Load (file_name, line_no, line) rows into the fact table, its rollups and its synced copy.

    Invalid lines are quarantined. Watermarks are ignored and left unchanged. The load is
    idempotent: rerunning it on the same files adds no duplicates and completes an interrupted run.
    """
    parsed = parse_lines(lines)
    quarantine = warehouse[REJECTED_LINES]
    payments = materialize(
        get_accepted_payments(parsed).select(PAYMENTS.schema.names), "file-payments"
    )
    new_rejects = get_rejected_lines(parsed).join(
        quarantine.rows(), list(SOURCE_LINE_KEY), "left_anti"
    )
    added_count, rejected_count, _ = run_concurrently(
        warehouse.spark,
        lambda: append_payments(payments, warehouse).rows().count(),
        lambda: quarantine.append(new_rejects).rows().count(),
        lambda: repair(payments, warehouse),
    )
    return BackfillResult(payments, added_count, rejected_count)


def append_payments(payments: DataFrame, warehouse: Warehouse) -> TableSnapshot:
    """Append missing payments to the fact table, refresh their rollups and return the new rows.

    Rollups cannot be recomputed for a day whose raw data has expired. Partial aggregates of the
    new payments are appended instead, since a day's rollup rows are merged on read.
    """
    fact_table = warehouse[PAYMENTS]
    rollups = get_maintained_fact_rollups(warehouse)
    days, first_raw_day = fact_table.partitions_of(payments), get_first_raw_day(
        fact_table
    )
    added = fact_table.append(
        payments.join(fact_table.rows(days), list(PAYMENT_KEY), "left_anti")
    )
    if (expired := added.only(day for day in days if day < first_raw_day)).folders:
        commit(
            *(
                TableWrite(warehouse[r.spec], r.aggregate(expired.rows()))
                for r in rollups
            )
        )
    days = [day for day in days if day >= first_raw_day]
    fact_df = fact_table.read(days)
    map_concurrently(
        warehouse.spark, lambda r: refresh_days(warehouse, r, fact_df, days), rollups
    )
    return added
