"""Compare reports on small datasets with hand-calculated expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from settlebook.instants import DAY, HOUR, TICK
from settlebook.plans.fraud.queries import account_limit_breaches
from settlebook.plans.reconciliation.queries import reconciliation_daily_close
from settlebook.plans.reports.queries import (
    monthly_fees,
    pix_success_vs_yesterday,
    settlement_window_breaches,
    top_institutions,
)
from tests.building import (
    NOON,
    make_account,
    line,
    payment,
    values,
    version,
    write_tables,
)

AUGUST, JULY = date(2025, 8, 1), date(2025, 7, 1)


def test_monthly_fees_apply_flat_and_percentage_rates_and_partner_shares(
    spark, tmp_path
):
    fee_schedule = '{"pix": 0.25, "ted": "4", "card_pct": 0.02}'
    partner_shares = [("active", "0.1"), ("active", "0.3"), ("terminated", "0.5")]
    data_dir = write_tables(
        tmp_path,
        institutions=[{"institution_code": "001", "fee_schedule": fee_schedule}],
        institution_partners=[
            {
                "institution_code": "001",
                "contract_status": status,
                "fee_share": Decimal(share),
            }
            for status, share in partner_shares
        ],
        payments=[
            payment(1),
            payment(2, amount="30.00"),
            payment(3, NOON - 30 * DAY),
            payment(4, amount="250.00", type="card"),
            payment(5, type="ted"),
            payment("failed", status="failed"),
            payment("free", amount="0.00"),
            payment("stranger", source_institution="999"),
        ],
    )
    assert values(monthly_fees(spark, data_dir)) == [
        (JULY, "001", "pix", 1, 10, 0.25, pytest.approx(0.1)),
        (AUGUST, "001", "card", 1, 250, 5.0, pytest.approx(2.0)),
        (AUGUST, "001", "pix", 2, 40, 0.5, pytest.approx(0.2)),
        (AUGUST, "001", "ted", 1, 10, None, None),
    ]


def test_settlement_window_ends_at_last_microsecond_of_due_date(spark, tmp_path):
    created_at = NOON - 5 * DAY
    deadline = created_at + DAY + 12 * HOUR
    windows = {"001": "D+1", "002": "D+0", "003": "whenever"}
    data_dir = write_tables(
        tmp_path,
        institutions=[
            {"institution_code": c, "settlement_window": w} for c, w in windows.items()
        ],
        payments=[
            payment("newest"),
            payment("at once", created_at),
            payment("just in time", created_at, settled_at=deadline - TICK),
            payment("just late", created_at, settled_at=deadline),
            payment("untimed", created_at, settled_at=None),
            payment("due today", NOON - DAY, status="pending"),
            payment("overdue", NOON - 2 * DAY, "7.50", status="pending"),
        ],
    )
    assert values(settlement_window_breaches(spark, data_dir)) == [
        ("001", "D+1", 3, 1, 25.0, 1, Decimal("7.50")),
        ("002", "D+0", 0, 0, None, 0, 0),
    ]


def test_breach_requires_exceeding_limit_of_latest_matching_legacy_account(
    spark, tmp_path
):
    def make_limits(
        account_id: int, per_payment: int, daily: int, monthly: int
    ) -> dict:
        amounts = map(Decimal, (per_payment, daily, monthly))
        limit_fields = dict(
            zip(("per_tx_limit", "daily_limit", "monthly_limit"), amounts)
        )
        return {"account_id": account_id, **limit_fields}

    join_key = {"institution_code": "001", "account_number": "number-a1"}
    data_dir = write_tables(
        tmp_path,
        accounts=[make_account("a1"), make_account("a2")],
        legacy_accounts=[{"id": n, **join_key} for n in (1, 2, 3)],
        account_limits=[make_limits(1, 0, 0, 0), make_limits(2, 10, 20, 40)],
        payments=[
            payment(1),
            payment(2),
            payment(3, NOON - DAY),
            payment(4, NOON - DAY, "10.01"),
            payment("july", NOON - 30 * DAY),
            payment("failed", amount="999.00", status="failed"),
            payment("no limits", amount="999.00", source_account_id="a2"),
        ],
    )
    assert values(account_limit_breaches(spark, data_dir)) == [
        ("a1", 2, 1, 1, 1, Decimal("20.01"))
    ]


def test_daily_close_uses_latest_confirmation_with_one_cent_tolerance(spark, tmp_path):
    corrected = payment("corrected")
    within_tolerance = payment("cent")
    underpaid = payment("short")
    pending = payment("pending", status="pending")
    data_dir = write_tables(
        tmp_path,
        payments=[
            corrected,
            within_tolerance,
            underpaid,
            pending,
            payment("unconfirmed", amount="5.00"),
        ],
        reconciliation_lines=[
            line(2, corrected, "1.00"),
            line(1, corrected, reconciled_at=NOON + HOUR),
            line(3, within_tolerance, "9.99"),
            line(4, underpaid, "9.98"),
            line(5, pending),
        ],
    )
    assert values(reconciliation_daily_close(spark, data_dir)) == [
        (NOON.date(), "001", 4, 35, 3, Decimal("29.97"), 1, 5)
    ]


def test_success_rate_counts_each_payment_once_and_compares_with_yesterday(
    spark, tmp_path
):
    updated_payment = payment("settling")
    versions = [
        version(updated_payment, status="pending", settled_at=None),
        version(updated_payment),
        version(payment("settled")),
        version(payment("failed", status="failed")),
        version(payment("card", type="card")),
        version(payment("settled yesterday", NOON - DAY)),
        version(payment("failed yesterday", NOON - DAY, status="failed")),
    ]
    result_df = pix_success_vs_yesterday(
        spark, write_tables(tmp_path, payment_versions=versions)
    )
    assert values(result_df) == [
        ("001", NOON, "", 3, Decimal("66.67"), 50, Decimal("33.3"))
    ]


def test_settlement_without_timestamp_counts_only_in_mean_latency_denominator(
    spark, tmp_path
):
    rows = [
        payment(1),
        payment(2, settled_at=None),
        payment(3, amount="0.50", status="failed"),
    ]
    data_dir = write_tables(
        tmp_path, payments=[*rows, payment("too old", NOON - 90 * DAY)]
    )
    assert values(top_institutions(spark, data_dir)) == [
        ("001", None, Decimal("20.50"), 1, Decimal("33.33"))
    ]
