"""Test bulk ingestion."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from uuid import UUID

import pytest

from settlebook.errors import VerificationError
from settlebook.instants import DAY, HOUR, UTC
from settlebook.plans.ingest.analytics import reload_store
from settlebook.plans.ingest.files import (
    LOADED_PAYMENTS,
    REJECTED_LINES,
    load_folder,
    parse_lines,
)
from settlebook.plans.ingest.platform import (
    build_platform,
    compute_layer_totals,
    verify_layer_totals,
)
from settlebook.plans.rollups.definitions import DAILY_SUMMARY
from settlebook.plans.rollups.readers import daily_figures
from settlebook.tables import DEAD_LETTERS, PAYMENT_VERSIONS
from tests.building import NOON, corrupt_texts, make_input_df, payment, values


def test_load_folder_is_idempotent(warehouse, tmp_path):
    # Synthetic input: a duplicated valid line, an empty line and a malformed line.
    valid_line = "120.50\tpending\tted\t001\t002\t\\N\ta2\t2025-01-31T23:59:59-03\t\\N"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_text(
        "\n".join([valid_line, "", valid_line, valid_line.replace("ted", "TED")])
    )
    assert load_folder(str(tmp_path / "in"), warehouse) == (2, 2)
    table = warehouse[LOADED_PAYMENTS]
    first_load_rows = values(table.rows())
    created_at = datetime(2025, 2, 1, 2, 59, 59, tzinfo=UTC)
    assert values(
        table.rows(), "line_no", "amount", "source_account_id", "created_at"
    ) == [(line_no, Decimal("120.50"), None, created_at) for line_no in (1, 3)]
    assert table.partitions() == [created_at.date()]
    generated_ids = {
        UUID(key) for keys in values(table.rows(), "id", "external_id") for key in keys
    }
    assert len(generated_ids) == 4
    rejected = values(warehouse[REJECTED_LINES].rows(), "line_no", "reason")
    assert rejected == [(2, "field_count"), (4, "type")]

    assert load_folder(str(tmp_path / "in"), warehouse) == (2, 2)
    assert values(table.rows()) == first_load_rows


def parse_strict_timestamp(text: str) -> datetime | None:
    """Parse an ISO timestamp; return None unless it has a valid UTC offset and round-trips."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is None or abs(parsed.utcoffset()) > 14 * HOUR:
        return None
    formatted = parsed.isoformat(timespec="seconds").removesuffix(":00")
    return parsed if text in (formatted, formatted.replace("+00", "-00")) else None


def test_parse_lines_accepts_only_valid_timestamps(spark):
    valid_timestamps = [
        "2024-02-29T23:59:59-14",
        "2025-11-30T10:00:00+00",
        "1999-12-31T00:50:09+03",
    ]
    texts = corrupt_texts(valid_timestamps, "0123456789-+:TZ .", 3_000)
    rows = [
        {
            "file_name": "f",
            "line_no": n,
            "line": f"1.00\tfailed\tpix\t1\t2\t3\t4\t{text}\t\\N",
        }
        for n, text in enumerate(texts)
    ]
    parsed_df = parse_lines(make_input_df(spark, "payment_files", rows))
    for line_no, created_at, reason in values(
        parsed_df, "line_no", "created_at", "reason"
    ):
        expected = parse_strict_timestamp(texts[line_no])
        assert created_at == expected, texts[line_no]
        assert reason == (None if expected else "created_at")


def test_reload_clears_store_and_merges_aggregates_across_batches(spark, warehouse):
    batches = [make_input_df(spark, "payments", [payment(n, amount=n)]) for n in (1, 3)]
    reload_store(batches[:1], warehouse)
    reload_store(batches, warehouse)
    assert values(warehouse[PAYMENT_VERSIONS].rows(), "id") == ["1", "3"]
    metrics_df = daily_figures(warehouse[DAILY_SUMMARY.spec].rows())
    assert values(metrics_df, "tx_count", "avg_amount", "p95_amount") == [(2, 2.0, 3.0)]


def test_rebuild_preserves_totals_and_verification_detects_data_loss(spark, warehouse):
    source_df = make_input_df(
        spark, "payments", [payment(1), payment(2, NOON - DAY), payment(3, amount=-1)]
    )
    assert values(build_platform(source_df, warehouse)) == values(
        build_platform(source_df, warehouse)
    )
    warehouse[DEAD_LETTERS].drop()
    with pytest.raises(VerificationError, match="tx_count of fact"):
        verify_layer_totals(compute_layer_totals(warehouse))
