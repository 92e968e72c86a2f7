"""Test PII erasure. All names and documents are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from settlebook.instants import DAY
from settlebook.plans.privacy import erasure
from settlebook.plans.privacy.erasure import ERASURE_AUDIT, process_erasure_requests
from settlebook.plans.privacy.register import MASK
from settlebook.tables import ACCOUNTS, PAYMENTS
from tests.building import (
    NOON,
    make_account,
    list_data_files,
    make_input_df,
    payment,
    values,
)

PII_NAME = "Fulano Esquecido"
PII_METADATA = f'{{"holder_name": "{PII_NAME}", "fee": 1.10}}'
OTHER_SUBJECT_METADATA = '{"cpf": "00000000000"}'


def test_erasure_removes_pii_from_storage_and_is_idempotent(spark, warehouse):
    account_rows = [
        make_account("a1", holder_name=PII_NAME, erasure_requested_at=NOON),
        make_account("a2"),
    ]
    payment_rows = [
        payment("sent", metadata=PII_METADATA),
        payment("to self", destination_account_id="a1", metadata=PII_METADATA),
        payment("others", source_account_id=None, metadata=OTHER_SUBJECT_METADATA),
        payment("clean", NOON - DAY),
    ]
    accounts = warehouse[ACCOUNTS].replace(
        make_input_df(spark, "accounts", account_rows)
    )
    payments = warehouse[PAYMENTS].replace(
        make_input_df(spark, "payments", payment_rows)
    )
    unaffected_files = list_data_files(payments, NOON.date() - DAY)

    assert process_erasure_requests(warehouse).isEmpty()
    audit = warehouse[ERASURE_AUDIT].rows().dropna(subset="served_at")
    assert values(audit, "account_id", "payments_seen", "payments_scrubbed") == [
        ("a1", 3, 2)
    ]
    assert values(accounts.rows(), "id", "holder_name") == [
        ("a1", MASK),
        ("a2", "Holder a2"),
    ]
    assert dict(values(payments.rows(), "id", "metadata")) == {
        "sent": '{"fee": 1.10}',
        "to self": '{"fee": 1.10}',
        "others": OTHER_SUBJECT_METADATA,
        "clean": "{}",
    }
    assert list_data_files(payments, NOON.date() - DAY) == unaffected_files
    for path in Path(warehouse.folder.path).rglob("*.parquet"):
        assert PII_NAME not in str(pq.ParquetFile(path).read().to_pylist())

    payment_files = list_data_files(payments)
    masked_accounts = values(accounts.rows())
    process_erasure_requests(warehouse)
    assert (list_data_files(payments), values(accounts.rows())) == (
        payment_files,
        masked_accounts,
    )
    assert values(warehouse[ERASURE_AUDIT].rows(), "payments_scrubbed") == [2]


def test_audit_counts_are_preserved_when_interrupted_after_scrub(
    spark, warehouse, monkeypatch
):
    warehouse[ACCOUNTS].replace(
        make_input_df(
            spark, "accounts", [make_account("a1", erasure_requested_at=NOON)]
        )
    )
    warehouse[PAYMENTS].replace(
        make_input_df(spark, "payments", [payment(1, metadata=PII_METADATA)])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "remnants", Mock(side_effect=InterruptedError))
        process_erasure_requests(warehouse)
    audit = warehouse[ERASURE_AUDIT]
    assert values(audit.rows(), "payments_scrubbed", "scrubbed_at") == [(1, None)]
    process_erasure_requests(warehouse.reopened())
    assert values(audit.rows().dropna(subset="scrubbed_at"), "payments_scrubbed") == [1]
