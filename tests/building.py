"""Test data builders. All people, documents and payments are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from settlebook.instants import SECOND, UTC
from settlebook.model import SCHEMAS
from settlebook.sources.warehouse import Table

NOON = datetime(2025, 8, 29, 12, tzinfo=UTC)


def payment(
    key: object, created_at: datetime = NOON, amount: object = "10.00", **values
) -> dict:
    """Build a valid Pix payment that, by default, settles two seconds after creation."""
    has_settled = values.get("status", "settled") in ("settled", "reversed")
    return {
        "id": str(key),
        "external_id": f"external-{key}",
        "amount": Decimal(amount),
        "currency": "BRL",
        "status": "settled",
        "type": "pix",
        "source_institution": "001",
        "destination_institution": "002",
        "source_account_id": "a1",
        "destination_account_id": "a2",
        "created_at": created_at,
        "settled_at": created_at + 2 * SECOND if has_settled else None,
        "metadata": "{}",
        **values,
    }


def version(of: dict, loaded_at: datetime | None = None, **values) -> dict:
    """Build a `payment_versions` row from a payment, with optional field overrides."""
    row = {**of, **values}
    version_ts = row["settled_at"] or row["created_at"]
    return {"version": version_ts, **row, "loaded_at": loaded_at or version_ts + SECOND}


def line(key: object, of: dict, amount_received: object = None, **values) -> dict:
    """Build a payment's reconciliation line, by default for the full amount one minute later."""
    return {
        "id": str(key),
        "transaction_id": of["id"],
        "transaction_created_at": of["created_at"],
        "amount_expected": of["amount"],
        "amount_received": (
            of["amount"] if amount_received is None else Decimal(amount_received)
        ),
        "reconciled_at": of["created_at"] + 60 * SECOND,
        **values,
    }


def make_account(key: str, **values) -> dict:
    """Build an active account."""
    return {
        "id": key,
        "account_number": f"number-{key}",
        "institution_code": "001",
        "holder_document": "00000000000",
        "holder_name": f"Holder {key}",
        "account_type": "checking",
        "status": "active",
        "created_at": NOON.replace(year=2020),
        **values,
    }


def corrupt_texts(texts: Sequence[str], alphabet: str, count: int) -> list[str]:
    """Sample `count` texts and randomly insert, replace or delete up to one character in each."""
    rng, corrupted = Random(0), []
    for text in rng.choices(texts, k=count):
        pos = rng.randrange(len(text))
        replacement = rng.choice(["", *alphabet])
        corrupted.append(text[:pos] + replacement + text[pos + rng.randrange(2) :])
    return corrupted


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def columns(spark: SparkSession, **values: Iterable) -> DataFrame:
    """Build a DataFrame from lists of column values."""
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in values.items()})
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *cols: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*(cols or df.columns)))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(cols) == 1 else rows


def list_data_files(table: Table, partition: object = "*") -> set[Path]:
    """List a partitioned table's Parquet files on disk, including unreferenced ones."""
    return set(
        Path(table.folder.path).glob(
            f"write=*/{table.spec.period}={partition}/*.parquet"
        )
    )
