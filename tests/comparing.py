"""Helpers for comparing query results against their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa

from settlebook.model import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, ignore: Collection[str] = ()
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to nine digits."""
    actual = actual.drop_columns(list(ignore))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in fields_floats_last]
    for row, ref_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        assert row == ref_row or all(_is_close(row[c], ref_row[c]) for c in row), (
            row,
            ref_row,
        )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
