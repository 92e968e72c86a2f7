"""Bulk load tab-separated payment files, quarantining malformed lines instead of failing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    split,
    when,
)

from settlebook.functions import with_pushdown_barrier
from settlebook.functions.text import deterministic_uuid, first_failed_rule
from settlebook.model import (
    INSTANT,
    MONEY,
    PAYMENT_TYPES,
    SCHEMAS,
    STATUSES,
    TEXT,
    select_fields,
    build_schema,
)
from settlebook.session import run_concurrently
from settlebook.sources.inputs import read_text_lines
from settlebook.sources.warehouse import Table, TableSpec, Warehouse

# Input fields in file order, and the null marker.
FIELDS = (
    "amount",
    "status",
    "type",
    "source_institution",
    "destination_institution",
    "source_account_id",
    "destination_account_id",
    "created_at",
    "settled_at",
)
NULL_TEXT = r"\N"
# Default values for columns that are not in the input files.
DEFAULTS = {"currency": "BRL", "metadata": "{}"}

AMOUNT_PATTERN = r"\A\d{1,16}\.\d\d\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-4])\z"
)

SOURCE_LINE_KEY = ("file_name", "line_no")

LOADED_PAYMENTS = TableSpec(
    "loaded_payments",
    build_schema(
        select_fields(SCHEMAS["payment_files"], *SOURCE_LINE_KEY), SCHEMAS["payments"]
    ),
    "day",
    sort_by=("created_at",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines", build_schema(SCHEMAS["payment_files"], reason=TEXT)
)


class LoadResult(NamedTuple):
    """Counts of loaded and rejected lines."""

    loaded: int
    rejected: int


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and set `reason` to the first failed rule, if any."""
    raw = {
        name: nullif(get("fields", i), lit(NULL_TEXT)) for i, name in enumerate(FIELDS)
    }
    typed = {
        **raw,
        "amount": _null_unless_matches(raw["amount"], AMOUNT_PATTERN).try_cast(MONEY),
        "created_at": _null_unless_matches(
            raw["created_at"], TIMESTAMP_PATTERN
        ).try_cast(INSTANT),
        "settled_at": _null_unless_matches(
            raw["settled_at"], TIMESTAMP_PATTERN
        ).try_cast(INSTANT),
    }
    rules = {
        "field_count": size("fields") == len(FIELDS),
        "amount": col("amount") > 0,
        "status": col("status").isin(*STATUSES),
        "type": col("type").isin(*PAYMENT_TYPES),
        "created_at": isnotnull("created_at"),
        "settled_at": isnotnull("settled_at") | raw["settled_at"].isNull(),
        "institution": isnotnull("source_institution")
        & isnotnull("destination_institution"),
    }
    return (
        lines.select(
            *SOURCE_LINE_KEY,
            "line",
            with_pushdown_barrier(fields=split("line", "\t", len(FIELDS) + 1)),
        )
        .select("*", with_pushdown_barrier(**typed))
        .select(
            *SOURCE_LINE_KEY, "line", *FIELDS, first_failed_rule(rules).alias("reason")
        )
    )


def get_accepted_payments(parsed: DataFrame) -> DataFrame:
    """Return valid lines as payments with file name and line number, deduplicating redeliveries.

    IDs are derived from the file name and line number, so they are stable across reruns.
    """
    generated_columns = {
        **{
            name: deterministic_uuid(lit(name), *SOURCE_LINE_KEY)
            for name in ("id", "external_id")
        },
        **{name: lit(value) for name, value in DEFAULTS.items()},
    }
    return (
        parsed.filter(isnull("reason"))
        .drop("line")
        .distinct()
        .withColumns(generated_columns)
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid lines with their raw text and rejection reason."""
    return parsed.filter(isnotnull("reason")).drop(*FIELDS).distinct()


def write_accepted_payments(parsed: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the loaded payments table with the accepted lines."""
    return warehouse[LOADED_PAYMENTS].replace(get_accepted_payments(parsed))


def quarantine_rejected_lines(parsed: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the quarantine table with the rejected lines."""
    return warehouse[REJECTED_LINES].replace(get_rejected_lines(parsed))


def load_lines(lines: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Load (file_name, line_no, line) rows, overwriting any previous load."""
    parsed = parse_lines(lines)
    return LoadResult(
        *run_concurrently(
            warehouse.spark,
            lambda: write_accepted_payments(parsed, warehouse).rows().count(),
            lambda: quarantine_rejected_lines(parsed, warehouse).rows().count(),
        )
    )


def load_folder(folder: str, warehouse: Warehouse) -> LoadResult:
    """Load a folder of text files."""
    return load_lines(read_text_lines(warehouse.spark, folder), warehouse)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)
