"""Text normalization, hashing and rule validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    md5,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
    xxhash64,
)

from settlebook.functions import ColumnOrName, as_column


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def extract_digits(text: ColumnOrName) -> Column:
    """Strip non-digit characters from a formatted number, such as a tax ID."""
    return regexp_replace(text, "[^0-9]+", "")


def deterministic_uuid(*parts: ColumnOrName) -> Column:
    """Hash the inputs into a UUID-formatted ID that is stable across task retries."""
    digest = md5(concat_ws("\t", *(as_column(part).cast("string") for part in parts)))
    groups = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return concat_ws(
        "-", *(substring(digest, start, length) for start, length in groups)
    )


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the given columns that is sensitive to null positions."""
    return xxhash64(*(part for name in columns for part in (isnull(name), name)))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null if all rules pass."""
    return coalesce(
        *(when(is_valid, None).otherwise(name) for name, is_valid in rules.items())
    )
