"""Lookup of institution names and other attributes by institution code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from settlebook.operators.lookup import lookup


def with_institution(
    df: DataFrame,
    institutions: DataFrame,
    *attributes: str,
    code: str = "source_institution",
    default: str | None = None,
    **aliases: str,
) -> DataFrame:
    """Add institution attributes, optionally aliased, using the `code` column as the join key.

    Reports call this after aggregating, so the join runs on aggregated rows rather than payments.
    """
    column_mapping = {**{name: name for name in attributes}, **aliases}
    return lookup(df, code, institutions, "institution_code", column_mapping, default)
