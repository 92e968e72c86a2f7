"""Enrich a DataFrame with attributes from a dimension table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dimension_key: str,
    attributes: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Left join dimension attributes onto `df`, matching `foreign_key` to `dimension_key`.

    `attributes` maps output column names to dimension columns. Unmatched keys get `default`. The
    join has no broadcast hint: Spark broadcasts the dimension if it is below the session's
    threshold and shuffles it otherwise.
    """
    attribute_cols = [col(source).alias(name) for name, source in attributes.items()]
    joined = df.join(
        dimension.select(col(dimension_key).alias(foreign_key), *attribute_cols),
        foreign_key,
        "left",
    )
    return joined if default is None else joined.fillna(default, list(attributes))
