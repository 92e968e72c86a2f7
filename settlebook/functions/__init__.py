"""Column expressions that use only Spark built-ins, avoiding Python UDF overhead."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a `select` so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    multiplies the cost of parsing. Generator output is not inlined.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
