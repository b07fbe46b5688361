"""Column expressions that use only built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def prevent_pushdown(expression: Column) -> Column:
    """Wrap an expression so that it is not inlined into downstream filters and joins.

    Catalyst pushes a filter below a projection by duplicating the projected expression, which
    doubles the cost of parsing. It cannot push down a predicate on a generator's output.
    """
    return explode(array(expression))
