"""Built-in queries, each taking a SparkSession and a directory of source tables.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in
``sql/<name>.sql``, written for simplicity rather than scale. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from hydrospark.queries import (
    gauges,
    history,
    layers,
    quality,
    streams,
    supply,
    visits,
    water,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (layers, history, quality, gauges, water, visits, supply, streams)

# In dependency order; each is defined in ``sql/shared/<name>.sql``.
_SHARED_VIEWS = (
    "sheets",
    "loads",
    "samples",
    "measurements",
    "limits",
    "gauge_lines",
    "readings",
    "wet_readings",
    "daily",
    "context",
    "fact",
    "fact_values",
    "fences",
    "corrected",
    "bulletin_files",
    "bulletin_lines",
    "merged_daily",
    "standing_forecasts",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, if any. It reads views named after source tables."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared views as CTEs to make a SQL statement self-contained."""
    shared_dir = resources.files(__name__) / "sql" / "shared"
    ctes = ",\n".join(
        f"{name} AS (\n{(shared_dir / f'{name}.sql').read_text('utf-8')})"
        for name in _SHARED_VIEWS
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
