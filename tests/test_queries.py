"""Tests that compare the built-in queries with their reference SQL."""

from __future__ import annotations

import pytest

from hydrospark.plans.network import Network
from hydrospark.queries import get_all_queries, get_reference_sql
from tests.compare import assert_matches_sql
from tests.events import recorded

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Physical operators that run row-at-a-time Python UDFs or compare every pair of rows.
FORBIDDEN_OPERATORS = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("network", ["awkward_dir", "realistic_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, tmp_path, name, network):
    data_dir = request.getfixturevalue(network)
    with recorded(spark, tmp_path) as metrics:
        row_count = assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )
    assert row_count > 0, "nothing was compared"
    plans = "".join(metrics.plans)
    assert plans and not [
        operator for operator in FORBIDDEN_OPERATORS if operator in plans
    ]


@pytest.mark.parametrize("name", ["duplicate_readings", "reading_quarantine"])
def test_query_scans_readings_once(spark, realistic_dir, tmp_path, name):
    reading_count = Network(spark, realistic_dir).raw("rain_readings").count()
    with recorded(spark, tmp_path) as metrics:
        QUERIES[name](spark, realistic_dir).collect()
    assert metrics.rows_scanned == pytest.approx(reading_count, rel=0.1)


def test_load_diff_scans_loads_once_for_ids_and_once_in_full(
    spark, realistic_dir, tmp_path
):
    row_count = Network(spark, realistic_dir).raw("sample_loads").count()
    with recorded(spark, tmp_path) as metrics:
        QUERIES["load_diff"](spark, realistic_dir).collect()
    assert metrics.rows_scanned == 2 * row_count


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
