"""Check that each query with reference SQL returns the same results as that SQL."""

import inspect

import pytest

from curbcast.queries import demand, history
from curbcast.queries.catalog import discover_queries
from curbcast.session import run_concurrently
from tests.support import assert_matches_sql, data_dir

WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.fixture(params=["shared", "odd"])
def tables_dir(request):
    """Return the directory of either the shared test tables or the small edge-case tables."""
    return (
        data_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue("odd_dir")
    )


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_reference_sql(spark, odd_dir, query, sql):
    def check_query(input_dir):
        result = query(spark, input_dir)
        assert_matches_sql(result, input_dir, sql)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

    run_concurrently(spark, check_query, [data_dir("sf0.01"), odd_dir])


def test_training_snapshot_stats_match_reference_sql(spark, tables_dir):
    result = demand.training_snapshot(spark, tables_dir)
    assert_matches_sql(
        result.drop("fingerprint"), tables_dir, demand.TRAINING_SNAPSHOT_FIGURES_SQL
    )


def test_fingerprints_match_only_for_unchanged_days(spark, tables_dir):
    result = history.changed_demand_days(spark, tables_dir)
    stats_df = result.drop("old_fingerprint", "new_fingerprint")
    assert_matches_sql(stats_df, tables_dir, history.CHANGED_DEMAND_DAY_FIGURES_SQL)
    for row in result.collect():
        assert (row.old_fingerprint == row.new_fingerprint) == (
            row.status == "unchanged"
        )
        assert (row.old_fingerprint is None) == (row.status == "new")
