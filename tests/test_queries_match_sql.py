"""Check that every query with a SQL definition matches the DuckDB result for that SQL.

Physical plans are also checked for operators that do not scale.
"""

import re

import pytest

from fleetgauge.queries.catalog import discover_queries, load_sql_definitions
from tests.support import assert_same_rows, get_physical_plan, run_sql, spark_settings

QUERIES = discover_queries()
SQL = load_sql_definitions()
FIXED_ROW_COUNTS = {
    "weibull_life_fit": 6,
    "fleet_summary_report": 4,
    "adhoc_filter_report": 5,
}

UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": "CartesianProduct|NestedLoopJoin",
    "a window without a partition": r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)",
    "a Python column function": "EvalPython",
}


def assert_scalable(df) -> None:
    plan = get_physical_plan(df)
    assert not [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ], plan


@pytest.fixture(autouse=True)
def check_intermediate_plans(spark, monkeypatch):
    """Check the plan of every intermediate DataFrame that a query checkpoints or writes."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        return lambda df: assert_scalable(df) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )


def test_plan_check_detects_unpartitioned_windows(spark):
    df = spark.range(9)
    for window_expr in ("sum(id) OVER ()", "rank() OVER (ORDER BY id)"):
        with pytest.raises(AssertionError):
            df.selectExpr(window_expr).checkpoint()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_data(spark, test_data, name):
    data_dir = str(test_data / "sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    assert_same_rows(result_df, run_sql(data_dir, SQL[name]))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_with_many_partitions_and_dst(
    spark, like_a_cluster, odd_data, name
):
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(QUERIES[name](spark, odd_data), run_sql(odd_data, SQL[name]))
