"""Physical plans: pushdown, pruning, partial top-k, and no slow operators."""

from __future__ import annotations

import pytest

from catalog_analytics.plans import marts, reports
from catalog_analytics.plans.catalog import StagedCatalog

from test_reference_sql import JOBS

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_filters_reach_the_scan_and_columns_are_pruned(spark, small_dir):
    plan = StagedCatalog(spark, small_dir).apps._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,game), IsNotNull(name), IsNotNull(release_date)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "short_description" not in read_schema and "updated_at" not in read_schema


def test_marts_scan_only_the_columns_they_use(spark, small_dir):
    plan = executed_plan(marts.releases_over_time(spark, small_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "mat_initial_price" not in read_schema and "mat_achievement_count" not in read_schema


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_dir):
    plan = executed_plan(reports.top_publishers_by_genre(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [j for j, _ in JOBS] + [reports.approx_genre_reach, reports.column_profile], ids=lambda j: j.__name__)
def test_no_cartesian_products_or_python_in_plans(spark, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not any(op in plan for op in SLOW_OPERATORS)


def test_only_bounded_sides_are_broadcast_by_hint(spark, small_dir):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        for job in (marts.genre_distribution, marts.publisher_stats, marts.developer_stats, reports.genre_pairs):
            plan = executed_plan(job(spark, small_dir))
            assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        growth = executed_plan(reports.top_genres_growth(spark, small_dir))
        assert growth.count("BroadcastExchange") == 1
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_stored_rows_are_compared_both_ways(spark):
    from catalog_analytics.plans.storage import same_rows

    def rows(*values):
        return spark.createDataFrame(values, "`a.b` BIGINT, _count STRING")

    once = rows((1, "x"), (2, None))
    assert same_rows(once, rows((2, None), (1, "x"))) and same_rows(rows(), rows())
    for other in (rows((1, "x")), rows((1, "x"), (2, None), (2, None)), rows((1, "x"), (2, "y"))):
        assert not same_rows(once, other) and not same_rows(other, once)
    assert same_rows(once, once) and once.groupBy().count().first()[0] == 2
