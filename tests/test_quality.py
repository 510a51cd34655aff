"""Data checks: each kind catches planted faults and the report judges severity."""

from __future__ import annotations

from catalog_analytics.operators import quality


def test_unique_not_null_accepted_values(spark):
    df = spark.createDataFrame([(1, "game"), (1, "dlc"), (1, "dlc"), (2, None), (None, "game"), (None, "Game")], "v BIGINT, t STRING")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [(1, 3)]
    assert quality.check_not_null(df, "v").count() == 2
    bad = sorted(tuple(r) for r in quality.check_accepted_values(df, "t", ["game"]).collect())
    assert bad == [("Game", 1), ("dlc", 2)]


def test_report_counts_failures_and_severity(spark):
    df = spark.createDataFrame([(1, "game"), (1, "dlc"), (1, "dlc"), (2, None), (None, "game")], "v BIGINT, t STRING")
    checks = [
        quality.Check("m", "v", "unique"),
        quality.Check("m", "v", "not_null"),
        quality.Check("m", "t", "not_null"),
        quality.Check("m", "t", "accepted_values", ("game",), "warn"),
    ]
    rows = {(r.column_name, r.check_name): (r.failures, r.status, r.severity) for r in quality.quality_report(spark, {"m": df}, checks).collect()}
    assert rows == {
        ("v", "unique"): (1, "fail", "error"),
        ("v", "not_null"): (1, "fail", "error"),
        ("t", "not_null"): (1, "fail", "error"),
        ("t", "accepted_values"): (1, "warn", "warn"),
    }


def test_orphan_link_counts(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 99), (3, None), (None, 98), (4, 99)], "appid BIGINT, genre_id BIGINT")
    apps = spark.createDataFrame([(1,), (2,), (3,)], "appid BIGINT")
    lookup = spark.createDataFrame([(10, "a"), (None, "b")], "id BIGINT, name STRING")
    rows = {r.side: (r.n_orphans, r.n_distinct) for r in quality.orphan_link_counts(links, "g", apps, lookup, "genre_id").collect()}
    assert rows == {"appid": (1, 1), "lookup": (3, 2)}


def test_declared_checks_are_the_project_suite():
    kinds = [c.kind for c in quality.DECLARED_CHECKS]
    assert len(kinds) == 25
    assert (kinds.count("unique"), kinds.count("not_null"), kinds.count("accepted_values")) == (5, 19, 1)


def test_failure_counts_of_each_kind(spark):
    values = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v BIGINT")
    types = spark.createDataFrame([("game",), ("dlc",), ("dlc",), (None,)], "t STRING")
    checks = [quality.Check("v", "v", "unique"), quality.Check("v", "v", "not_null"), quality.Check("t", "t", "accepted_values", ("game",), "warn")]
    rows = {(r.model, r.check_name): (r.failures, r.status) for r in quality.quality_report(spark, {"v": values, "t": types}, checks).collect()}
    assert rows == {("v", "unique"): (1, "fail"), ("v", "not_null"): (2, "fail"), ("t", "accepted_values"): (1, "warn")}
