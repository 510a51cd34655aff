"""Appends with changed columns, tables published together, and small updates of a stored table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.plans import marts as mart_jobs
from catalog_analytics.plans import models
from catalog_analytics.sinks.latest import LatestTable
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.sources.catalog import CATALOG_TABLES


@pytest.mark.parametrize("layout", [{}, {"bucket_by": ("id", 4)}, {"partition_by": "p"}])
def test_appends_keep_old_and_new_values(spark, tmp_path, layout):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, 2, "a", 1)], "id INT, n BIGINT, old STRING, p INT"), "t", **layout)
    store.append(spark.createDataFrame([(1, "b", 2.5, 2**40)], "p INT, `new one` STRING, n DOUBLE, id BIGINT"), "t")
    for reader in (store, TableStore(spark.newSession(), str(tmp_path))):
        table = reader.read("t")
        assert sorted(f"{f.name} {f.dataType.simpleString()}" for f in table.schema) == ["id bigint", "n double", "new one string", "old string", "p int"]
        assert sorted(map(tuple, table.select("id", "n", "old", "p", "new one").collect())) == [(1, 2.0, "a", 1, None), (2**40, 2.5, None, 1, "b")]


def test_an_append_of_other_types_is_refused_before_it_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    written = os.listdir(tmp_path / "tables" / "t")
    with pytest.raises(ValueError, match="column id is bigint, not string"):
        store.append(spark.range(3).select(F.col("id").cast("string")), "t")
    assert os.listdir(tmp_path / "tables" / "t") == written and store.read("t").count() == 3


def test_tables_published_together_change_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    names = ["a", "b"]
    store.publish({name: store.prepare(spark.range(1), name)[0] for name in names})
    prepared = {name: store.prepare(spark.range(2), name)[0] for name in names}
    reader = TableStore(spark, str(tmp_path))
    assert [reader.read(name).count() for name in names] == [1, 1]
    store.publish(prepared)
    assert [reader.read(name).count() for name in names] == [1, 1]  # until it looks again
    reader.load(names)
    assert [reader.read(name).count() for name in names] == [2, 2]


def test_a_failed_build_leaves_all_marts_as_they_were(spark, small_dir, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    for table in CATALOG_TABLES:
        store.write(spark.read.parquet(f"{small_dir}/{table}.parquet"), f"raw_{table}")
    models.build_models(spark, store)
    before = {mart: store.current_path(mart) for mart in models.MART_LAYOUT}

    def failing(apps, links, publishers):
        return apps.select(F.raise_error(F.lit("stop")).cast("string").alias("publisher_name"))

    monkeypatch.setattr(models.marts, "mart_publisher_stats", failing)
    with pytest.raises(Exception, match="stop"):
        models.build_models(spark, store)
    later = TableStore(spark, str(tmp_path))
    assert {mart: later.current_path(mart) for mart in models.MART_LAYOUT} == before


def test_the_yearly_mart_is_refreshed_in_a_later_session(spark, small_dir, tmp_path):
    apps = spark.read.parquet(f"{small_dir}/applications.parquet")
    store = TableStore(spark, str(tmp_path))
    store.write(apps, "raw_applications")
    models.write_mart(store, "mart_releases_over_time", mart_jobs.releases_over_time(spark, small_dir).filter("release_year < 2020"))
    later = spark.newSession()
    refreshed = models.refresh_releases_mart(later, TableStore(later, str(tmp_path)), later.read.parquet(f"{small_dir}/applications.parquet"))
    assert sorted(refreshed.collect()) == sorted(mart_jobs.releases_over_time(spark, small_dir).collect())


def stored_bytes(folder) -> int:
    return sum(os.path.getsize(os.path.join(path, file)) for path, _, files in os.walk(folder) for file in files)


def test_bytes_written_follow_the_batch(spark, medium_dir, tmp_path):
    apps = spark.read.parquet(f"{medium_dir}/applications.parquet").coalesce(1)
    table = LatestTable(TableStore(spark, str(tmp_path)), "current", most_batches=4)
    table.merge(apps)
    whole = stored_bytes(tmp_path)
    newer = apps.filter("appid % 500 = 0").withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")).withColumn("name", F.lit("new"))
    assert table.merge(newer) == newer.select("appid").distinct().count()
    assert stored_bytes(tmp_path) - whole < whole / 20
    assert table.merge(newer) == 0 and table.merge(apps) == 0
    assert sorted(table.rows().collect(), key=repr) == sorted(latest_rows(apps.unionByName(newer)).collect(), key=repr)
    for day in range(2, 6):
        table.merge(newer.withColumn("updated_at", F.col("updated_at") + F.make_dt_interval(F.lit(day))))
    assert len(table.store.current("current").folders) <= 4 and table.rows().count() == apps.select("appid").distinct().count()
