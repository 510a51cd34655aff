"""Versioned tables: atomic replacement, partition pruning, clustering, reopening."""

from __future__ import annotations

import glob
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalog_analytics.plans import marts as mart_jobs
from catalog_analytics.plans.models import MART_LAYOUT, write_mart
from catalog_analytics.sinks.tables import TableStore, publish_view


def test_failed_rebuild_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(5).withColumnRenamed("id", "x"), "t")
    failing = spark.range(100).select(
        F.when(F.col("id") > 50, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("x")
    )
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.write(spark.range(2).withColumnRenamed("id", "x"), "t")
    assert store.read("t").count() == 2


def test_partitioned_mart_keeps_types_order_and_prunes(spark, medium_dir, tmp_path):
    trends = mart_jobs.genre_trends(spark, medium_dir)
    store = TableStore(spark, str(tmp_path))
    assert write_mart(store, "mart_genre_trends", trends) == trends.count()
    back = store.read("mart_genre_trends")
    assert back.schema.simpleString() == trends.schema.simpleString()
    assert sorted(back.collect()) == sorted(trends.collect())
    path = store.current_path("mart_genre_trends")
    years = sorted(os.path.basename(p) for p in glob.glob(f"{path}/release_year=*"))
    assert years[0] == "release_year=2003" and len(years) == trends.select("release_year").distinct().count()
    plan = back.where("release_year BETWEEN 2010 AND 2012")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(release_year" in plan and "2010" in plan


def test_clustered_mart_files_are_sorted_and_disjoint(spark, medium_dir, tmp_path):
    stats = mart_jobs.publisher_stats(spark, medium_dir)
    store = TableStore(spark, str(tmp_path))
    store.write(stats, "mart_publisher_stats", cluster_by=MART_LAYOUT["mart_publisher_stats"][1], num_files=4)
    files = sorted(glob.glob(f"{store.current_path('mart_publisher_stats')}/*.parquet"))
    ranges = []
    for f in files:
        names = pq.read_table(f, columns=["publisher_name"]).column(0).to_pylist()
        if names:
            encoded = [n.encode() for n in names]
            assert encoded == sorted(encoded)
            ranges.append((encoded[0], encoded[-1]))
    assert len(ranges) > 1
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(store.read("mart_publisher_stats").collect()) == sorted(stats.collect())


def test_store_reopens_current_version_in_a_new_handle(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write(spark.range(3), "kept")
    TableStore(spark, str(tmp_path)).write(spark.range(4), "kept")
    reopened = TableStore(spark, str(tmp_path))
    assert reopened.read("kept").count() == 4


def test_views_follow_their_sources(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "src")
    publish_view(spark, "over_src", "SELECT id FROM src WHERE id > 0")
    assert spark.table("over_src").count() == 2
    store.write(spark.range(10), "src")
    assert spark.table("over_src").count() == 9


def test_partition_overwrite_touches_only_given_years(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(2003, 1), (2004, 2), (2005, 3)], "release_year BIGINT, v BIGINT")
    store.write(df, "y", partition_by="release_year")
    path = store.current_path("y")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/release_year=2003/*.parquet")}
    store.overwrite_partitions(spark.createDataFrame([(2004, 20)], "release_year BIGINT, v BIGINT"), "y", "release_year")
    assert sorted(tuple(r) for r in store.read("y").collect()) == [(2003, 1), (2004, 20), (2005, 3)]
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{path}/release_year=2003/*.parquet")} == before


def test_partitioned_years_outside_the_window_and_null_read_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([("a", 2002), ("b", 2003), ("c", 2025), ("d", 2026), ("e", None)], "g STRING, release_year BIGINT")
    assert store.write(df, "years", partition_by="release_year") == 5
    back = store.read("years")
    assert back.schema.simpleString() == "struct<g:string,release_year:bigint>"
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_bucketed_raw_tables_join_without_shuffling_listings(spark, medium_dir, tmp_path):
    from catalog_analytics.operators import marts, staging
    from catalog_analytics.sources import lake

    store = TableStore(spark, f"{tmp_path}/warehouse")
    for t in ("applications", "application_genres", "genres"):
        lake.write_raw(spark.read.parquet(f"{medium_dir}/{t}.parquet"), f"{tmp_path}/lake", t)
        lake.load_raw(spark, f"{tmp_path}/lake", t, store, buckets=8)
    apps = staging.stg_applications(store.read("raw_applications"))
    links = staging.stg_application_genres(store.read("raw_application_genres"))
    genres = staging.stg_genres(store.read("raw_genres"))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = marts.mart_genre_distribution(apps, links, genres)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "hashpartitioning(appid" not in plan
    reopened = TableStore(spark, f"{tmp_path}/warehouse")
    assert reopened.read("raw_applications").count() == spark.read.parquet(f"{medium_dir}/applications.parquet").count()


def test_each_store_reads_its_own_table(spark, tmp_path):
    small, large = TableStore(spark, f"{tmp_path}/a"), TableStore(spark, f"{tmp_path}/b")
    small.write(spark.range(3), "shared_name")
    large.write(spark.range(7), "shared_name")
    assert (small.read("shared_name").count(), large.read("shared_name").count()) == (3, 7)
    assert small.open("shared_name") and spark.table("shared_name").count() == 3
    with pytest.raises(LookupError):
        small.read("never_written")


def test_appends_keep_buckets_and_a_bucket_is_one_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(0, 1000, 1, 20), "b", bucket_by=("id", 4))
    assert len(glob.glob(f"{store.current_path('b')}/*.parquet")) == 4
    store.append(spark.range(1000, 1500, 1, 5), "b")
    for reader in (store, TableStore(spark.newSession(), str(tmp_path))):
        assert reader.read("b").groupBy("id").count().filter("count = 1").count() == 1500


def test_a_failed_partition_overwrite_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(1, 1), (2, 2)], "p INT, v INT"), "parts", partition_by="p")
    rows = spark.range(2).select((F.col("id") + 1).cast("int").alias("p"), F.when(F.col("id") == 1, F.raise_error(F.lit("stop"))).otherwise(9).cast("int").alias("v"))
    with pytest.raises(Exception, match="stop"):
        store.overwrite_partitions(rows, "parts", "p")
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert sorted(map(tuple, reader.read("parts").collect())) == [(1, 1), (2, 2)]
    store.append(spark.createDataFrame([(2, 3), (3, 4)], "p INT, v INT"), "parts")
    store.overwrite_partitions(spark.createDataFrame([(2, 5)], "p INT, v INT"), "parts", "p")
    assert sorted(map(tuple, TableStore(spark, str(tmp_path)).read("parts").collect())) == [(1, 1), (2, 5), (3, 4)]


def test_models_are_built_in_a_later_session_than_the_ingest(spark, small_dir, tmp_path):
    from catalog_analytics.plans import models
    from catalog_analytics.sources.catalog import CATALOG_TABLES

    store = TableStore(spark, str(tmp_path))
    for table in CATALOG_TABLES:
        store.write(spark.read.parquet(f"{small_dir}/{table}.parquet"), f"raw_{table}")
    later = spark.newSession()
    report = {r.model: r.n_rows for r in models.build_models(later, TableStore(later, str(tmp_path))).collect()}
    assert report["mart_releases_over_time"] == mart_jobs.releases_over_time(spark, small_dir).count()


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from catalog_analytics.session import checkpoint_root

    settings = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getConf=lambda: settings, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))


def test_expired_versions_go_and_folders_in_use_stay(spark, tmp_path):
    days = [0]
    store = TableStore(spark, str(tmp_path), clock=lambda: days[0] * 86_400 * 10**9)
    earlier = TableStore(spark, str(tmp_path), clock=lambda: 0)
    earlier.write(spark.range(1), "t")
    others = earlier.current_path("t")
    days[0] = 10
    store.write(spark.createDataFrame([(1, 1)], "p INT, v INT"), "parts", partition_by="p")
    for day, rows in ((10, 2), (20, 3), (30, 4)):
        days[0] = day
        store.write(spark.range(rows), "t", bucket_by=("id", 2))
    store.overwrite_partitions(spark.createDataFrame([(99, 1)], "p INT, v INT"), "parts", "p")
    assert store.expire("t", timedelta(days=15)) == (1, 2)
    assert store.expire("t", timedelta(days=15)) == (0, 2)
    days[0] = 500
    assert store.expire("t", timedelta(days=15)) == (1, 1)
    assert store.expire("parts", timedelta(days=15)) == (0, 2)  # the current version still reads the older folder
    assert store.read("t").count() == 4 and store.read("parts").count() == 2
    assert os.path.isdir(others)  # written by another store object
    assert TableStore(spark.newSession(), str(tmp_path)).read("t").count() == 4
