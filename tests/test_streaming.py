"""Streaming jobs over small made-up fetch files delivered one by one.

The listings here are made up by the test; each file is written aside and
moved into the landing folder whole, as a finished export arrives.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.streaming import changes, listings

SCHEMA = "appid BIGINT, name STRING, mat_final_price DOUBLE, updated_at TIMESTAMP"
T0 = dt.datetime(2025, 8, 10)

BATCHES = [
    [(1, "a", 100.0, T0), (2, "b", 50.0, T0), (1, "a", 100.0, T0)],
    [(1, "a", 90.0, T0 + dt.timedelta(days=2)), (3, "c", None, T0)],
    [(1, "late", 80.0, T0 + dt.timedelta(days=1)), (3, "c", 10.0, T0 + dt.timedelta(hours=1))],
    [(2, "b", 50.0, T0 + dt.timedelta(days=3)), (3, "c", None, T0 + dt.timedelta(hours=2))],
]


def deliver(spark, rows, landing, i):
    aside = f"{landing}-aside-{i}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(aside)
    os.makedirs(landing, exist_ok=True)
    src = glob.glob(f"{aside}/part-*.parquet")[0]
    os.replace(src, f"{landing}/batch-{i:03d}.parquet")


def schema_of(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, table, ckpt = f"{tmp_path}/landing", f"{tmp_path}/raw", f"{tmp_path}/ckpt"
    for i, rows in enumerate(BATCHES[:2]):
        deliver(spark, rows, landing, i)
    listings.ingest_stream(listings.listing_stream(spark, landing, schema_of(spark)), table, ckpt).awaitTermination()
    for i, rows in enumerate(BATCHES[2:], start=2):
        deliver(spark, rows, landing, i)
    listings.ingest_stream(listings.listing_stream(spark, landing, schema_of(spark)), table, ckpt).awaitTermination()
    listings.ingest_stream(listings.listing_stream(spark, landing, schema_of(spark)), table, ckpt).awaitTermination()
    got = sorted((tuple(r) for r in listings.read_ingested(spark, table).collect()), key=repr)
    assert got == sorted((r for rows in BATCHES for r in rows), key=repr)


def test_current_listings_equal_latest_over_everything_seen(spark, tmp_path):
    landing, ckpt = f"{tmp_path}/landing", f"{tmp_path}/ckpt"
    store = TableStore(spark, f"{tmp_path}/warehouse")
    changed = []
    current = listings.CurrentListings(spark, store, schema_of(spark), buckets=4)
    for i, rows in enumerate(BATCHES):
        deliver(spark, rows, landing, i)
        query = listings.maintain_current(
            listings.listing_stream(spark, landing, schema_of(spark)), current, ckpt, lambda df, batch: changed.append(df.count())
        )
        query.awaitTermination()
    everything = spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA)
    assert sorted(current.rows().collect(), key=repr) == sorted(latest_rows(everything).collect(), key=repr)
    # Batch 3 only brings an older fetch of listing 1, which changes nothing.
    assert changed == [2, 2, 1, 2]
    assert current.merge(spark.createDataFrame(BATCHES[-1], SCHEMA)).count() == 0
    reopened = listings.CurrentListings(spark, TableStore(spark, f"{tmp_path}/warehouse"), schema_of(spark), buckets=4)
    assert sorted(reopened.rows().collect(), key=repr) == sorted(current.rows().collect(), key=repr)


def test_stored_bytes_follow_the_batch_until_older_rows_are_left_out(spark, tmp_path):
    def stored():
        return sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/tables/**/*.parquet", recursive=True))

    store = TableStore(spark, str(tmp_path))
    current = listings.CurrentListings(spark, store, schema_of(spark), buckets=4, most_batches=3)
    rows = [(i, f"made-up listing {i * 7919 % 10007}", float(i), T0) for i in range(20000)]
    current.merge(spark.createDataFrame(rows, SCHEMA))
    table = stored()
    for hour in (1, 2, 3):
        before = stored()
        current.merge(spark.createDataFrame([(i, "new", 1.0, T0 + dt.timedelta(hours=hour)) for i in range(8)], SCHEMA))
        if hour < 3:
            assert stored() - before < table / 10
    assert len(store.current("current_listings").folders) == 1
    assert current.rows().count() == len(rows) and current.rows().where("name = 'new'").count() == 8


def brute_changes(rows):
    history = {}
    for appid, _name, price, at in set(rows):
        history.setdefault(appid, set()).add((at, price))
    out = []
    for appid, items in history.items():
        ordered = sorted(items, key=lambda x: (x[0], float("-inf") if x[1] is None else x[1]))
        for (t0, p0), (t1, p1) in zip(ordered, ordered[1:]):
            if p0 != p1:
                out.append((appid, p0, p1, t0, t1))
    return sorted(out, key=repr)


def test_price_changes_place_late_fetches_by_time(spark, tmp_path):
    landing, ckpt = f"{tmp_path}/landing", f"{tmp_path}/ckpt"
    tracker = changes.PriceChangeTracker(spark, TableStore(spark, f"{tmp_path}/warehouse"), buckets=4)
    for i, rows in enumerate(BATCHES):
        deliver(spark, rows, landing, i)
        changes.track_price_changes(listings.listing_stream(spark, landing, schema_of(spark)), tracker, ckpt).awaitTermination()
    got = sorted((tuple(r) for r in tracker.changes().collect()), key=repr)
    assert got == brute_changes([r for rows in BATCHES for r in rows])
    # The late fetch of listing 1 splits the 100 -> 90 pair into 100 -> 80 -> 90.
    first = sorted((r for r in got if r[0] == 1), key=lambda r: r[4])
    assert [(r[1], r[2]) for r in first] == [(100.0, 80.0), (80.0, 90.0)]


def test_hourly_counts_drop_fetches_beyond_the_lateness_limit(spark, tmp_path):
    landing, ckpt = f"{tmp_path}/landing", f"{tmp_path}/ckpt"
    store = TableStore(spark, f"{tmp_path}/warehouse")
    first = [(1, "a", 1.0, T0 + dt.timedelta(days=5, minutes=m)) for m in (1, 2, 3)]
    late = [(2, "b", 1.0, T0 + dt.timedelta(minutes=5)), (3, "c", 1.0, T0 + dt.timedelta(days=5, minutes=30))]
    for i, rows in enumerate([first, late]):
        deliver(spark, rows, landing, i)
        counts = changes.hourly_fetch_counts(listings.listing_stream(spark, landing, schema_of(spark)), lateness="1 hour")
        changes.store_window_counts(counts, store, "w", ckpt).awaitTermination()
    got = {r.window_start: r.n_fetches for r in store.read("w").collect()}
    assert got == {T0 + dt.timedelta(days=5): 4}


APP_SCHEMA = (
    "appid BIGINT, name STRING, type STRING, is_free BOOLEAN, release_date STRING, metacritic_score DOUBLE, "
    "mat_initial_price DOUBLE, mat_final_price DOUBLE, mat_discount_percent DOUBLE, mat_currency STRING, "
    "mat_achievement_count DOUBLE, updated_at TIMESTAMP"
)


def app(appid, t, type_="game", free=False, date="2020-05-01", score=None, price=999.0, currency="USD"):
    return (appid, f"App {appid}", type_, free, date, score, price, price, 0.0, currency, None, T0 + dt.timedelta(hours=t))


# Made-up fetches: listing 1 changes price, score and year; listing 2 turns
# into a DLC (leaves staging); listing 3 loses its price; listing 4 is late.
FETCH_BATCHES = [
    [app(1, 0, score=80.0), app(2, 0, free=True, price=None), app(3, 0, date="2019-01-01", price=1999.0)],
    [app(1, 5, score=90.0, price=1499.0, date="2021-02-02"), app(2, 5, type_="dlc"), app(4, 1, date="2019-3-7")],
    [app(3, 9, date="2019-01-01", price=None, currency=None), app(4, 0, price=5.0), app(1, 5, score=90.0, price=1499.0, date="2021-02-02")],
]


def test_incremental_marts_equal_a_rebuild_over_latest_fetches(spark, tmp_path):
    from catalog_analytics.operators import marts, staging
    from catalog_analytics.streaming import marts as stream_marts

    links = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 2), (4, 2), (4, 2)], "appid BIGINT, genre_id BIGINT")
    genres = spark.createDataFrame([(1, "Action"), (2, "Indie")], "genre_id BIGINT, genre_description STRING")
    store = TableStore(spark, str(tmp_path))
    schema = spark.createDataFrame([], APP_SCHEMA).schema
    current = listings.CurrentListings(spark, store, schema, buckets=2)
    yearly, trends = stream_marts.releases_mart(store), stream_marts.genre_trends_mart(store, links, genres)
    seen = []
    for rows in FETCH_BATCHES:
        seen += rows
        changes = current.merge(spark.createDataFrame(rows, APP_SCHEMA))
        yearly.apply(changes)
        trends.apply(changes)
        apps = staging.stg_applications(latest_rows(spark.createDataFrame(seen, APP_SCHEMA)))
        assert sorted(yearly.read().collect(), key=repr) == sorted(marts.mart_releases_over_time(apps).collect(), key=repr)
        rebuilt = marts.mart_genre_trends(apps, links, genres)
        assert sorted(trends.read().collect(), key=repr) == sorted(rebuilt.collect(), key=repr)


def test_price_changes_stitch_slices_of_one_busy_listing(spark):
    # Made-up history of one listing over many slices, with repeats, equal
    # fetch times, NULL prices and empty slices in between.
    prices = [100.0, 100.0, None, None, 90.0, 90.0, 80.0, None, 80.0, 80.0, 70.0]
    rows = [(1, "a", p, T0 + dt.timedelta(minutes=7 * i)) for i, p in enumerate(prices)]
    rows += [(1, "a", 60.0, T0 + dt.timedelta(minutes=14)), (1, "a", 100.0, T0), (2, "b", 5.0, T0)]
    rows += [(1, "a", 55.0, T0 + dt.timedelta(hours=9))]
    got = sorted((tuple(r) for r in changes.price_changes(spark.createDataFrame(rows, SCHEMA), slice_seconds=600).collect()), key=repr)
    assert got == brute_changes(rows)
    one_slice = changes.price_changes(spark.createDataFrame(rows, SCHEMA), slice_seconds=10**7).collect()
    assert sorted((tuple(r) for r in one_slice), key=repr) == got


def test_marts_survive_a_stop_after_any_write(spark, tmp_path, monkeypatch):
    from catalog_analytics.operators import marts, staging
    from catalog_analytics.streaming import marts as stream_marts

    schema = spark.createDataFrame([], APP_SCHEMA).schema
    seen, writes = [], [0]
    publish = TableStore.publish

    def stopping(self, versions):
        publish(self, versions)
        writes[0] += 1
        if writes[0] in stops:
            raise KeyboardInterrupt

    monkeypatch.setattr(TableStore, "publish", stopping)
    # Each batch publishes the mart, then the listings; every write is the last of some attempt.
    stops = {1, 2, 3, 4, 5, 6}
    for number, rows in enumerate(FETCH_BATCHES):
        seen += rows
        for _attempt in range(3):
            store = TableStore(spark, str(tmp_path))  # as a restarted process
            current = listings.CurrentListings(spark, store, schema, buckets=2)
            try:
                changes, keep = current.prepare(spark.createDataFrame(rows, APP_SCHEMA))
                stream_marts.releases_mart(store).apply(changes, ("stream", number))
                keep()
                break
            except KeyboardInterrupt:
                continue
        apps = staging.stg_applications(latest_rows(spark.createDataFrame(seen, APP_SCHEMA)))
        mart = stream_marts.releases_mart(TableStore(spark, str(tmp_path))).read()
        assert sorted(mart.collect(), key=repr) == sorted(marts.mart_releases_over_time(apps).collect(), key=repr)


def test_price_tracker_goes_on_after_a_stop_between_its_first_writes(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    first = spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(changes, "price_changes", lambda history: 1 / 0)
        try:
            changes.PriceChangeTracker(spark, store, buckets=4).merge(first)
        except ZeroDivisionError:
            pass
    assert store.current("fetch_history") and not store.current("price_changes")
    tracker = changes.PriceChangeTracker(spark, TableStore(spark, str(tmp_path)), buckets=4)
    tracker.merge(first)
    assert sorted((tuple(r) for r in tracker.changes().collect()), key=repr) == brute_changes(BATCHES[0] + BATCHES[1])


def test_hourly_counts_keep_all_fetches_of_an_export_in_any_order(spark, tmp_path):
    rows = [(i, "a", 1.0, T0 + dt.timedelta(hours=(i * 37) % 1300)) for i in range(60)]
    for files in (1, 4):
        landing = f"{tmp_path}/landing-{files}"
        for i in range(4):
            deliver(spark, rows[i::4], landing, i)
        store = TableStore(spark, f"{tmp_path}/warehouse-{files}")
        counts = changes.hourly_fetch_counts(listings.listing_stream(spark, landing, schema_of(spark), files))
        query = changes.store_window_counts(counts, store, "w", f"{tmp_path}/ckpt-{files}")
        query.awaitTermination()
        assert changes.dropped_fetches(query) == 0
        assert sum(r.n_fetches for r in store.read("w").collect()) == len(rows)


def test_a_batch_is_ranked_once_to_find_its_changes(spark, tmp_path):
    current = listings.CurrentListings(spark, TableStore(spark, f"{tmp_path}/warehouse"), schema_of(spark), buckets=4)
    current.merge(spark.createDataFrame(BATCHES[0], SCHEMA))
    batch = spark.createDataFrame(BATCHES[1], SCHEMA)
    changed = current._changed(batch, latest_rows(batch))
    assert {(r.old and r.old.mat_final_price, r.new.appid) for r in changed.collect()} == {(100.0, 1), (None, 3)}
    # The batch, its stored listings (read for ``old`` and ``new``) and both together.
    assert changed._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number()") == 4
