"""The streamed publisher mart against a rebuild, on small made-up listings and links."""

from __future__ import annotations

import datetime as dt

from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.operators.marts import mart_publisher_stats
from catalog_analytics.operators.staging import stg_application_publishers, stg_applications
from catalog_analytics.sinks.tables import TableStore
from catalog_analytics.streaming.listings import listing_stream
from catalog_analytics.streaming.publishers import PublisherStats, maintain_publisher_stats

FETCHES = (
    "appid BIGINT, name STRING, type STRING, is_free BOOLEAN, release_date STRING, metacritic_score DOUBLE, "
    "mat_initial_price DOUBLE, mat_final_price DOUBLE, mat_discount_percent DOUBLE, mat_currency STRING, "
    "mat_achievement_count DOUBLE, updated_at TIMESTAMP"
)
LINKS = "appid BIGINT, publisher_id BIGINT"
PUBLISHERS = "publisher_id BIGINT, publisher_name STRING"
T0 = dt.datetime(2025, 8, 10)


def fetch(appid, hour, type_="game", free=False, price=999.0, discount=0.0):
    return (appid, f"App {appid}", type_, free, "2020-05-01", None, price, price, discount, "USD", None, T0 + dt.timedelta(hours=hour))


# Links ahead of their games, a game that becomes a DLC and comes back, a late older fetch,
# repeated links, and two publisher ids of one name.
BATCHES = [
    ([fetch(1, 0), fetch(2, 0, free=True, price=None)], [(1, 1), (2, 1), (3, 1), (3, 1), (None, 1), (1, None)]),
    ([], [(1, 2), (1, 1), (9, 1)]),
    ([fetch(3, 1, discount=25.0), fetch(1, 5, type_="dlc")], []),
    ([fetch(1, 3, price=5.0), fetch(2, 2, price=None, discount=None)], [(2, 3), (3, 2)]),
    ([fetch(1, 9, price=1499.0, discount=50.0)], [(3, 3), (2, 99)]),
]


def rebuilt(spark, fetches, links, publishers, min_games):
    apps = stg_applications(latest_rows(spark.createDataFrame(fetches, FETCHES)))
    links = stg_application_publishers(spark.createDataFrame(links, LINKS))
    return sorted((tuple(r) for r in mart_publisher_stats(apps, links, publishers, min_games).collect()), key=repr)


def streamed(stats, min_games):
    return sorted((tuple(r) for r in stats.read(min_games).collect()), key=repr)


def lookup(spark):
    return spark.createDataFrame([(1, "North"), (2, "North"), (3, "South"), (3, "Also South")], PUBLISHERS)


def test_mart_equals_a_rebuild_after_every_batch_in_any_order(spark, tmp_path):
    publishers = lookup(spark)
    for turn, batches in enumerate((BATCHES, BATCHES[::-1])):
        # Two batches beside the table at most, so it is also rewritten on the way.
        stats = PublisherStats(TableStore(spark, f"{tmp_path}/{turn}"), publishers, most_batches=2)
        fetches, links = [], []
        for fetched, linked in batches:
            fetches, links = fetches + fetched, links + linked
            stats.apply(spark.createDataFrame(fetched, FETCHES), spark.createDataFrame(linked, LINKS))
            for min_games in (1, 2):
                assert streamed(stats, min_games) == rebuilt(spark, fetches, links, publishers, min_games)
        assert streamed(stats, 3)[0][:2] == ("North", 3)


def test_a_stop_after_any_write_neither_loses_nor_repeats_rows(spark, tmp_path, monkeypatch):
    publish = TableStore.publish

    def stopping(self, versions):
        publish(self, versions)
        raise KeyboardInterrupt

    monkeypatch.setattr(TableStore, "publish", stopping)
    fetches, links = [], []
    for number, (fetched, linked) in enumerate(BATCHES[:3]):
        fetches, links = fetches + fetched, links + linked
        stops = 0
        for _attempt in range(2):
            stats = PublisherStats(TableStore(spark, str(tmp_path)), lookup(spark))  # as a restarted process
            try:
                stats.apply(spark.createDataFrame(fetched, FETCHES), spark.createDataFrame(linked, LINKS), ("stream", number))
            except KeyboardInterrupt:
                stops += 1
        assert stops == 1  # the second attempt finds the batch stored
        reopened = PublisherStats(TableStore(spark, str(tmp_path)), lookup(spark))
        assert streamed(reopened, 1) == rebuilt(spark, fetches, links, lookup(spark), 1)


def test_two_streams_of_files_feed_one_mart(spark, tmp_path):
    fetches, links = [], []
    for i, (fetched, linked) in enumerate(BATCHES):
        fetches, links = fetches + fetched, links + linked
        spark.createDataFrame(fetched, FETCHES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/fetches")
        spark.createDataFrame(linked, LINKS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/links")
        if i in (1, 4):
            stats = PublisherStats(TableStore(spark, f"{tmp_path}/store"), lookup(spark))
            streams = [
                listing_stream(spark, f"{tmp_path}/{name}", spark.createDataFrame([], schema).schema, files_per_batch=2)
                for name, schema in (("fetches", FETCHES), ("links", LINKS))
            ]
            maintain_publisher_stats(*streams, stats, f"{tmp_path}/checkpoint").awaitTermination()
            assert streamed(stats, 1) == rebuilt(spark, fetches, links, lookup(spark), 1)
