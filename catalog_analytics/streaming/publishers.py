"""The publisher mart kept current while listings and publisher links both stream in.

A publisher's distinct games cannot be kept as one running number, since a game may
change, leave, or arrive after its links. So a batch looks up the stored rows of the
games it touches and works out what those games gave their publishers before it and
what they give now. A game counts once for a publisher however many links join them,
so the difference also tells how many distinct games were won or lost.

Each batch adds three small sets of rows to stored tables: changed listings, link
counts and differences per publisher. They are published together with the batch's
number, so a batch replayed after a stop is neither lost nor counted twice. After
``most_batches`` of them the tables are written anew in their shortest form.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.functions.measures import guarded_price_cents, price_guard, rounded_pct
from catalog_analytics.operators.latest import latest_rows
from catalog_analytics.operators.marts import MIN_COMPANY_GAMES
from catalog_analytics.operators.staging import stg_application_publishers, stg_applications
from catalog_analytics.session import checkpoint_root
from catalog_analytics.sinks.latest import MOST_BATCHES
from catalog_analytics.sinks.tables import TableStore

LINK = ["appid", "publisher_id"]


def _given(games: DataFrame, links: DataFrame, publishers: DataFrame, sign: int) -> DataFrame:
    """What each game gives each of its publishers, times ``sign``; ``links`` has ``n_links`` per game and publisher id."""
    named = links.join(publishers, "publisher_id").groupBy("publisher_name", "appid").agg(F.sum("n_links").alias("n"))
    n = F.col("n") * sign

    def rows(condition: Column) -> Column:
        return F.when(condition, n).otherwise(0)

    discount = F.col("mat_discount_percent")
    return named.join(stg_applications(games), "appid").select(
        "publisher_name",
        F.lit(sign).cast("bigint").alias("n_games"),
        n.alias("n_rows"),
        rows(F.col("is_free")).alias("n_free"),
        rows(~F.col("is_free")).alias("n_paid"),
        rows(price_guard()).alias("n_priced"),
        F.coalesce(guarded_price_cents() * n, F.lit(0.0)).alias("price_cents"),
        rows(discount.isNotNull()).alias("n_discounts"),
        F.coalesce(discount * 10 * n, F.lit(0.0)).alias("discount_tenths"),
    )


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


class PublisherStats:
    """The publisher mart over the newest fetch of every listing and all links seen so far.

    ``publishers`` is the staged lookup, which must stay the same between batches.
    """

    def __init__(self, store: TableStore, publishers: DataFrame, name: str = "publisher_stats", most_batches: int = MOST_BATCHES):
        checkpoint_root(store.spark)
        self.store, self.publishers, self.most_batches = store, publishers, most_batches
        self.listings, self.links, self.sums = (f"{name}__{part}" for part in ("listings", "links", "sums"))

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return self.store.read(name).select(*like.columns) if self.store.current(name) else like.where(F.lit(False))

    def apply(self, fetches: DataFrame, links: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Take in raw listing rows and raw links, either of which may be empty.

        ``batch`` names the stream and the batch's number; a batch that is already
        stored is skipped.
        """
        stored = self.store.current(self.sums)
        if batch and stored and stored.note:
            stream, number = json.loads(stored.note)
            if stream == batch[0] and batch[1] <= number:
                return
        fetched = latest_rows(fetches)
        arrived = stg_application_publishers(links).groupBy(*LINK).agg(F.count(F.lit(1)).alias("n_links"))
        touched = fetched.select("appid").union(arrived.select("appid")).distinct()

        # Both tables hold rows of this batch's games only, so each is stored once and then read several times.
        before = latest_rows(self._stored(self.listings, fetched).join(touched, "appid", "left_semi"))
        after = latest_rows(before.unionByName(fetched))
        old, new = (side.select("appid", F.struct(*fetched.columns).alias(name)) for side, name in ((before, "old"), (after, "new")))
        games = new.join(old, "appid", "left").select("old", "new").checkpoint()
        known = self._stored(self.links, arrived).join(touched, "appid", "left_semi")
        counts = known.withColumn("is_new", F.lit(False)).unionByName(arrived.withColumn("is_new", F.lit(True))).checkpoint()

        lost = _given(games.where("old IS NOT NULL").select("old.*"), counts.where("NOT is_new").drop("is_new"), self.publishers, -1)
        won = _given(games.select("new.*"), counts.drop("is_new"), self.publishers, 1)
        changes = _summed(lost.unionByName(won), "publisher_name")
        self._add(
            {
                self.listings: games.where(~F.col("old").eqNullSafe(F.col("new"))).select("new.*"),
                self.links: counts.where("is_new").drop("is_new"),
                self.sums: changes.where(reduce(Column.__or__, [F.col(c) != 0 for c in changes.columns[1:]])),
            },
            json.dumps(batch) if batch else None,
        )

    def _add(self, rows: dict[str, DataFrame], note: str | None) -> None:
        """Store the rows beside those present, all three tables at once for readers."""
        present = self.store.current(self.sums) is not None
        add = self.store.prepare_append if present else self.store.prepare
        self.store.publish({name: add(df, name, note=note)[0] for name, df in rows.items()})
        if len(self.store.current(self.sums).folders) > self.most_batches:
            shortest = {
                self.listings: latest_rows(self.store.read(self.listings)),
                self.links: _summed(self.store.read(self.links), *LINK),
                self.sums: self._totals(),
            }
            note = self.store.current(self.sums).note
            self.store.publish({name: self.store.prepare(df, name, note=note)[0] for name, df in shortest.items()})

    def _totals(self) -> DataFrame:
        return _summed(self.store.read(self.sums), "publisher_name").where("n_rows != 0")

    def read(self, min_games: int = MIN_COMPANY_GAMES) -> DataFrame:
        """The finished mart: publishers with at least ``min_games`` distinct games."""

        def mean(total: str, count: str) -> Column:
            return F.round(F.try_divide(F.col(total), F.col(count)))

        return self._totals().where(F.col("n_games") >= min_games).select(
            "publisher_name",
            F.col("n_games").alias("total_games"),
            F.col("n_free").alias("free_games"),
            F.col("n_paid").alias("paid_games"),
            rounded_pct(F.col("n_free"), F.col("n_rows")).alias("free_games_pct"),
            (mean("price_cents", "n_priced") / 100).alias("avg_price_usd"),
            (mean("discount_tenths", "n_discounts") / 10).alias("avg_discount_pct"),
        )


def maintain_publisher_stats(
    fetches: DataFrame, links: DataFrame, stats: PublisherStats, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``stats`` current from a stream of listing rows and one of links.

    One query reads both streams, so that one checkpoint covers them and no two
    batches change the stored tables at the same time.
    """
    both = fetches.select(F.struct("*").alias("fetch")).unionByName(
        links.select(F.struct("*").alias("link")), allowMissingColumns=True
    )

    def process(batch: DataFrame, number: int) -> None:
        fetched = batch.where("fetch IS NOT NULL").select("fetch.*")
        stats.apply(fetched, batch.where("link IS NOT NULL").select("link.*"), (checkpoint, number))

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()
