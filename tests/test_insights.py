"""Listing versions, quarantined listings, company names and keywords on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from catalog_analytics.functions.text import distinct_words, reduced_name
from catalog_analytics.operators.companies import publisher_cohorts
from catalog_analytics.operators.history import listing_history
from catalog_analytics.operators.keywords import genre_keywords
from catalog_analytics.operators.quarantine import split_listings

START = datetime(2025, 9, 1, 23, 0)
FETCHES = "appid BIGINT, name STRING, mat_final_price DOUBLE, updated_at TIMESTAMP"


def at(hours: int) -> datetime:
    return START + timedelta(hours=hours)


def test_listing_versions_across_days_whatever_the_row_order(spark):
    rows = [
        (1, "a", 5.0, at(0)), (1, "a", 5.0, at(2)), (1, "a", 5.0, at(50)),  # one version over three days
        (1, "a", None, at(51)), (1, "a", None, at(80)),
        (1, "a", 5.0, at(81)), (1, "a", 4.0, at(81)), (1, "a", 5.0, at(81)),  # back again; the lower price does not count
        (2, None, None, at(3)),
    ]
    expected = [
        (1, "a", 5.0, at(0), at(51)), (1, "a", None, at(51), at(81)), (1, "a", 5.0, at(81), None), (2, None, None, at(3), None),
    ]
    for given in (rows, rows[::-1]):
        versions = listing_history(spark.createDataFrame(given, FETCHES)).orderBy("appid", "valid_from")
        local = versions.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm") for c in ("valid_from", "valid_to")})
        stored = spark.createDataFrame(expected, "a BIGINT, n STRING, p DOUBLE, f TIMESTAMP, t TIMESTAMP")
        wanted = stored.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm") for c in ("f", "t")})
        assert [tuple(r) for r in local.collect()] == [tuple(r) for r in wanted.collect()]
    assert listing_history(spark.createDataFrame([], FETCHES)).isEmpty()


def test_every_listing_is_usable_or_quarantined_with_the_first_reason(spark):
    dates = {
        "2019-3-7": None, "2003-01-01": None, "2025-12-31": None, "2002-12-31": "outside_window", "2026-1-1": "outside_window",
        "2023-02-29": "bad_date", "2019-3-7\n": "bad_date", " 2019-3-7": "bad_date", "Q3 2026": "bad_date", "": "bad_date", None: "no_date",
    }
    rows = [(i, "x", "dlc", d, START) for i, d in enumerate(dates)] + [(90, None, None, None, START), (91, None, "game", None, START)]
    raw = spark.createDataFrame(rows, "appid BIGINT, name STRING, type STRING, release_date STRING, updated_at TIMESTAMP")
    usable, quarantined = split_listings(raw)
    reasons = {r.appid: r.reason for r in quarantined.collect()}
    assert reasons == {i: why for i, why in enumerate(dates.values()) if why} | {90: "no_type", 91: "no_name"}
    assert dict(usable.dtypes)["release_date"] == "date" and usable.count() == 3


def test_names_compare_alike_whatever_their_case_and_spacing(spark):
    names = ["  Big  \tGames ", "BIG GAMES", "ΟΔΟΣ", "οδοσ", "İzmir", "izmir", " ", None]
    reduced = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n STRING").select(reduced_name("n")).collect()]
    assert reduced == ["big games", "big games", "οδοσ", "οδοσ", "izmir", "izmir", "", None]
    words = spark.createDataFrame([("Éa-2D, éA!",)], "t STRING").select(distinct_words("t")).first()[0]
    assert words == ["éa", "2d"]


def test_keywords_rank_by_lift_and_ignore_repeats(spark):
    blurbs = [(1, "Dark maze"), (2, "dark MAZE maze"), (3, "dark farm"), (4, "farm"), (4, "farm"), (5, None)]
    listings = spark.createDataFrame(blurbs, "appid BIGINT, short_description STRING")
    genres = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (5, "A"), (3, "B"), (4, "B")], "appid BIGINT, genre_description STRING")
    found = genre_keywords(listings, genres, least_games=2).orderBy("genre_description", "rank")
    assert [tuple(r) for r in found.collect()] == [("A", 1, "maze", 2, 2.0), ("A", 2, "dark", 2, 1.3333), ("B", 1, "farm", 2, 2.0)]


def test_cohorts_follow_publishers_from_their_debut(spark):
    rows = [("p", 2010), ("p", 2010), ("p", 2013), ("q", 2010), ("r", 2013)]
    cohorts = publisher_cohorts(spark.createDataFrame(rows, "publisher_name STRING, release_year BIGINT"))
    assert {tuple(r) for r in cohorts.collect()} == {(2010, 0, 2, 2, 100.0), (2010, 3, 2, 1, 50.0), (2013, 0, 1, 1, 100.0)}
