"""A small edge-case catalog whose marts can be worked out by hand.

All listings, genres and publishers here are made up for the tests.

The listings cover the window's first and last days, a half-cent mean, free
listings without prices, the price cap, a non-USD price, a NULL free flag,
lower-case currency, and rows that staging must drop. Genre and publisher ids
share names so that groups must merge by name.
"""

from __future__ import annotations

APPS_SCHEMA = (
    "appid BIGINT, name STRING, type STRING, is_free BOOLEAN, release_date STRING, metacritic_score DOUBLE, "
    "mat_initial_price DOUBLE, mat_final_price DOUBLE, mat_discount_percent DOUBLE, mat_currency STRING, "
    "mat_achievement_count DOUBLE"
)

APPS = [
    (1, "Alpha", "game", False, "2003-01-01", 80.0, 1998.0, 999.0, 50.0, "USD", 10.0),
    (2, "Beta", "game", False, "2003-06-15", 85.0, 1000.0, 1000.0, 0.0, "USD", None),
    (3, "Gamma", "game", True, "2003-12-31", None, None, None, None, None, None),
    (4, "Delta", "game", False, "2012-03-01", None, 20000.0, 20000.0, 0.0, "USD", 5.0),
    (5, "Epsilon", "game", False, "2012-04-01", 70.0, 20001.0, 20001.0, 0.0, "USD", None),
    (6, "Zeta", "game", False, "2024-02-29", None, 2000.0, 1500.0, 25.0, "EUR", None),
    (7, "Eta", "game", None, "2024-05-05", 91.0, 0.0, 0.0, None, "USD", None),
    (8, "Theta", "game", True, "2024-07-07", None, 499.0, 499.0, 0.0, "USD", None),
    (9, "Iota", "game", True, "2025-12-31", None, None, None, None, None, None),
    (10, "Kappa", "game", False, "2025-01-01", None, 500.0, 500.0, 0.0, "usd", None),
    (11, "Early", "game", False, "2002-12-31", 50.0, 100.0, 100.0, 0.0, "USD", None),
    (12, "Late", "game", False, "2026-01-01", 50.0, 100.0, 100.0, 0.0, "USD", None),
    (13, "Addon", "dlc", False, "2012-01-01", 50.0, 100.0, 100.0, 0.0, "USD", None),
    (14, None, "game", False, "2012-01-01", 50.0, 100.0, 100.0, 0.0, "USD", None),
    (15, "Undated", "game", False, None, 50.0, 100.0, 100.0, 0.0, "USD", None),
    (16, "Cased", "Game", False, "2012-01-01", 50.0, 100.0, 100.0, 0.0, "USD", None),
]

LOOKUP_SCHEMA = "id BIGINT, name STRING"
GENRES = [(1, "Action"), (2, "Indie"), (3, "Indie"), (4, None), (5, "Unused")]
GENRE_LINKS_SCHEMA = "appid BIGINT, genre_id BIGINT"
GENRE_LINKS = [
    (1, 1), (2, 1), (3, 1), (1, 2), (1, 3), (4, 2), (7, 2), (8, 2), (8, 2), (5, 4), (6, 99), (13, 1), (None, 1), (9, None),
]
PUBLISHERS = [(1, "Ten"), (2, "Nine"), (3, "Split"), (4, "Split"), (5, None)]
PUBLISHER_LINKS_SCHEMA = "appid BIGINT, publisher_id BIGINT"
PUBLISHER_LINKS = (
    [(a, 1) for a in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10)]
    + [(a, 2) for a in (1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 13)]
    + [(a, 3) for a in (1, 2, 3, 4, 5)]
    + [(a, 4) for a in (6, 7, 8, 9, 10)]
    + [(1, 5), (None, 1), (1, None)]
)

EXPECTED_RELEASES = {
    2003: (3, 1, 2, 10.0, 82.5, 33.3),
    2012: (2, 0, 2, 200.0, 70.0, 0.0),
    2024: (3, 1, 1, 4.99, 91.0, 33.3),
    2025: (2, 1, 1, None, None, 50.0),
}
EXPECTED_GENRE_DISTRIBUTION = {
    "Action": (3, 1, 2, 10.0, 82.5, 33.3),
    "Indie": (6, 2, 3, 45.99, 83.7, 33.3),
}
EXPECTED_GENRE_TRENDS = {
    ("Action", 2003): (3, 1, 33.3, 10.0),
    ("Indie", 2003): (2, 0, 0.0, 9.99),
    ("Indie", 2012): (1, 0, 0.0, 200.0),
    ("Indie", 2024): (3, 2, 66.7, 4.99),
}
EXPECTED_PUBLISHER_STATS = {
    "Split": (10, 3, 6, 30.0, 56.25, 10.7),
    "Ten": (10, 4, 6, 36.4, 56.25, 10.7),
}


def frames(spark):
    """The fixture as raw DataFrames keyed by table name."""
    return {
        "applications": spark.createDataFrame(APPS, APPS_SCHEMA),
        "genres": spark.createDataFrame(GENRES, LOOKUP_SCHEMA),
        "application_genres": spark.createDataFrame(GENRE_LINKS, GENRE_LINKS_SCHEMA),
        "publishers": spark.createDataFrame(PUBLISHERS, LOOKUP_SCHEMA),
        "application_publishers": spark.createDataFrame(PUBLISHER_LINKS, PUBLISHER_LINKS_SCHEMA),
    }
