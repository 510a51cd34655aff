"""Analytics over a game store's catalog, built on Spark DataFrames.

The package ingests the store's CSV exports into a Parquet lake, cleans them in
staging models, aggregates marts by year, genre, category, publisher and
developer, answers dashboard and headline questions over the marts, and checks
the results with declarative data-quality tests.

Layout:

- ``sources``: reading catalog tables, CSV discovery, scanning and typing, the
  Parquet lake and the raw-table load.
- ``sinks``: publishing views and atomically replaced, partitioned or
  clustered tables.
- ``functions``: column builders shared by every model (guarded means,
  rounded ratios, release-date parsing).
- ``operators``: staging models, bridge joins, marts, reports, data checks,
  deduplication, approximate and graph analytics.
- ``plans``: runnable jobs of ``(spark, catalog_dir)`` that read the catalog
  tables and compose the operators.
- ``streaming``: Structured Streaming versions of the ingest and marts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
