"""storeweek: a PySpark engine for a weekly multi-store retail warehouse.

The library turns landed sales, store-feature and store-dimension feeds into
typed warehouse tables, checks their quality and answers the business questions
asked of them (holiday, promotion, unemployment, fuel price, store and
department performance). Everything is expressed with the DataFrame API so that
Catalyst plans it and the work is spread over the cluster.

Sub-packages:

* ``functions``  column expressions: typed parsing of dirty text, calendar rules
* ``operators``  DataFrame -> DataFrame steps: cleaning, validation, reports,
  quality checks, time series, approximate answers, models
* ``sources``    reading and writing: feed tables, CSV, landing trees,
  warehouse tables, JDBC
* ``plans``      runnable jobs over a folder of feed tables
* ``streaming``  incremental ingestion with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
