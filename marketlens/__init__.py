"""marketlens: news-and-market-price analytics as composable Spark DataFrame jobs.

The library cleans scraped news and vendor price bars, aligns them in time
(4-hour blocks, minutes, daily as-of), mines text, fits per-symbol models and
traces the strongest signals back to the articles behind them.  Every public
function is a ``DataFrame -> DataFrame`` step or a job of ``(spark, tables_dir)``
that reads the landed Parquet tables and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
