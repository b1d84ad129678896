"""pitwall: motor-racing analytics on Apache Spark.

The package turns landed results-feed data into typed tables, per-result
features, reports, forecasts with intervals, and retrieval-backed
explanations.  Every operator is a DataFrame-to-DataFrame function built on
Spark SQL, MLlib and Structured Streaming, so the same code runs on a laptop
and on a cluster.

Modules:

* ``pitwall.sources``    readers and writers: feed payloads, stored tables,
                         CSV exports, news, document corpora, live timing.
* ``pitwall.functions``  column expressions shared by operators (parsers,
                         formatters).
* ``pitwall.operators``  table operators: cleaning, windows, reports, splits,
                         retrieval, explanations and forecasting.
* ``pitwall.plans``      end-to-end jobs that read a folder of tables.
* ``pitwall.streaming``  restartable Structured Streaming landing jobs.
"""

__version__ = "0.1.0"
