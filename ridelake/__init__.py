"""ridelake: ride-transaction analytics on Spark.

Ride lines travel as doubly JSON-encoded messages on a topic or as delimited
files. ridelake decodes and parses them into 13 text columns, cleans them,
validates them with declarative expectation suites and, only when a suite
passes, publishes ride-count and fare marts partitioned by pickup month.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame, SQL and Structured Streaming operators, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
