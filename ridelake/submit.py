"""The ride ingest as a program for ``spark-submit``.

    spark-submit ridelake/submit.py CHECKPOINT SERVERS TOPICS

with the repository's folder on PYTHONPATH, reads every available record of the comma-separated TOPICS, saves the clean
rides as table ``TAXI_TRANSACTIONS`` and ends. SERVERS lists message servers as
``host:port``, separated by commas; anything else is taken for a folder of
Parquet files that holds the records. Run again with the same CHECKPOINT, it
reads only records that are new.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.messages import topic_list
from ridelake.plans.ingest import consume, ride_messages_source
from ridelake.sources.topics import TopicSource
from ridelake.workspace import job_folder

_SERVERS = re.compile(r"[\w.-]+:\d+(,[\w.-]+:\d+)*")


def run(spark: SparkSession, arguments: Sequence[str]) -> DataFrame:
    """Ingest with the program's three arguments; return the clean ride table."""
    if len(arguments) != 3:
        raise SystemExit("usage: submit.py CHECKPOINT SERVERS TOPICS")
    checkpoint, servers, topics = arguments
    kafka = _SERVERS.fullmatch(servers)
    source = TopicSource.kafka(servers) if kafka else TopicSource.parquet_folder(servers)
    return consume(spark, source, checkpoint.rstrip("/"), topic_list(topics))


def submit_ride_job(spark: SparkSession, tables_dir: str, topics: str = "transactions,transactions_backfill") -> DataFrame:
    """Run the program over the ``ride_messages`` table, live and backfilled rides together."""
    return run(spark, [job_folder(spark, "submitted"), ride_messages_source(tables_dir).folder, topics])


if __name__ == "__main__":
    run(SparkSession.builder.appName("ride-ingest").getOrCreate(), sys.argv[1:])
