"""Streaming jobs over the ride topic, run until every available record is processed.

Each job reads ``ride_messages`` of a folder of tables as an offline topic,
runs its streaming query with an available-now trigger and a checkpoint under
a fresh job folder, and returns what the query produced as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.ingest import CONSUME_RIDE_TOPIC_SQL, LANDED_SCHEMA, ride_messages_source
from ridelake.plans.marts import mart_sql
from ridelake.schema import DEFAULT_TOPIC, MONTH, RIDE_SCHEMA, mart_schema
from ridelake.sources.tables import read_dataset
from ridelake.sources.topics import SOURCE_COLUMNS, TopicSource
from ridelake.streaming import stateful
from ridelake.streaming.feed import LATE_BATCH_SCHEMA, watch_late_records
from ridelake.streaming.ingest import POSITION, drain, land, parse_records, read_landed, snapshot
from ridelake.streaming.quality import validate_batches
from ridelake.workspace import job_folder, read_table

SOURCE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def stream_source(spark: SparkSession, tables_dir: str, topics: str = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """Subscribe to a comma-separated topic list from the earliest record; return what was read.

    ``options`` reach the source unchanged (for example ``maxFilesPerTrigger``
    offline, ``minPartitions`` or ``maxOffsetsPerTrigger`` on Kafka).
    """
    work = job_folder(spark, "stream_source")
    records = ride_messages_source(tables_dir, **options).stream(spark, topics)
    cols = [c for c in SOURCE_COLUMNS if c in ("topic", "partition", "offset", "timestamp", "value")]
    query = (
        records.select(*cols)
        .writeStream.format("parquet")
        .option("path", f"{work}/records")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return spark.read.schema(SOURCE_SCHEMA).parquet(f"{work}/records")


def stream_parse(spark: SparkSession, tables_dir: str, source: TopicSource | None = None) -> DataFrame:
    """Decode and parse every rides-topic record as a stateless append stream; return the landed rows."""
    work = job_folder(spark, "stream_parse")
    source = source or ride_messages_source(tables_dir)
    drain(land(parse_records(source.stream(spark)), f"{work}/landing", f"{work}/checkpoint"))
    return read_landed(spark, f"{work}/landing", LANDED_SCHEMA)


def stream_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the rides topic into a landing sink, then clean what landed as one batch."""
    work = job_folder(spark, "stream_snapshot")
    drain(land(parse_records(ride_messages_source(tables_dir).stream(spark)), f"{work}/landing", f"{work}/checkpoint"))
    return snapshot(read_landed(spark, f"{work}/landing", LANDED_SCHEMA))


def stream_dedup_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each distinct complete ride row once, at its first arrival."""
    work = job_folder(spark, "stream_dedup")
    rows = stateful.distinct_complete_rows(parse_records(ride_messages_source(tables_dir).stream(spark)))
    drain(land(rows, f"{work}/rows", f"{work}/checkpoint"))
    return spark.read.schema(RIDE_SCHEMA).parquet(f"{work}/rows")


def stream_rides_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month mart over distinct complete rows, state kept in the checkpoint."""
    work = job_folder(spark, "stream_month")
    totals = stateful.month_totals(parse_records(ride_messages_source(tables_dir).stream(spark)))
    drain(stateful.write_month_totals(totals, f"{work}/mart", f"{work}/checkpoint"))
    return read_dataset(spark, f"{work}/mart", mart_schema(MONTH))


def stream_hourly_windows_watermark(spark: SparkSession, tables_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Rides per one-hour pickup window, each window emitted once the watermark passes it.

    Rides picked up after their record arrived are set aside in a dataset of their own.
    """
    work = job_folder(spark, "stream_hourly")
    parsed = parse_records(ride_messages_source(tables_dir).stream(spark), (*POSITION, "timestamp"))
    drain(land(stateful.hourly_windows(parsed, lateness), f"{work}/windows", f"{work}/checkpoint"))
    drain(land(stateful.pickups_after_arrival(parsed), f"{work}/wrong-times", f"{work}/checkpoint-wrong-times"))
    schema = "window_start timestamp, window_end timestamp, rides bigint, total_fare_amount double, average_fare_amount double"
    return spark.read.schema(schema).parquet(f"{work}/windows")


def stream_quality_per_batch(
    spark: SparkSession, tables_dir: str, suite_name: str = "rides_default", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate each micro-batch's clean rows with a suite; failing batches go to quarantine.

    Returns the per-batch reports with the batch id and whether it passed.
    """
    work = job_folder(spark, "stream_quality")
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    parsed = parse_records(ride_messages_source(tables_dir, **options).stream(spark))
    suites = read_table(spark, tables_dir, "expectation_suites")
    query = validate_batches(
        parsed, suites, suite_name, f"{work}/accepted", f"{work}/quarantine", f"{work}/reports", f"{work}/checkpoint"
    )
    drain(query)
    return spark.read.parquet(f"{work}/reports").orderBy("batch_id", "expectation_index")


def stream_late_records_per_batch(
    spark: SparkSession, tables_dir: str, topics: str = "transactions,transactions_backfill", **options: str
) -> DataFrame:
    """Per micro-batch of the ride topics: records, late records and the longest delay."""
    work = job_folder(spark, "stream_late")
    records = ride_messages_source(tables_dir, **options).stream(spark, topics)
    drain(watch_late_records(records, f"{work}/batches", f"{work}/checkpoint"))
    return spark.read.schema(LATE_BATCH_SCHEMA).parquet(f"{work}/batches").orderBy("batch_id")


def drain_topics(spark: SparkSession, source: TopicSource, work: str, topics: Iterable[str] = (DEFAULT_TOPIC,)) -> DataFrame:
    """Land every available record of ``topics`` under ``work``; return all rows landed so far."""
    parsed = parse_records(source.stream(spark, list(topics)))
    drain(land(parsed, f"{work}/landing", f"{work}/checkpoints/landing"))
    return read_landed(spark, f"{work}/landing", LANDED_SCHEMA)



# --- SQL statements of the same results ---

STREAM_SOURCE_SQL = (
    'SELECT topic, "partition", "offset", "timestamp", value FROM ride_messages WHERE topic IN (\'transactions\')'
)
STREAM_RIDES_PER_MONTH_SQL = mart_sql(CONSUME_RIDE_TOPIC_SQL, MONTH)
