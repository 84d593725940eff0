"""Jobs over topic records and ride file lines as batch tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.rides import calendar_keys
from ridelake.operators import feed, history
from ridelake.operators.messages import cast_payload, decode_messages, encode_messages, filter_topic
from ridelake.operators.quarantine import rejected_records
from ridelake.operators.rides import parse_rides
from ridelake.schema import CALENDAR_KEYS, DEFAULT_TOPIC, RAW_FIELDS
from ridelake.sources.lines import scan_lines
from ridelake.sources.topics import TopicSink
from ridelake.streaming.ingest import parse_records
from ridelake.workspace import job_folder, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_messages")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_file_lines")


def filter_topic_records(spark: SparkSession, tables_dir: str, topics: Iterable[str] = (DEFAULT_TOPIC,)) -> DataFrame:
    """Records of the configured topics only, all columns unchanged, before any decoding."""
    return filter_topic(_messages(spark, tables_dir), list(topics)).select("topic", "partition", "offset", "value")


def cast_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rides-topic record's payload as UTF-8 text."""
    records = filter_topic(_messages(spark, tables_dir)).select("partition", "offset", "value")
    return cast_payload(records)


def decode_all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original ride line of every record of every topic, NULL when it does not decode."""
    return decode_messages(_messages(spark, tables_dir))


def encode_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride file line encoded as a topic payload."""
    return encode_messages(_lines(spark, tables_dir))


def parse_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight positional fields of every ride file line, header included."""
    return parse_rides(_lines(spark, tables_dir), keep=["file_name", "line_no"])


def calendar_keys_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup time text and its five calendar keys for every ride file line."""
    pickup = F.get(F.split(F.col("line"), ",", -1), 2)
    keys = calendar_keys(F.col("pickup_datetime"))
    lines = _lines(spark, tables_dir).select("file_name", "line_no", pickup.alias("pickup_datetime"))
    return lines.select("file_name", "line_no", "pickup_datetime", *[keys[c].alias(c) for c in CALENDAR_KEYS])


def message_volume_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, NULL payloads and payload bytes per topic per UTC hour of arrival."""
    return feed.message_volume_per_hour(_messages(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once on a topic."""
    return feed.redelivered_messages(_messages(spark, tables_dir))


def late_rides_by_month(
    spark: SparkSession, tables_dir: str, topics: Iterable[str] = (DEFAULT_TOPIC, "transactions_backfill")
) -> DataFrame:
    """Per pickup month: ride records, those arriving after the month ended, longest delay."""
    return feed.late_rides_by_month(filter_topic(_messages(spark, tables_dir), list(topics)))


def month_mart_history(
    spark: SparkSession, tables_dir: str, topics: Iterable[str] = (DEFAULT_TOPIC, "transactions_backfill")
) -> DataFrame:
    """Each pickup month's rides and fares as they stood after every month in which rides of it arrived."""
    records = filter_topic(_messages(spark, tables_dir), list(topics))
    return history.month_mart_history(parse_records(records, keep=["timestamp"]))


def quarantine_rejected_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides-topic records that yield no clean row, written to their own dataset with the reason."""
    rejected = rejected_records(filter_topic(_messages(spark, tables_dir)))
    path = f"{job_folder(spark, 'quarantine')}/rejected_rides"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema("partition int, offset bigint, line string, reason string").parquet(path)


def publish_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every record with a payload as an unkeyed message, offline, and read them back."""
    messages = _messages(spark, tables_dir).where(F.col("value").isNotNull()).select("topic", "value")
    sink = TopicSink.parquet_folder(f"{job_folder(spark, 'messages')}/topic")
    sink.publish(messages)
    return sink.read_back(spark)


def publish_ride_files(spark: SparkSession, folder: str, sink: TopicSink, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish every line of every file under ``folder``, header included, as one message.

    Each line is encoded as a topic payload and sent without a key and
    without pacing. Returns the published messages with the line they came
    from; they are checkpointed first, so what is returned is what was sent.
    """
    lines = scan_lines(spark, folder)
    messages = encode_messages(lines).withColumn("topic", F.lit(topic)).checkpoint(eager=True)
    sink.publish(messages)
    return messages.select("file_name", "line_no", "topic", "value")


# --- SQL statements of the same results ---

FILTER_TOPIC_SQL = 'SELECT topic, "partition", "offset", value FROM ride_messages WHERE topic IN (\'transactions\')'
CAST_PAYLOAD_SQL = (
    "SELECT \"partition\", \"offset\", decode(value) AS value_text FROM ride_messages WHERE topic = 'transactions'"
)
PARSE_RIDES_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"string_split(line, ',')[{i + 1}] AS {name}" for i, name in enumerate(RAW_FIELDS)
) + " FROM ride_file_lines"
CALENDAR_KEYS_SQL = (
    "WITH p AS (SELECT file_name, line_no, string_split(line, ',')[3] AS pickup_datetime FROM ride_file_lines), "
    "h AS (SELECT *, split_part(pickup_datetime, ':', 1) AS hour FROM p) "
    "SELECT file_name, line_no, pickup_datetime, substr(pickup_datetime, 1, 4) AS pickup_year, "
    "substr(pickup_datetime, 1, 7) AS pickup_year_month, substr(pickup_datetime, 1, 10) AS pickup_date, "
    "hour, string_split(hour, ' ')[2] AS pickup_hour FROM h"
)
MESSAGE_VOLUME_PER_HOUR_SQL = (
    "SELECT topic, make_timestamp((epoch_us(\"timestamp\") // 3600000000) * 3600000000) AS hour_start, "
    "CAST(count(*) AS BIGINT) AS records, CAST(count(*) - count(value) AS BIGINT) AS null_values, "
    "CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes FROM ride_messages GROUP BY ALL"
)
REDELIVERED_MESSAGES_SQL = (
    "SELECT topic, value, CAST(count(*) AS BIGINT) AS copies, min(\"timestamp\") AS first_timestamp, "
    "max(\"timestamp\") AS last_timestamp FROM ride_messages WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2"
)
PUBLISH_MESSAGES_SQL = "SELECT topic, value FROM ride_messages WHERE value IS NOT NULL"


def _quarantine_sql() -> str:
    from ridelake.plans.ingest import DECODED_LINES_SQL, rides_from_lines_sql
    from ridelake.schema import RIDE_COLUMNS

    rows = rides_from_lines_sql(f"({DECODED_LINES_SQL}) WHERE topic = 'transactions'", '"partition", "offset", line')
    cols = ", ".join(RIDE_COLUMNS)
    missing = " OR ".join(f"{c} IS NULL" for c in RAW_FIELDS)
    return (
        f"WITH r AS ({rows}), t AS (SELECT *, CASE WHEN line IS NULL THEN 'undecodable' "
        f"WHEN {missing} THEN 'missing_field' WHEN pickup_hour IS NULL THEN 'no_pickup_hour' END AS reason FROM r), "
        f"d AS (SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY \"partition\", \"offset\") AS rn "
        "FROM t WHERE reason IS NULL) "
        "SELECT \"partition\", \"offset\", line, reason FROM t WHERE reason IS NOT NULL "
        "UNION ALL SELECT \"partition\", \"offset\", line, 'duplicate' FROM d WHERE rn > 1"
    )


QUARANTINE_REJECTED_RIDES_SQL = _quarantine_sql()


def _late_rides_sql() -> str:
    from ridelake.plans.ingest import decoded_lines_sql

    return (
        f"WITH d AS ({decoded_lines_sql('topic, \"timestamp\"')}), "
        "p AS (SELECT \"timestamp\", string_split(line, ',')[3] AS pickup_datetime FROM d "
        "WHERE topic IN ('transactions', 'transactions_backfill')), "
        "t AS (SELECT *, CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC') "
        "THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S UTC') END AS pickup_ts FROM p) "
        "SELECT substr(pickup_datetime, 1, 7) AS pickup_year_month, CAST(count(*) AS BIGINT) AS records, "
        "CAST(count(*) FILTER (WHERE epoch_us(\"timestamp\") >= epoch_us(date_trunc('month', pickup_ts) + INTERVAL 1 MONTH)) AS BIGINT) AS late_records, "
        "max((epoch_us(\"timestamp\") - epoch_us(pickup_ts)) / 3600000000.0) AS max_delay_hours "
        "FROM t WHERE pickup_ts IS NOT NULL GROUP BY 1"
    )


LATE_RIDES_BY_MONTH_SQL = _late_rides_sql()
