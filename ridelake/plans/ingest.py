"""Ingest jobs: topic or file lines to the clean ride table ``TAXI_TRANSACTIONS``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.rides import clean_rides, dedup_rows, drop_incomplete, ride_rows
from ridelake.operators.typed import typed_rides
from ridelake.schema import DEFAULT_TOPIC, RIDE_COLUMNS, RIDE_SCHEMA, RIDE_TABLE
from ridelake.sources.tables import save_month_table, save_table, scan_table, text_months
from ridelake.sources.topics import TopicSource
from ridelake.streaming.ingest import drain, land, parse_records, read_landed, snapshot
from ridelake.workspace import job_folder, read_table, table_path

TYPED_TABLE = "TYPED_RIDES"
LANDED_SCHEMA = "partition int, offset bigint, " + ", ".join(f"{c} string" for c in RIDE_COLUMNS)


def ride_messages_source(tables_dir: str, **options: str) -> TopicSource:
    """The ``ride_messages`` table of a folder of tables, read as an offline topic.

    The path is given as a pattern with one alternative. Spark then resolves it
    on whatever storage holds it, and takes a single file as well as a folder
    of part files.
    """
    folder, _, name = table_path(tables_dir, "ride_messages").rpartition("/")
    return TopicSource.parquet_folder(f"{folder}/{{{name}}}", **options)


def clean_topic_rows(records: DataFrame) -> DataFrame:
    """Batch form of the ingest: decode, parse, drop incomplete rows, keep each row once."""
    return clean_rides(parse_records(records))


def consume(
    spark: SparkSession,
    source: TopicSource,
    work: str,
    topics: Iterable[str] = (DEFAULT_TOPIC,),
    table: str = RIDE_TABLE,
) -> DataFrame:
    """Stream every available record of ``topics`` into a landing sink, then save the clean table.

    The stream starts from the earliest record, lands parsed rows under
    ``work/landing`` with its checkpoint under ``work/checkpoints``, and stops
    once everything available is processed. The clean snapshot of what landed
    replaces ``table`` (stored under ``work/table``), which is returned as read
    back by name.
    """
    parsed = parse_records(source.stream(spark, list(topics)))
    drain(land(parsed, f"{work}/landing", f"{work}/checkpoints/landing"))
    clean = snapshot(read_landed(spark, f"{work}/landing", LANDED_SCHEMA))
    save_table(clean, table, f"{work}/table")
    return scan_table(spark, table)


def consume_ride_topic(spark: SparkSession, tables_dir: str, topics: Iterable[str] = (DEFAULT_TOPIC,)) -> DataFrame:
    """Consume the rides topic of ``ride_messages`` into the clean ride table."""
    return consume(spark, ride_messages_source(tables_dir), job_folder(spark, "consume"), topics)


def clean_ride_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of ride file lines: parse, key, clean, save ``TAXI_TRANSACTIONS``."""
    lines = read_table(spark, tables_dir, "ride_file_lines")
    clean = clean_rides(ride_rows(lines))
    save_table(clean, RIDE_TABLE, f"{job_folder(spark, 'clean_files')}/table")
    return scan_table(spark, RIDE_TABLE)


def save_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ``TAXI_TRANSACTIONS`` with the clean landed rows; return it read by name."""
    clean = clean_rides(read_table(spark, tables_dir, "ride_landing"))
    save_table(clean, RIDE_TABLE, f"{job_folder(spark, 'table')}/{RIDE_TABLE}")
    return scan_table(spark, RIDE_TABLE)


def scan_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ride table read by its catalog name, after saving it from the landed rows."""
    save_clean_table(spark, tables_dir)
    return scan_table(spark, RIDE_TABLE).select(*RIDE_SCHEMA.fieldNames())


def typed_ride_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean landed rows as table ``TYPED_RIDES``: numbers and instants for reporting tools, by month."""
    clean = clean_rides(read_table(spark, tables_dir, "ride_landing"))
    save_month_table(typed_rides(clean), TYPED_TABLE, job_folder(spark, "typed-rides"))
    return text_months(scan_table(spark, TYPED_TABLE))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with no NULL among the 13 columns, repeats kept."""
    return drop_incomplete(read_table(spark, tables_dir, "ride_landing").select(*RIDE_COLUMNS))


def dedup_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows once per set of rows equal in all 13 columns, NULLs included."""
    return dedup_rows(read_table(spark, tables_dir, "ride_landing"))


# --- SQL statements of the same results ---


def _ride_columns_sql(line: str) -> str:
    fields = ", ".join(f"string_split({line}, ',')[{i + 1}] AS {c}" for i, c in enumerate(RIDE_COLUMNS[:8]))
    return fields


def rides_from_lines_sql(source: str, keep: str) -> str:
    """13 ride columns of the ``line`` column of ``source``; ``keep`` columns first."""
    k = f"{keep}, " if keep else ""
    return (
        f"WITH f AS (SELECT {k}{_ride_columns_sql('line')} FROM {source}), "
        f"h AS (SELECT *, split_part(pickup_datetime, ':', 1) AS hour FROM f) "
        f"SELECT {k}key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, "
        "dropoff_latitude, passenger_count, substr(pickup_datetime, 1, 4) AS pickup_year, "
        "substr(pickup_datetime, 1, 7) AS pickup_year_month, substr(pickup_datetime, 1, 10) AS pickup_date, "
        "hour, string_split(hour, ' ')[2] AS pickup_hour FROM h"
    )


_JSON_CONTENT = "CASE WHEN json_valid({x}) AND json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') END"
def decoded_lines_sql(keep: str = 'topic, "partition", "offset"') -> str:
    """SQL of the decoded ``line`` of every ``ride_messages`` record, after the ``keep`` columns."""
    return (
        f"WITH r AS (SELECT {keep}, decode(value) AS v FROM ride_messages), "
        f"a AS (SELECT *, {_JSON_CONTENT.format(x='v')} AS c1 FROM r), "
        f"b AS (SELECT *, {_JSON_CONTENT.format(x='c1')} AS c2 FROM a) "
        f"SELECT {keep}, CASE WHEN suffix(c2, chr(10)) THEN c2[1:length(c2) - 1] ELSE c2 END AS line FROM b"
    )


DECODED_LINES_SQL = decoded_lines_sql()
_CLEAN = " AND ".join(f"{c} IS NOT NULL" for c in RIDE_COLUMNS)
_COLS = ", ".join(RIDE_COLUMNS)
TOPIC_RIDES_SQL = rides_from_lines_sql(
    f"({DECODED_LINES_SQL}) WHERE topic = 'transactions'", '"partition", "offset"'
)
CONSUME_RIDE_TOPIC_SQL = f"SELECT DISTINCT {_COLS} FROM ({TOPIC_RIDES_SQL}) WHERE {_CLEAN}"
CLEAN_RIDE_FILES_SQL = (
    f"SELECT DISTINCT {_COLS} FROM ({rides_from_lines_sql('ride_file_lines', '')}) WHERE {_CLEAN}"
)
DROP_INCOMPLETE_SQL = f"SELECT {_COLS} FROM ride_landing WHERE {_CLEAN}"
DEDUP_ROWS_SQL = f"SELECT DISTINCT {_COLS} FROM ride_landing"
SAVE_TABLE_SQL = f"SELECT DISTINCT {_COLS} FROM ride_landing WHERE {_CLEAN}"
