"""The ride ingest stream: decode and parse topic records, land them, snapshot them.

Parsing is stateless and append-only, so it is the same code for a batch and
for a stream. Rows are landed in a Parquet file sink with a checkpoint: the
sink's commit log and the source offsets in the checkpoint together make every
record land exactly once, across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.messages import with_line
from ridelake.operators.rides import clean_rides, ride_rows

POSITION = ("partition", "offset")


def parse_records(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """The ``keep`` columns and the 13 ride columns of every record; nothing dropped.

    A payload that does not decode gives NULL in all 13 columns.
    """
    decoded = with_line(records.select(*keep, "value")).select(*keep, "line")
    return ride_rows(decoded, keep=keep)


def land(parsed: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append parsed rows to a Parquet sink at ``path``, tracking progress in ``checkpoint``.

    With ``available_now`` the query processes everything available, in as
    many micro-batches as the source's rate options ask for, and then stops.
    """
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed all input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed to a file sink so far (the sink's log hides partial writes)."""
    return spark.read.schema(schema).parquet(path)


def snapshot(landed: DataFrame) -> DataFrame:
    """The clean batch snapshot of landed rows: complete rows, each distinct row once."""
    return clean_rides(landed)
