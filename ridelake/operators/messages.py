"""Operators on topic records: topic filter, payload text, envelope codec."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.codec import decode_steps, encode_line
from ridelake.operators.columns import materialized
from ridelake.schema import DEFAULT_TOPIC


def topic_list(topics: str | Iterable[str] | None = None) -> list[str]:
    """Topic names from a comma-separated string or an iterable; exact text."""
    if topics is None:
        return [DEFAULT_TOPIC]
    if isinstance(topics, str):
        return [t for t in topics.split(",") if t != ""]
    return list(topics)


def filter_topic(records: DataFrame, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Keep records whose topic is exactly one of ``topics`` (default the rides topic).

    An empty list keeps nothing. The predicate is a plain ``IN`` on the topic
    column, so it reaches the Parquet scan as a pushed filter.
    """
    names = topic_list(topics)
    if not names:
        return records.where(F.lit(False))
    return records.where(F.col("topic").isin(names))


def cast_payload(records: DataFrame, column: str = "value", alias: str = "value_text") -> DataFrame:
    """Replace the binary payload with its UTF-8 text, NULL staying NULL."""
    others = [c for c in records.columns if c != column]
    return records.select(*others, F.col(column).cast("string").alias(alias))


def with_line(records: DataFrame, value: str = "value", line: str = "line") -> DataFrame:
    """Append the ride ``line`` decoded from the binary payload column ``value``.

    NULL, raw-text, cut-off and once-encoded payloads give a NULL line. Each
    parsing stage is evaluated once per row by :func:`materialized`, so
    predicates on fields of the line never re-run the JSON parsing.
    """
    text = f"_{line}_text"
    df = records.withColumn(text, F.col(value).cast("string"))
    steps = decode_steps(text, line)
    for name, expr in steps[:-1]:
        df = materialized(df, name, expr)
    name, expr = steps[-1]
    return df.withColumn(name, expr).drop(text, *[n for n, _ in steps[:-1]])


def decode_messages(records: DataFrame, keep: Iterable[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per record: the ``keep`` columns and the decoded ride ``line``."""
    return with_line(records.select(*keep, "value")).select(*keep, "line")


def encode_messages(lines: DataFrame, line: str = "line", keep: Iterable[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per line: the ``keep`` columns and the encoded payload ``value``."""
    return lines.select(*keep, encode_line(F.col(line)).alias("value"))
