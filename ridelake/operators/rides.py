"""Operators that turn ride lines into ride rows and clean them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rides import calendar_keys, ride_fields
from ridelake.operators.columns import materialized
from ridelake.schema import RAW_FIELDS, RIDE_COLUMNS


def parse_rides(lines: DataFrame, line: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Split each line into the eight ride fields, keeping the ``keep`` columns first."""
    return lines.select(*keep, *ride_fields(F.col(line)))


def add_calendar_keys(rides: DataFrame, pickup: str = "pickup_datetime") -> DataFrame:
    """Append the five calendar keys cut from the pickup time text."""
    return rides.withColumns(calendar_keys(F.col(pickup)))


def ride_rows(lines: DataFrame, line: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Lines to the 13 ride columns.

    The line is split once per row (the split array is materialised, so
    filters on the fields, such as dropping incomplete rows, do not split the
    line again for every field they test).
    """
    keep = list(keep)
    split = materialized(lines.select(*keep, line), "_fields", F.split(F.col(line), ",", -1))
    fields = split.select(*keep, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(RAW_FIELDS)])
    keys = calendar_keys(F.col("pickup_datetime"))
    return fields.select(*keep, *RAW_FIELDS, *[keys[c].alias(c) for c in keys])


def drop_incomplete(rides: DataFrame, columns: Iterable[str] = RIDE_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; ``''`` is a value and stays."""
    return rides.dropna(how="any", subset=list(columns))


def dedup_rows(rides: DataFrame, columns: Iterable[str] = RIDE_COLUMNS) -> DataFrame:
    """One row per set of rows equal in all ``columns`` (NULL equals NULL).

    Rows that only share a key stay. This is a hash aggregation on all columns
    with a map-side partial step, so repeated rows collapse before the shuffle.
    """
    return rides.select(*columns).dropDuplicates()


def clean_rides(rides: DataFrame, columns: Iterable[str] = RIDE_COLUMNS) -> DataFrame:
    """Complete rows, each distinct row once: incomplete rows go before the shuffle."""
    columns = list(columns)
    return dedup_rows(drop_incomplete(rides.select(*columns), columns), columns)
