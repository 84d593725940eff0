"""Clean rides with numbers and instants instead of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rides import fare_number, plain_number, utc_instant
from ridelake.schema import MONTH, ROUTE


def typed_rides(clean: DataFrame) -> DataFrame:
    """One typed row per ride, with the names of the columns whose text could not be read.

    Fares, coordinates and passenger counts are read from plain numbers, the
    pickup time from ``YYYY-MM-DD HH:MM:SS UTC``. Any other text gives NULL and
    puts the column's name into ``unread_columns``, which is NULL when all were read.
    """
    count = F.trim("passenger_count")
    values = {
        "fare_amount": fare_number(F.col("fare_amount")),
        "pickup_at": utc_instant(F.col("pickup_datetime")),
        **{place: plain_number(F.col(place)) for place in ROUTE},
        "passenger_count": F.when(count.rlike(r"^[+-]?[0-9]+\z"), count.try_cast("bigint")),
    }
    rows = clean.select("key", *[value.alias(name) for name, value in values.items()], *MONTH)
    unread = F.concat_ws(",", *[F.when(F.col(name).isNull(), F.lit(name)) for name in values])
    return rows.withColumn("unread_columns", F.nullif(unread, F.lit("")))
