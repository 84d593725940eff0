"""Health of the message feed: volume per hour, redelivery, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.messages import with_line
from ridelake.functions.rides import MICROS_PER_HOUR, utc_hour_start, utc_instant


def message_volume_per_hour(records: DataFrame) -> DataFrame:
    """Records, NULL payloads and payload bytes per topic per UTC hour of arrival."""
    return (
        records.select("topic", utc_hour_start(F.col("timestamp")).alias("hour_start"), "value")
        .groupBy("topic", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
        )
    )


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Payloads held by two or more records of a topic, with first and last arrival.

    Grouping is on the exact bytes with map-side partial aggregation, so a
    payload repeated very often still costs one row per partition.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )


def arrival_delays(records: DataFrame) -> DataFrame:
    """Per ride record with an exact UTC pickup time: its pickup month, lateness and delay.

    Only records whose pickup time is exactly ``YYYY-MM-DD HH:MM:SS UTC`` for a
    real instant count. A record is late when it arrived at or after the first
    instant of the month after its pickup month (UTC); the delay is arrival
    minus pickup in hours, negative when the record predates the ride.
    """
    decoded = with_line(records.select("timestamp", "value"))
    rides = decoded.select("timestamp", F.get(F.split(F.col("line"), ",", -1), 2).alias("pickup_datetime"))
    rides = rides.select("timestamp", "pickup_datetime", utc_instant(F.col("pickup_datetime")).alias("pickup_ts"))
    rides = rides.where(F.col("pickup_ts").isNotNull())
    year = F.substring("pickup_datetime", 1, 4).cast("int")
    month = F.substring("pickup_datetime", 6, 2).cast("int")
    next_start = F.make_timestamp(
        F.when(month == 12, year + 1).otherwise(year),
        F.when(month == 12, F.lit(1)).otherwise(month + 1),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    delay_hours = (F.unix_micros("timestamp") - F.unix_micros("pickup_ts")).cast("double") / MICROS_PER_HOUR
    return rides.select(
        F.substring("pickup_datetime", 1, 7).alias("pickup_year_month"),
        (F.unix_micros("timestamp") >= F.unix_micros(next_start)).alias("late"),
        delay_hours.alias("delay_hours"),
    )


def late_metrics():
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late_records"),
        F.max("delay_hours").alias("max_delay_hours"),
    ]


def late_rides_by_month(records: DataFrame) -> DataFrame:
    """Per pickup month: records, records arriving after that month ended, longest delay."""
    return arrival_delays(records).groupBy("pickup_year_month").agg(*late_metrics())
