"""How published figures changed as rides arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.marts import fare_cube, fare_total
from ridelake.operators.rides import drop_incomplete
from ridelake.schema import MONTH, RIDE_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def month_mart_history(arrivals: DataFrame) -> DataFrame:
    """The figures of each pickup month at the end of every month in which rides of it arrived.

    ``arrivals`` has the 13 ride columns and timestamp, when the record came.
    A ride arrives with its earliest record; later copies change nothing. The
    running totals go over one small row per pickup and arrival month.
    """
    rides = drop_incomplete(arrivals).groupBy(*RIDE_COLUMNS).agg(F.min("timestamp").alias("arrived"))
    # By way of a date, which has no time zone that could move an arrival to another month.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("arrived") / MICROS_PER_DAY).cast("int"))
    cube = fare_cube(rides.withColumn("arrival_month", F.date_format(day, "yyyy-MM")), [*MONTH, "arrival_month"])
    so_far = Window.partitionBy(*MONTH).orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    total = fare_total(F.sum("_fare_sum").over(so_far), F.sum("_vast_sum").over(so_far))
    return cube.select(
        *MONTH,
        "arrival_month",
        F.col("_rides").alias("new_rides"),
        F.sum("_rides").over(so_far).alias("total_ride"),
        F.try_divide(total, F.sum("_fares").over(so_far)).alias("average_fare_amount"),
        total.alias("total_fare_amount"),
    )
