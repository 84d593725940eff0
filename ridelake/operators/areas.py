"""Rides that start and end in each area of the city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rides import PLAIN_DECIMAL


def hundredths(text: Column, limit: int) -> Column:
    """100 times a plain decimal number, rounded down; NULL for other texts and beyond ``limit`` on either side.

    The digits are read as text, so the result is exact for any number of them.
    """
    number = F.trim(text)

    def part(group: int) -> Column:
        return F.regexp_extract(number, r"^[+-]?([0-9]*)[.]?([0-9]{0,2})([0-9]*)\z", group)

    whole = F.regexp_replace(part(1), "^0+", "")
    cut = F.concat(F.lit("0"), whole, F.rpad(part(2), 2, "0")).try_cast("bigint")
    more = part(3).rlike("[1-9]")
    within = (cut < limit * 100) | ((cut == limit * 100) & ~more)
    down = F.when(number.startswith("-"), -cut - more.cast("bigint")).otherwise(cut)
    return F.when(number.rlike(PLAIN_DECIMAL) & within, down)


def area_balance(clean: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their difference per pickup hour and area of 0.01 by 0.01 degree.

    Each ride gives up to two points, which are counted in one aggregation with
    map-side partial counts. A drop-off counts under the hour of its pickup.
    """

    def point(end: str, pickups: int) -> Column:
        return F.struct(
            hundredths(F.col(f"{end}_longitude"), 180).alias("area_x"),
            hundredths(F.col(f"{end}_latitude"), 90).alias("area_y"),
            F.lit(pickups).alias("pickup"),
        )

    points = clean.select("pickup_hour", F.inline(F.array(point("pickup", 1), point("dropoff", 0))))
    pickups, dropoffs = F.sum("pickup"), F.sum(1 - F.col("pickup"))
    return (
        points.where(F.col("area_x").isNotNull() & F.col("area_y").isNotNull())
        .groupBy("pickup_hour", "area_x", "area_y")
        .agg(pickups.alias("pickups"), dropoffs.alias("dropoffs"), (dropoffs - pickups).alias("balance"))
    )
