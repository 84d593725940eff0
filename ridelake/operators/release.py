"""Ride figures coarse enough to be released outside the company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rides import fare_value, vast_fare
from ridelake.operators.areas import hundredths
from ridelake.operators.marts import fare_total
from ridelake.workspace import stored

#: Places of a released row, and the decimals of a degree to which they are rounded down, finest first.
AREAS = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
DECIMALS = (2, 1, 0)
SUMS = ("rides", "fares", "exact", "vast")


def rides_with_places(clean: DataFrame) -> DataFrame:
    """Month, areas and fare of each clean ride that has both its places and a key of its own.

    Versions of a key are merged before the shuffle, so a key with very many
    of them costs one row per task. Rides with such a key are left out.
    """
    ride = F.struct(
        "pickup_year_month",
        *[
            hundredths(F.col(f"{end}_{name}"), limit).alias(f"{end}_{axis}")
            for end in ("pickup", "dropoff")
            for axis, name, limit in (("x", "longitude", 180), ("y", "latitude", 90))
        ],
        fare_value(F.col("fare_amount")).alias("exact"),
        vast_fare(F.col("fare_amount")).alias("vast"),
    )
    keyed = clean.select("key", ride.alias("ride")).groupBy("key")
    own = keyed.agg(F.count(F.lit(1)).alias("versions"), F.first("ride").alias("ride")).where("versions = 1")
    return own.select("ride.*").dropna(subset=list(AREAS))


def anonymous_groups(rides: DataFrame, least: int = 10) -> DataFrame:
    """Rides and average fare by month, pickup area and drop-off area, none of fewer than ``least`` rides.

    ``rides`` is as :func:`rides_with_places` gives it. Groups start at areas of
    0.01 degree. Those that are too small are merged into areas of 0.1 and then
    of 1 degree, and what is still too small is withheld. The rides themselves
    are aggregated once; coarser groups are made from the sums of finer ones.
    An average over fewer than ``least`` fares is NULL.
    """
    keys = ["pickup_year_month", *AREAS]
    one = F.lit(1).cast("long")
    fares = F.col("exact").isNotNull() | F.col("vast").isNotNull()
    groups = rides.select(*keys, one.alias("rides"), fares.cast("long").alias("fares"), "exact", "vast")
    released = []
    for decimals in DECIMALS:
        groups = stored(groups.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in SUMS]), "ride-groups")
        released.append(groups.where(F.col("rides") >= least).withColumn("decimals", F.lit(decimals)))
        tenth: dict[str, Column] = {name: F.floor(F.col(name) / 10) for name in AREAS}
        groups = groups.where(F.col("rides") < least).withColumns(tenth)
    average = F.when(F.col("fares") >= least, F.try_divide(fare_total(F.col("exact"), F.col("vast")), F.col("fares")))
    return reduce(DataFrame.unionByName, released).select(
        "pickup_year_month", "decimals", *AREAS, "rides", average.alias("average_fare_amount")
    )
