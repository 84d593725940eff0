"""Ride and fare marts: one aggregation per grain, plus rankings over them.

Every mart counts clean rows and sums the fares that read as plain decimal
numbers. The sum is exact (decimal) and only turned into a double at the end,
so results do not depend on row order or partitioning. All grouping is on the
exact key text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.rides import fare_number, fare_value, vast_fare
from ridelake.schema import HOUR, MONTH, PICKUP_LOCATION, ROUTE
from ridelake.workspace import stored

# Grain of each mart: the text keys it groups by.
GRAINS: dict[str, tuple[str, ...]] = {
    "ride_per_month": MONTH,
    "ride_amount_per_hour": MONTH + HOUR,
    "taxi_ride_local": MONTH + ROUTE,
    "taxi_ride_local_per_hour": MONTH + HOUR + ROUTE,
    "rides_per_day": MONTH + ("pickup_date",),
    "rides_per_hour_of_day": ("pickup_hour",),
    "pickup_location_per_month": MONTH + PICKUP_LOCATION,
}

# Dataset name of each published mart.
DATASETS: dict[str, str] = {
    "ride_per_month": "taxi_fare_amount",
    "ride_amount_per_hour": "taxi_fare_amount_per_hour",
    "taxi_ride_local": "taxi_ride_local",
    "taxi_ride_local_per_hour": "taxi_ride_local_per_hour",
    "taxi_ride_local_ranking": "taxi_ride_local_ranking",
}


def fare_sums(fare_amount: str = "fare_amount") -> list[Column]:
    """The sums that fare totals are made of: exact fares, fares too long for that, and the number of both."""
    fare, vast = fare_value(F.col(fare_amount)), vast_fare(F.col(fare_amount))
    return [
        F.sum(fare).alias("_fare_sum"),
        F.sum(vast).alias("_vast_sum"),
        (F.count(fare) + F.count(vast)).alias("_fares"),
    ]


def fare_total(exact: Column, vast: Column) -> Column:
    """The total as a double: the exact sum, unless there are fares that only a double can hold."""
    return F.coalesce(F.coalesce(exact.cast("double"), F.lit(0.0)) + vast, exact.cast("double"))


def fare_metrics(fare_amount: str = "fare_amount") -> list[Column]:
    """``total_ride``, ``average_fare_amount`` and ``total_fare_amount``.

    Rows with no fare still count as rides; the average divides the exact sum
    by the number of fares, and both are NULL when a group has no fare.
    """
    exact, vast, fares = fare_sums(fare_amount)
    total = fare_total(exact, vast)
    return [
        F.count(F.lit(1)).alias("total_ride"),
        F.try_divide(total, fares).alias("average_fare_amount"),
        total.alias("total_fare_amount"),
    ]


def fare_cube(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rides, exact fare sum and fare count per ``keys``: a base every coarser mart rolls up from."""
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rides"), *fare_sums())


def rollup(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mart grouped by ``keys`` (a subset of the cube's keys), from a :func:`fare_cube`.

    Sums of exact decimals and counts add up, so the result equals
    aggregating the clean rows directly, while reading the much smaller cube.
    """
    total = fare_total(F.sum("_fare_sum"), F.sum("_vast_sum"))
    return cube.groupBy(*keys).agg(
        F.sum("_rides").cast("long").alias("total_ride"),
        F.try_divide(total, F.sum("_fares")).alias("average_fare_amount"),
        total.alias("total_fare_amount"),
    )


def ride_mart(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rides and fares per distinct value of ``keys`` (partial + final aggregation)."""
    return clean.groupBy(*keys).agg(*fare_metrics())


def mart_for(clean: DataFrame, name: str) -> DataFrame:
    """The mart ``name`` of :data:`GRAINS` over clean rows."""
    return ride_mart(clean, GRAINS[name])


def by_rides_then_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``total_ride`` descending, then ``keys`` ascending in code-point order."""
    return df.orderBy(F.col("total_ride").desc(), *[F.col(k).asc() for k in keys])


def ride_fare_totals(clean: DataFrame) -> DataFrame:
    """One row over the whole table; empty input gives ``total_ride`` 0."""
    return clean.agg(*fare_metrics())


def route_counts(clean: DataFrame, within: Sequence[str] = MONTH) -> DataFrame:
    """Clean rows per route (the four coordinate texts) within ``within``."""
    return clean.groupBy(*within, *ROUTE).agg(F.count(F.lit(1)).alias("total_ride"))


def count_ranks(counts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Rank of every distinct ``total_ride`` value within ``within``.

    ``ride_rank`` is 1 plus the number of routes with a larger total. It is
    computed on the histogram of totals, which holds one row per distinct
    total: a group of ``n`` routes has at most ``sqrt(2n)`` distinct totals,
    so the window never sees the routes themselves.
    """
    hist = counts.groupBy(*within, "total_ride").agg(F.count(F.lit(1)).alias("_routes"))
    larger = (
        Window.partitionBy(*within)
        .orderBy(F.col("total_ride").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hist.select(
        *within,
        "total_ride",
        (F.coalesce(F.sum("_routes").over(larger), F.lit(0)) + 1).cast("long").alias("ride_rank"),
    )


def rank_routes(clean: DataFrame, within: Sequence[str] = MONTH) -> DataFrame:
    """Routes with ``total_ride`` and ``ride_rank`` within ``within``; ties share a rank."""
    return rank_counts(route_counts(clean, within), within)


def rank_counts(counts: DataFrame, within: Sequence[str] = MONTH) -> DataFrame:
    """Rank per-route ``total_ride`` counts within ``within``.

    The ranks of the totals are joined back on (``within``, ``total_ride``).
    That side is small, so adaptive execution broadcasts it; otherwise the
    skew-join split handles the many routes sharing the smallest totals.
    """
    ranks = count_ranks(counts, within)
    return counts.join(ranks, on=[*within, "total_ride"]).select(
        *within, *ROUTE, "total_ride", "ride_rank"
    )


def top_routes(clean: DataFrame, k: int = 10, within: Sequence[str] = MONTH) -> DataFrame:
    """Routes with ``ride_rank <= k`` within ``within``; ties at the boundary all stay.

    Only the (group, total) pairs that reach rank ``k`` are joined back, a table
    of at most ``k`` rows per group, so the routes are filtered, not sorted;
    adaptive execution sees its runtime size and broadcasts it when small.
    """
    counts = route_counts(clean, within)
    keep = count_ranks(counts, within).where(F.col("ride_rank") <= k)
    return counts.join(keep, on=[*within, "total_ride"]).select(
        *within, *ROUTE, "total_ride", "ride_rank"
    )


def ranking_order(ranked: DataFrame, within: Sequence[str] = MONTH) -> DataFrame:
    """Sort by ``within``, then ``ride_rank``, then the route, all ascending."""
    return ranked.orderBy(*within, "ride_rank", *ROUTE)


def _previous_month(year_month: Column) -> Column:
    """``YYYY-MM`` of the calendar month before, NULL unless the text is ``YYYY-MM``."""
    year = F.substring(year_month, 1, 4).try_cast("int")
    month = F.substring(year_month, 6, 2).try_cast("int")
    valid = year_month.rlike(r"^[0-9]{4}-[0-9]{2}$") & month.between(1, 12)
    prev_year = F.when(month == 1, year - 1).otherwise(year)
    prev_month = F.when(month == 1, F.lit(12)).otherwise(month - 1)
    return F.when(valid & (prev_year >= 0), F.format_string("%04d-%02d", prev_year, prev_month))


def monthly_trend(month_mart: DataFrame) -> DataFrame:
    """Each month's rides and fares next to the calendar month before.

    The previous month is looked up with a left self-join on the month text,
    so a gap in the months gives NULL rather than the nearest earlier row. The
    mart is stored first, as both sides of the join read it.
    """
    month_mart = stored(month_mart, "month-mart")
    cur = month_mart.select(
        *MONTH, "total_ride", "total_fare_amount", _previous_month(F.col("pickup_year_month")).alias("_prev")
    )
    prev = month_mart.select(
        F.col("pickup_year_month").alias("_prev"), F.col("total_ride").alias("prev_total_ride")
    )
    joined = cur.join(prev, on="_prev", how="left")
    return joined.select(
        *MONTH,
        "total_ride",
        "total_fare_amount",
        "prev_total_ride",
        F.try_divide(
            (F.col("total_ride") - F.col("prev_total_ride")).cast("double") * 100.0,
            F.col("prev_total_ride").cast("double"),
        ).alias("ride_change_pct"),
    )


def passenger_count_mix(clean: DataFrame) -> DataFrame:
    """Rides per passenger-count text per month and each count's share of the month."""
    per_count = clean.groupBy(*MONTH, "passenger_count").agg(F.count(F.lit(1)).alias("total_ride"))
    per_month = per_count.groupBy(*MONTH).agg(F.sum("total_ride").alias("_month_rides"))
    return per_count.join(per_month, on=list(MONTH)).select(
        *MONTH,
        "passenger_count",
        "total_ride",
        (F.col("total_ride") / F.col("_month_rides")).alias("share"),
    )


def location_hour_profile(clean: DataFrame) -> DataFrame:
    """Rides per pickup location and hour of day, with each hour's share of the location.

    The per-location totals are summed from the hourly counts and joined back
    on the location, so a location holding many rides never lands in a single
    window partition.
    """
    per_hour = clean.groupBy(*PICKUP_LOCATION, "pickup_hour").agg(F.count(F.lit(1)).alias("total_ride"))
    per_location = per_hour.groupBy(*PICKUP_LOCATION).agg(F.sum("total_ride").alias("_location_rides"))
    return per_hour.join(per_location, on=list(PICKUP_LOCATION)).select(
        *PICKUP_LOCATION,
        "pickup_hour",
        "total_ride",
        (F.col("total_ride") / F.col("_location_rides")).alias("share"),
    )


def route_fare_drift(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median fare per route and month, next to the route's median of the month before.

    Medians come from bounded-memory quantile summaries, so a route holding a
    large share of the rides needs no more memory than any other. The month
    before is found with a left self-join on the route and the previous month
    text; ``median_change`` is NULL when the route had no fares that month. The
    medians are stored first, as both sides of the join read them.
    """
    fare = fare_number(F.col("fare_amount"))
    medians = clean.groupBy(*MONTH, *ROUTE).agg(
        F.percentile_approx(fare, 0.5, accuracy).alias("median_fare"), F.count(fare).alias("fares")
    )
    medians = stored(medians, "route-medians")
    cur = medians.withColumn("_prev", _previous_month(F.col("pickup_year_month")))
    prev = medians.select(
        F.col("pickup_year_month").alias("_prev"), *ROUTE, F.col("median_fare").alias("prev_median_fare")
    )
    joined = cur.join(prev, on=["_prev", *ROUTE], how="left")
    return joined.select(
        *MONTH,
        *ROUTE,
        "fares",
        "median_fare",
        "prev_median_fare",
        (F.col("median_fare") - F.col("prev_median_fare")).alias("median_change"),
    )
