"""Approximate aggregates that stay cheap however large the ride table grows.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): fixed
  memory per group, merged map-side.
* Fare quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  which return values that occur in the data.
* Frequent routes use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.rides import fare_number
from ridelake.schema import MONTH, ROUTE

# Relative standard deviation asked of HyperLogLog++; 1% keeps 5x that margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_month(clean: DataFrame, columns: Sequence[str], alias: str) -> DataFrame:
    """Estimated number of distinct ``columns`` tuples per pickup month."""
    value = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    return clean.groupBy(*MONTH).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).cast("long").alias(alias)
    )


def approx_fare_quantiles(clean: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate fare quantiles per pickup month; NULL for a month without fares."""
    fare = fare_number(F.col("fare_amount"))
    q = F.percentile_approx(fare, list(probabilities), QUANTILE_ACCURACY)
    names = [f"fare_p{int(round(p * 100)):02d}" for p in probabilities]
    agg = clean.groupBy(*MONTH).agg(q.alias("_q"))
    return agg.select(*MONTH, *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def frequent_routes(clean: DataFrame, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Routes carrying at least ``support`` of all clean rows, with estimated counts.

    One pass over the rows with Spark's frequent-items sketch, which tracks
    ``counters`` routes. An estimate is off by at most ``3.5 / counters`` of the
    rows, so every route at ``support`` is found, and none below ``support``
    less twice that.
    """
    slack = 3.5 / counters
    most = min(counters, int(1 / max(support - 2 * slack, 1 / counters)) + 1)
    found = clean.select(F.to_json(F.array(*ROUTE)).alias("route")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(route, {most}, {counters})").alias("top")
    )
    routes = found.select("rows", F.inline("top")).where(F.col("count") >= F.col("rows") * F.lit(support - slack))
    parts = F.from_json("item", "array<string>")
    return routes.select(
        *[F.get(parts, i).alias(name) for i, name in enumerate(ROUTE)], F.col("count").alias("approx_rides")
    )
