"""Analytic jobs over the landed rides: profile, sketches, hotspots, fare model, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import models, sketches
from ridelake.operators.areas import area_balance
from ridelake.operators.forecast import hourly_forecast
from ridelake.operators.profile import column_profile
from ridelake.operators.release import anonymous_groups, rides_with_places
from ridelake.operators.rides import drop_incomplete
from ridelake.operators.shift import value_shift
from ridelake.plans.marts import CLEAN_ROWS_SQL, FARE_SQL, clean_landing
from ridelake.schema import RIDE_COLUMNS, ROUTE
from ridelake.workspace import read_table


def ride_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, empty strings, distinct values and text lengths of each landed column."""
    return column_profile(read_table(spark, tables_dir, "ride_landing").select(*RIDE_COLUMNS))


def ride_value_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each ride value's distribution moved from the month before, to catch swapped columns or changed units."""
    return value_shift(clean_landing(spark, tables_dir))


def _complete_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rides without NULLs. Repeats stay: they don't change a distinct count."""
    return drop_incomplete(read_table(spark, tables_dir, "ride_landing").select(*RIDE_COLUMNS))


def approx_distinct_routes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per pickup month (HyperLogLog++)."""
    return sketches.approx_distinct_per_month(_complete_rides(spark, tables_dir), list(ROUTE), "approx_routes")


def approx_distinct_keys_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ride keys per pickup month (HyperLogLog++)."""
    return sketches.approx_distinct_per_month(_complete_rides(spark, tables_dir), ["key"], "approx_keys")


def approx_fare_quantiles_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup month."""
    return sketches.approx_fare_quantiles(clean_landing(spark, tables_dir))


def frequent_routes(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Routes carrying at least ``support`` of the clean rides, found in one bounded-memory pass."""
    return sketches.frequent_routes(clean_landing(spark, tables_dir), support)


def pickup_hotspots(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Demand hotspots: k-means centres of the pickup points, with rides per hotspot."""
    return models.pickup_hotspots(clean_landing(spark, tables_dir), k=k).orderBy(F.col("rides").desc(), "hotspot")


def fare_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a fare model on the clean rides and score every ride whose features parse."""
    features = models.fare_features(clean_landing(spark, tables_dir))
    model = models.train_fare_model(features)
    return models.score_fares(model, features)


def area_ride_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where cabs run short or pile up: pickups against drop-offs per hour of day and area."""
    return area_balance(clean_landing(spark, tables_dir))


def anonymous_ride_release(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """Ride figures for release outside the company: every row stands for at least ``least`` rides."""
    return anonymous_groups(rides_with_places(clean_landing(spark, tables_dir)), least)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rides per hour next to the actual ones, over the last four weeks."""
    return hourly_forecast(clean_landing(spark, tables_dir))


def fare_per_km_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per kilometre of great-circle distance per pickup month, to follow pricing over time."""
    return models.fare_per_km(clean_landing(spark, tables_dir)).orderBy("pickup_year", "pickup_year_month")


def fare_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each ride's fare within its route and hour of day."""
    return models.fare_anomaly_scores(clean_landing(spark, tables_dir))


# --- SQL statements of exact counterparts, used to check the estimates ---

EXACT_DISTINCT_ROUTES_SQL = (
    f"SELECT pickup_year, pickup_year_month, count(DISTINCT ({', '.join(ROUTE)})) AS exact "
    f"FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL"
)
EXACT_DISTINCT_KEYS_SQL = (
    f"SELECT pickup_year, pickup_year_month, count(DISTINCT key) AS exact FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL"
)
MONTH_FARES_SQL = (
    f"SELECT pickup_year, pickup_year_month, CAST({FARE_SQL} AS DOUBLE) AS fare FROM ({CLEAN_ROWS_SQL})"
)
ROUTE_COUNTS_SQL = (
    f"SELECT {', '.join(ROUTE)}, count(*) AS exact, sum(count(*)) OVER () AS total FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL"
)
RIDE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    f"CAST(min(length({c})) AS INT) AS min_length, CAST(max(length({c})) AS INT) AS max_length FROM ride_landing"
    for c in RIDE_COLUMNS
)

