"""Mart jobs over the landed rides: clean, aggregate, publish, read back.

Each job reads ``ride_landing`` from a folder of tables, keeps complete rows
once each, and builds one mart. Published marts are written as Parquet in
``pickup_year=/pickup_year_month=`` directories under a fresh job folder,
replacing the whole dataset, and read back with an explicit schema so the
month keys stay text.

The ``*_SQL`` constants state each result in SQL over a view ``ride_landing``;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import marts as M
from ridelake.operators.ordering import number_rows
from ridelake.operators.rides import clean_rides
from ridelake.schema import MONTH, RANKING_SCHEMA, RIDE_COLUMNS, ROUTE, mart_schema
from ridelake.sources.tables import read_dataset, write_partitioned
from ridelake.workspace import job_folder, read_table


def clean_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete ``ride_landing`` rows, each distinct row once."""
    return clean_rides(read_table(spark, tables_dir, "ride_landing"))


def publish_mart(spark: SparkSession, clean: DataFrame, name: str, out_root: str) -> DataFrame:
    """Write mart ``name`` under ``out_root`` and return it read back."""
    keys = M.GRAINS[name]
    path = f"{out_root}/{M.DATASETS[name]}"
    write_partitioned(M.ride_mart(clean, keys), path)
    return read_dataset(spark, path, mart_schema(keys))


def publish_ranking(spark: SparkSession, clean: DataFrame, out_root: str) -> DataFrame:
    """Write the per-month route ranking under ``out_root`` and return it read back."""
    path = f"{out_root}/{M.DATASETS['taxi_ride_local_ranking']}"
    write_partitioned(M.rank_routes(clean, MONTH), path)
    return read_dataset(spark, path, RANKING_SCHEMA)


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    out = job_folder(spark, name)
    back = publish_mart(spark, clean_landing(spark, tables_dir), name, out)
    return M.by_rides_then_keys(back, M.GRAINS[name])


def ride_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per pickup month, published as dataset ``taxi_fare_amount``."""
    return _published(spark, tables_dir, "ride_per_month")


def ride_amount_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per pickup date and hour of that date (``taxi_fare_amount_per_hour``)."""
    return _published(spark, tables_dir, "ride_amount_per_hour")


def taxi_ride_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per route (four exact coordinate texts) per month (``taxi_ride_local``)."""
    return _published(spark, tables_dir, "taxi_ride_local")


def taxi_ride_local_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per route per pickup date and hour (``taxi_ride_local_per_hour``)."""
    return _published(spark, tables_dir, "taxi_ride_local_per_hour")


def taxi_ride_local_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes ranked by rides within each month, ties sharing a rank (``taxi_ride_local_ranking``)."""
    out = job_folder(spark, "taxi_ride_local_ranking")
    back = publish_ranking(spark, clean_landing(spark, tables_dir), out)
    return M.ranking_order(back)


def write_partitioned_month_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month mart written by month directories, replacing the dataset, then read back."""
    out = job_folder(spark, "write_partitioned")
    return publish_mart(spark, clean_landing(spark, tables_dir), "ride_per_month", out)


def rides_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per pickup date."""
    return M.mart_for(clean_landing(spark, tables_dir), "rides_per_day")


def rides_per_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per hour of the day across all dates."""
    return M.mart_for(clean_landing(spark, tables_dir), "rides_per_hour_of_day")


def pickup_location_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and fares per pickup location per month, whatever the destination."""
    return M.mart_for(clean_landing(spark, tables_dir), "pickup_location_per_month")


def top_routes_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Routes ranked at most ``k`` in their month; ties at the boundary all included."""
    return M.ranking_order(M.top_routes(clean_landing(spark, tables_dir), k, MONTH))


def route_ranking_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes ranked by rides over the whole period; ties share a rank."""
    ranked = M.rank_routes(clean_landing(spark, tables_dir), within=())
    return ranked.orderBy("ride_rank", *ROUTE)


def monthly_ride_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of rides, from the month mart."""
    month_mart = M.mart_for(clean_landing(spark, tables_dir), "ride_per_month")
    return M.monthly_trend(month_mart).orderBy(*MONTH)


def passenger_count_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per passenger-count text per month, with each count's share of the month."""
    return M.passenger_count_mix(clean_landing(spark, tables_dir))


def pickup_location_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly demand profile of every pickup location: rides per hour of day and their share."""
    return M.location_hour_profile(clean_landing(spark, tables_dir))


def route_fare_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each route's approximate median fare, to flag pricing moves."""
    return M.route_fare_drift(clean_landing(spark, tables_dir))


def ride_fare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of rides and fares over the whole clean table, to reconcile the marts."""
    return M.ride_fare_totals(clean_landing(spark, tables_dir))


def order_by_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route mart numbered by rides descending, then month and route ascending."""
    mart = M.mart_for(clean_landing(spark, tables_dir), "taxi_ride_local")
    keys = list(MONTH + ROUTE)
    order = [F.col("total_ride").desc(), *[F.col(k).asc() for k in keys]]
    numbered = number_rows(mart, order)
    return numbered.select("position", *keys, "total_ride", "average_fare_amount", "total_fare_amount")


# --- SQL statements of the same results, over a view named ride_landing ---

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in RIDE_COLUMNS)
CLEAN_ROWS_SQL = f"SELECT DISTINCT * FROM ride_landing WHERE {_NOT_NULL}"
FARE_SQL = (
    "CASE WHEN regexp_full_match(trim(fare_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
    "THEN TRY_CAST(trim(fare_amount) AS DECIMAL(30, 6)) END"
)
_METRICS_SQL = (
    "CAST(count(*) AS BIGINT) AS total_ride, "
    "CAST(sum(fare) AS DOUBLE) / count(fare) AS average_fare_amount, "
    "CAST(sum(fare) AS DOUBLE) AS total_fare_amount"
)
_FARES_CTE = f"WITH clean AS ({CLEAN_ROWS_SQL}), rides AS (SELECT *, {FARE_SQL} AS fare FROM clean) "


def mart_sql(rows_sql: str, keys, order_by_rides_first: bool = False) -> str:
    """SQL of the mart grouped by ``keys`` over the clean rows that ``rows_sql`` selects."""
    k = ", ".join(keys)
    order = f" ORDER BY total_ride DESC, {k}" if order_by_rides_first else ""
    return (
        f"WITH clean AS ({rows_sql}), rides AS (SELECT *, {FARE_SQL} AS fare FROM clean) "
        f"SELECT {k}, {_METRICS_SQL} FROM rides GROUP BY {k}{order}"
    )


def _mart_sql(keys, order_by_rides_first: bool) -> str:
    return mart_sql(CLEAN_ROWS_SQL, keys, order_by_rides_first)


RIDE_PER_MONTH_SQL = _mart_sql(M.GRAINS["ride_per_month"], True)
RIDE_AMOUNT_PER_HOUR_SQL = _mart_sql(M.GRAINS["ride_amount_per_hour"], True)
TAXI_RIDE_LOCAL_SQL = _mart_sql(M.GRAINS["taxi_ride_local"], True)
TAXI_RIDE_LOCAL_PER_HOUR_SQL = _mart_sql(M.GRAINS["taxi_ride_local_per_hour"], True)
RIDES_PER_DAY_SQL = _mart_sql(M.GRAINS["rides_per_day"], False)
RIDES_PER_HOUR_OF_DAY_SQL = _mart_sql(M.GRAINS["rides_per_hour_of_day"], False)
PICKUP_LOCATION_PER_MONTH_SQL = _mart_sql(M.GRAINS["pickup_location_per_month"], False)
RIDE_FARE_TOTALS_SQL = f"{_FARES_CTE}SELECT {_METRICS_SQL} FROM rides"

_ROUTE = ", ".join(ROUTE)
_ROUTE_COUNTS = f"WITH clean AS ({CLEAN_ROWS_SQL}), counts AS (SELECT pickup_year, pickup_year_month, {_ROUTE}, count(*) AS total_ride FROM clean GROUP BY ALL)"
TAXI_RIDE_LOCAL_RANKING_SQL = (
    f"{_ROUTE_COUNTS} SELECT pickup_year, pickup_year_month, {_ROUTE}, CAST(total_ride AS BIGINT) AS total_ride, "
    "CAST(rank() OVER (PARTITION BY pickup_year, pickup_year_month ORDER BY total_ride DESC) AS BIGINT) AS ride_rank "
    f"FROM counts ORDER BY pickup_year, pickup_year_month, ride_rank, {_ROUTE}"
)
TOP_ROUTES_PER_MONTH_SQL = (
    f"SELECT * FROM ({TAXI_RIDE_LOCAL_RANKING_SQL}) WHERE ride_rank <= 10"
)
ROUTE_RANKING_OVERALL_SQL = (
    f"WITH clean AS ({CLEAN_ROWS_SQL}), counts AS (SELECT {_ROUTE}, count(*) AS total_ride FROM clean GROUP BY ALL) "
    f"SELECT {_ROUTE}, CAST(total_ride AS BIGINT) AS total_ride, "
    "CAST(rank() OVER (ORDER BY total_ride DESC) AS BIGINT) AS ride_rank FROM counts"
)
MONTHLY_RIDE_TREND_SQL = (
    f"WITH m AS ({RIDE_PER_MONTH_SQL}), p AS (SELECT *, CASE WHEN regexp_full_match(pickup_year_month, '[0-9]{{4}}-[0-9]{{2}}') "
    "AND CAST(substr(pickup_year_month, 6, 2) AS INT) BETWEEN 1 AND 12 THEN "
    "CASE WHEN CAST(substr(pickup_year_month, 6, 2) AS INT) = 1 "
    "THEN lpad(CAST(CAST(substr(pickup_year_month, 1, 4) AS INT) - 1 AS VARCHAR), 4, '0') || '-12' "
    "ELSE substr(pickup_year_month, 1, 5) || lpad(CAST(CAST(substr(pickup_year_month, 6, 2) AS INT) - 1 AS VARCHAR), 2, '0') END "
    "END AS prev FROM m) "
    "SELECT p.pickup_year, p.pickup_year_month, p.total_ride, p.total_fare_amount, q.total_ride AS prev_total_ride, "
    "100.0 * (p.total_ride - q.total_ride) / CAST(q.total_ride AS DOUBLE) AS ride_change_pct "
    "FROM p LEFT JOIN m q ON q.pickup_year_month = p.prev ORDER BY p.pickup_year, p.pickup_year_month"
)
PASSENGER_COUNT_MIX_SQL = (
    f"WITH clean AS ({CLEAN_ROWS_SQL}) SELECT pickup_year, pickup_year_month, passenger_count, "
    "CAST(count(*) AS BIGINT) AS total_ride, "
    "count(*) / CAST(sum(count(*)) OVER (PARTITION BY pickup_year, pickup_year_month) AS DOUBLE) AS share "
    "FROM clean GROUP BY pickup_year, pickup_year_month, passenger_count"
)
ORDER_BY_RIDES_SQL = (
    f"WITH m AS ({TAXI_RIDE_LOCAL_SQL}) SELECT CAST(row_number() OVER (ORDER BY total_ride DESC, "
    f"pickup_year, pickup_year_month, {_ROUTE}) AS BIGINT) AS position, * FROM m"
)
PICKUP_LOCATION_HOUR_PROFILE_SQL = (
    f"WITH clean AS ({CLEAN_ROWS_SQL}) SELECT pickup_longitude, pickup_latitude, pickup_hour, "
    "CAST(count(*) AS BIGINT) AS total_ride, "
    "count(*) / CAST(sum(count(*)) OVER (PARTITION BY pickup_longitude, pickup_latitude) AS DOUBLE) AS share "
    "FROM clean GROUP BY pickup_longitude, pickup_latitude, pickup_hour"
)
