"""Incremental maintenance: merge new clean rides, refresh only the months they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.marts import ride_mart
from ridelake.schema import MONTH, RIDE_COLUMNS, RIDE_SCHEMA, mart_schema
from ridelake.sources.tables import BatchedTable, read_dataset, write_partitioned
from ridelake.workspace import stored


def new_rows(existing: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Distinct arrival rows not already in ``existing`` (exact text on all 13 columns)."""
    cols = list(RIDE_COLUMNS)
    return arrivals.select(*cols).dropDuplicates().join(existing.select(*cols), on=cols, how="left_anti")


def rows_of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The ``rows`` whose pickup month is in ``months`` (stored, one row per month, not empty).

    The first and last month bound the scan itself: they skip month
    directories, or row groups by their statistics. Only those two values
    reach Spark's driver, however many months there are.
    """
    first, last = months.agg(F.min("pickup_year_month"), F.max("pickup_year_month")).first()
    within = F.col("pickup_year_month").between(first, last)
    return rows.where(within).join(months.where(within), on=list(MONTH), how="left_semi")


def merge_new_rides(table: BatchedTable, arrivals: DataFrame) -> bool:
    """Add the arrival rows the table lacks; rows sharing a key stay side by side.

    The new rows are added as one batch that becomes visible atomically, so
    readers see the old or the new content, never a mix, and existing files
    are not rewritten. Returns False, writing nothing, when every arrival is
    already present, so merging the same arrivals again changes nothing.
    """
    arrivals = arrivals.select(*RIDE_COLUMNS).dropDuplicates().checkpoint(eager=True)
    if arrivals.isEmpty():
        return False
    # Rows of other months can never equal an arrival.
    months = stored(arrivals.select(*MONTH).distinct(), "arrival-months")
    fresh = new_rows(rows_of_months(table.read(), months), arrivals).checkpoint(eager=True)
    if fresh.isEmpty():
        return False
    table.add_batch(fresh)
    return True


def write_ride_store(rows: DataFrame, path: str) -> None:
    """Write clean rows as a store partitioned by month, replacing it."""
    write_partitioned(rows.select(*RIDE_COLUMNS), path)


def refresh_month_mart(spark: SparkSession, store: str, mart: str, arrivals: DataFrame) -> DataFrame:
    """Bring the month mart at ``mart`` up to date with ``arrivals``; return the touched months.

    Only rows missing from the month-partitioned ``store`` count as new. The
    months they fall in are recomputed from the store's rows of those months
    (only those month directories are read) plus the new rows, and only those month
    partitions of the mart are rewritten; the new rows are then appended to
    the store. A rerun with the same arrivals finds nothing new and writes
    nothing; a run cut short is completed by the next one.
    """
    existing = read_dataset(spark, store, RIDE_SCHEMA)
    arrivals = stored(arrivals.select(*RIDE_COLUMNS), "arrivals")
    arrived = stored(arrivals.select(*MONTH).distinct(), "arrival-months")
    if arrived.isEmpty():
        return arrived
    fresh = stored(new_rows(rows_of_months(existing, arrived), arrivals), "new-rides")
    touched = stored(fresh.select(*MONTH).distinct(), "touched-months")
    if touched.isEmpty():
        return touched
    in_touched = rows_of_months(existing, touched)
    write_partitioned(ride_mart(in_touched.unionByName(fresh), MONTH), mart, dynamic=True)
    fresh.write.mode("append").partitionBy(*MONTH).parquet(store)
    return touched


def read_month_mart(spark: SparkSession, mart: str) -> DataFrame:
    return read_dataset(spark, mart, mart_schema(MONTH))
