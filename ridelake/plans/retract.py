"""Take a wrongly delivered ride file back out of the clean ride table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import marts as M
from ridelake.operators.rides import clean_rides, drop_incomplete, ride_rows
from ridelake.plans.incremental import rows_of_months
from ridelake.plans.publish import marts_of
from ridelake.schema import METRIC_COLUMNS, MONTH, RIDE_COLUMNS, RIDE_SCHEMA, RIDE_TABLE, mart_schema
from ridelake.sources.tables import new_version, read_dataset, save_month_table, switch_months, write_partitioned
from ridelake.workspace import job_folder, read_table, stored

ROWS, MONTH_MART = "rides", M.DATASETS["ride_per_month"]


def load_rides(clean: DataFrame, root: str, table: str = RIDE_TABLE) -> None:
    """Save ``clean`` as ``table`` by month, and the five marts made of it, in folders under ``root``."""
    spark = clean.sparkSession
    save_month_table(clean, table, f"{root}/{ROWS}")
    for name, mart in marts_of(read_dataset(spark, f"{root}/{ROWS}", RIDE_SCHEMA), root).items():
        write_partitioned(mart, f"{root}/{name}")


def rides_of_file_only(lines: DataFrame, file_name: str) -> DataFrame:
    """The distinct complete rides that ``file_name`` has and no other file in ``lines`` (file_name and line)."""
    columns = list(RIDE_COLUMNS)
    rides = drop_incomplete(ride_rows(lines, keep=["file_name"]))
    own = stored(rides.where(F.col("file_name") == file_name).select(*columns).distinct(), "file-rides")
    # Only the rows that match leave their place, however many the other files have.
    others = rides.where(F.col("file_name") != file_name).join(own, columns, "left_semi").select(*columns).distinct()
    return own.join(stored(others, "rides-of-other-files"), columns, "left_anti")


def retract_file(spark: SparkSession, lines: DataFrame, file_name: str, root: str, table: str = RIDE_TABLE) -> DataFrame:
    """Make ``table`` and the marts under ``root`` as if ``file_name`` had never come.

    ``lines`` are those of all files loaded so far, the wrong one included. A
    ride that another file also has stays. Only months that lose a ride are
    written anew; a file that is unknown or was taken back before changes nothing.

    Returns one row per month of the table as it was: its rides before, those
    taken out, and rides and fares afterwards (0 and NULL for an emptied month).
    """
    month_mart = f"{root}/{MONTH_MART}"
    before = stored(read_dataset(spark, month_mart, mart_schema(MONTH)), "months-before")
    rides = read_dataset(spark, f"{root}/{ROWS}", RIDE_SCHEMA)
    gone = stored(rides_of_file_only(lines, file_name), "rides-to-retract")
    if not gone.isEmpty():
        in_table = rows_of_months(rides, stored(gone.select(*MONTH).distinct(), "file-months"))
        leaving = in_table.join(gone, list(RIDE_COLUMNS), "left_semi")
        months = stored(leaving.select(*MONTH).distinct(), "retracted-months")
        if not months.isEmpty():
            _rewrite_months(rows_of_months(rides, months).join(gone, list(RIDE_COLUMNS), "left_anti"), months, root)
            # Months may have lost all their files.
            spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
            spark.catalog.refreshTable(table)
    after = read_dataset(spark, month_mart, mart_schema(MONTH))
    left = F.coalesce("total_ride", F.lit(0))
    return (
        before.select(*MONTH, F.col("total_ride").alias("rides_before"))
        .join(after, list(MONTH), "left")
        .select(*MONTH, "rides_before", (F.col("rides_before") - left).alias("removed_rides"), left.alias("total_ride"), *METRIC_COLUMNS[1:])
    )


def _rewrite_months(kept: DataFrame, months: DataFrame, root: str) -> None:
    """Put ``kept`` and its marts in the place of all rows of ``months``, once everything is written."""
    spark = kept.sparkSession
    versions = {f"{root}/{ROWS}": new_version(f"{root}/{ROWS}")}
    write_partitioned(kept.select(*RIDE_COLUMNS), versions[f"{root}/{ROWS}"])
    for name, mart in marts_of(read_dataset(spark, versions[f"{root}/{ROWS}"], RIDE_SCHEMA), root).items():
        versions[f"{root}/{name}"] = new_version(f"{root}/{name}")
        write_partitioned(mart, versions[f"{root}/{name}"])
    for path, folder in versions.items():
        switch_months(spark, path, folder, months)


def retract_ride_file(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Load all ride files into table and marts, then take one back: by default the last by name."""
    lines = read_table(spark, tables_dir, "ride_file_lines")
    root = job_folder(spark, "retract-file")
    load_rides(clean_rides(ride_rows(lines)), root)
    file_name = file_name if file_name is not None else lines.agg(F.max("file_name")).first()[0]
    return retract_file(spark, lines, file_name, root)
