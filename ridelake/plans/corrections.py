"""One current row per ride key, kept from ride files that correct earlier lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.rides import drop_incomplete, ride_rows
from ridelake.plans.ingest import rides_from_lines_sql
from ridelake.schema import RIDE_COLUMNS
from ridelake.sources.tables import save_table, scan_table
from ridelake.workspace import job_folder, read_table

POSITION = ("file_name", "line_no")
CURRENT_RIDES = "CURRENT_RIDES"


def latest_per_key(rows: DataFrame) -> DataFrame:
    """For each key the row of the last position: by file name, then line number.

    An aggregation with map-side partial results, so a key with very many
    versions costs one row per partition in the shuffle.
    """
    columns = [name for name in RIDE_COLUMNS if name != "key"]
    last = F.max_by(F.struct(*columns, *POSITION), F.struct(*POSITION)).alias("last")
    return rows.groupBy("key").agg(last).select("key", "last.*")


def apply_corrections(spark: SparkSession, lines: DataFrame, table: str, path: str) -> DataFrame:
    """Correct ``table`` by the complete rides in ``lines``; create it if it does not exist.

    ``lines`` has file_name, line_no and line. The position decides which
    version is current, not the order in which files are applied, and applying
    a file again changes nothing. Incomplete lines replace nothing.
    """
    rows = drop_incomplete(ride_rows(lines, keep=POSITION))
    if spark.catalog.tableExists(table):
        rows = rows.unionByName(scan_table(spark, table))
    save_table(latest_per_key(rows), table, path)
    return scan_table(spark, table)


def apply_ride_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rides of all ride files, saved anew as table ``CURRENT_RIDES``."""
    rows = drop_incomplete(ride_rows(read_table(spark, tables_dir, "ride_file_lines"), keep=POSITION))
    save_table(latest_per_key(rows), CURRENT_RIDES, job_folder(spark, "current-rides"))
    return scan_table(spark, CURRENT_RIDES)


# --- SQL statement of the same result ---

_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in RIDE_COLUMNS)
APPLY_RIDE_CORRECTIONS_SQL = (
    f"SELECT {', '.join(RIDE_COLUMNS)}, file_name, line_no "
    f"FROM ({rides_from_lines_sql('ride_file_lines', 'file_name, line_no')}) WHERE {_COMPLETE} "
    "QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_name DESC, line_no DESC) = 1"
)
