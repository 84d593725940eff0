"""Ride records landed by month, whose small files can be merged while the stream goes on.

Every micro-batch leaves at least one small file in each month it touches.
:meth:`LandedRides.compact` merges them into large ones. Which files are
current is said by one catalog view, so the change from the old files to the
new ones is a single change in the catalog: a reader finds either, never both
and never neither. No file is changed or removed, so running readers and the
stream are not disturbed. Replaced files and the tables of earlier
compactions stay until the caller drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ridelake.schema import RIDE_COLUMNS
from ridelake.workspace import stored

TARGET_BYTES = 128 * 1024 * 1024
COLUMNS = {"partition": "int", "offset": "bigint"} | dict.fromkeys(RIDE_COLUMNS, "string")
ROWS = ", ".join(f"`{name}` {kind}" for name, kind in COLUMNS.items())
PARTITIONS_PER_STATEMENT = 1000


def month_folder(month: Column) -> Column:
    """The folder name of a pickup month: the month itself, or ``none`` for NULL.

    Any other text, also an empty one, is an ``x`` and its bytes in hexadecimal, so
    that no two months share a folder and every name is plain in paths and SQL.
    """
    usual = F.when(month.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), month)
    return F.coalesce(usual, F.concat(F.lit("x"), F.hex(F.encode(month, "UTF-8"))), F.lit("none"))


def folder_sizes(rows: DataFrame) -> DataFrame:
    """Number of files and their bytes for each folder that ``rows`` (month, file, size) come from."""
    folder = F.regexp_replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), r"/[^/]+\z", "")
    files = rows.select("month", "file", "size").distinct()
    return files.groupBy("month", folder.alias("folder")).agg(F.count("file").alias("files"), F.sum("size").alias("bytes"))


def folders_to_merge(folders: DataFrame, target: int) -> DataFrame:
    """The folders of small files, of months that have more than ``1 + 2 * bytes / target`` files.

    Files are small if they have less than half the target on average. Months
    within the bound, and folders of large files, are left as they are.
    """
    months = folders.groupBy("month").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    crowded = months.where((F.col("files") - 1) * target > 2 * F.col("bytes")).select("month")
    return folders.where(F.col("files") * target > 2 * F.col("bytes")).join(crowded, "month", "left_semi")


class LandedRides:
    """Parsed ride records in month folders under ``root``, read through the catalog view ``name``.

    Beside the record's position and the 13 ride columns the view has a column
    ``stored``: the month folder, micro-batch (NULL once compacted), file and
    file size of each row. Progress of the stream is kept under ``root`` too,
    as the numbers of its micro-batches are those of the landed batches.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")
        self.batches = f"{name}_batches"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.batches} ({ROWS}, batch bigint, month string) USING parquet "
            f"PARTITIONED BY (batch, month) LOCATION {_literal(f'{self.root}/batches')} TBLPROPERTIES ('last_batch' = '-1')"
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {_rows_sql(self.batches, 'batch')}")

    def last_batch(self) -> int:
        """The last micro-batch that has landed as a whole; -1 before the first."""
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.batches} ('last_batch')").first().value)

    def land(self, parsed: DataFrame) -> StreamingQuery:
        """Land every available record of the stream ``parsed``, each once, also across restarts."""
        return (
            parsed.select(*COLUMNS)
            .writeStream.foreachBatch(self._add)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return  # landed before a failure, and perhaps compacted since
        folder = f"{self.root}/batches/batch={batch_id}"
        rows = batch.withColumn("month", month_folder(F.col("pickup_year_month")))
        rows.write.mode("overwrite").partitionBy("month").parquet(folder)
        months = self.spark.read.schema(f"{ROWS}, month string").parquet(folder).select("month").distinct().collect()
        self._add_partitions(self.batches, [f"(batch = {batch_id}, month = '{row.month}')" for row in months])
        self.spark.sql(f"ALTER TABLE {self.batches} SET TBLPROPERTIES ('last_batch' = '{batch_id}')")

    def _add_partitions(self, table: str, partitions: list[str]) -> None:
        for start in range(0, len(partitions), PARTITIONS_PER_STATEMENT):
            some = " ".join(f"PARTITION {partition}" for partition in partitions[start : start + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {some}")

    def read(self) -> DataFrame:
        """All landed rows, as of now."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def months(self) -> DataFrame:
        """Rows, files and bytes of each pickup month. NULL and '' are months of their own."""
        files = self.read().groupBy("pickup_year_month", "stored.file", "stored.size").agg(F.count(F.lit(1)).alias("rows"))
        return files.groupBy("pickup_year_month").agg(
            F.sum("rows").alias("row_count"), F.count("file").alias("file_count"), F.sum("size").alias("total_bytes")
        )

    def compact(self, target: int = TARGET_BYTES) -> bool:
        """Merge small files into files of about ``target`` bytes; tell whether there was anything to do.

        Afterwards each month has at most ``1 + 2 * bytes / target`` files. The
        stream may land further batches meanwhile; they wait for the next run.
        Only names of folders reach Spark's driver, never rows.
        """
        last = self.last_batch()
        landed = self.read().select("stored.*").where(F.col("batch").isNull() | (F.col("batch") <= last))
        folders = stored(folder_sizes(landed), "landed-folders")
        changed = False
        # Merged files may compress better than expected. Then they are merged again, into fewer ones.
        while not (small := stored(folders_to_merge(folders, target), "small-files")).isEmpty():
            merged = folder_sizes(self._merge(small, target))
            folders = stored(folders.join(small, "folder", "left_anti").unionByName(merged), "landed-folders")
            changed = True
        if changed:
            self._switch(folders, last)
        return changed

    def _merge(self, small: DataFrame, target: int) -> DataFrame:
        """Write the rows of the folders ``small`` to new files; return the month, file and size of each row."""
        files = F.greatest(F.lit(1), F.floor(F.sum("bytes") / target)).alias("files")
        months = small.groupBy("month").agg(files)
        # One row a month: the number of its first file among all files to be written.
        until = F.sum("files").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
        months = stored(months.withColumn("first", until - F.col("files")), "merged-months")
        paths = [row.folder for row in small.select("folder").collect()]
        rows = self.spark.read.schema(ROWS).parquet(*paths)
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
        rows = rows.select("*", place, month_folder(F.col("pickup_year_month")).alias("month")).join(months, "month")
        number = (F.col("first") + F.pmod("place", "files")).cast("int")
        folder = f"{self.root}/merged-{uuid.uuid4().hex}"
        (
            rows.repartitionById(months.agg(F.sum("files")).first()[0], number)
            .select(*COLUMNS, "month")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("month")
            .parquet(folder)
        )
        written = self.spark.read.schema(f"{ROWS}, month string").parquet(folder)
        return written.select("month", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))

    def _switch(self, folders: DataFrame, last: int) -> None:
        """Make the view read ``folders``, and the batches after ``last``."""
        table = f"{self.name}_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({ROWS}, month string, part int) USING parquet "
            f"PARTITIONED BY (month, part) LOCATION {_literal(f'{self.root}/{table}')}"
        )
        parts = [
            f"(month = '{row.month}', part = {part}) LOCATION {_literal(row.folder)}"
            for part, row in enumerate(folders.select("month", "folder").collect())
        ]
        self._add_partitions(table, parts)
        self.spark.sql(
            f"ALTER VIEW {self.name} AS {_rows_sql(table, 'CAST(NULL AS bigint)')} "
            f"UNION ALL {_rows_sql(self.batches, 'batch')} WHERE batch > {last}"
        )


def _rows_sql(table: str, batch: str) -> str:
    columns = ", ".join(f"`{name}`" for name in COLUMNS)
    place = f"'month', month, 'batch', {batch}, 'file', _metadata.file_path, 'size', _metadata.file_size"
    return f"SELECT {columns}, named_struct({place}) AS stored FROM {table}"


def _literal(text: str) -> str:
    """``text`` as an SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
