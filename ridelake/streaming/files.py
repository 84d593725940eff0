"""Continuous ingest of ride files dropped into a folder.

The file source remembers in its checkpoint which files it has read, so each
file is read once across restarts and files added while the job was stopped
are read when it starts again. Each micro-batch numbers its files' lines with
the same block arithmetic as the batch scan and writes its rows into its own
batch directory, replacing it: a batch replayed after a failure rewrites the
same rows instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from ridelake.operators.rides import ride_rows
from ridelake.schema import RIDE_COLUMNS
from ridelake.sources.lines import BROADCAST_BLOCKS, number_lines, relative_name

FILE_ROWS_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RIDE_COLUMNS)


def file_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``folder`` as a stream of ``\\n``-separated lines with block metadata."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    text = reader.text(folder)
    return text.select(
        F.url_decode(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def ingest_files(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse every new file under ``folder`` into ride rows at ``output``; stop when caught up."""
    lines = file_lines_stream(spark, folder, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
        try:
            # Left to choose, Spark may broadcast the text, as a batch of it is small too.
            blocks = raw.select("file_path", "block_start").distinct().count()
            numbered = number_lines(raw, few_blocks=blocks <= BROADCAST_BLOCKS)
            rows = ride_rows(numbered.select(relative_name(F.col("file_path"), folder).alias("file_name"), "line_no", "line"), keep=["file_name", "line_no"])
            (
                rows.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(output)
            )
        finally:
            raw.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_file_rows(spark: SparkSession, output: str) -> DataFrame:
    """All rows written so far by :func:`ingest_files`."""
    return spark.read.schema(FILE_ROWS_SCHEMA + ", batch_id bigint").parquet(output).drop("batch_id")
