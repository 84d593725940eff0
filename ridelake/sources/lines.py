"""Delimited ride files read as text lines, with the file and 1-based line number.

Spark's text source splits large files into blocks and reads each block in
one task, in file order. A line's number is therefore the number of lines in
the earlier blocks of its file plus its place inside its own block, read from
the row id Spark generates while scanning. Only a table with one row per block
(input bytes / ``spark.sql.files.maxPartitionBytes`` rows) is aggregated; it is
joined back to the lines. Up to ``BROADCAST_BLOCKS`` rows it is broadcast, so that
the text itself stays in place.

Lines are split at ``\\n`` only, so a carriage return before the newline stays
in the line. A file that ends with ``\\n`` has one more, empty, last line,
matching files written as lines joined by newlines. Spark skips files without
a single byte, so such a file gives no line.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits

#: Rows of the block table (a path and three numbers each) that may be broadcast.
BROADCAST_BLOCKS = 250_000


def _file_path():
    """The path of the file read, as it is spelled in storage. Only ``%XX`` is an escape there, ``+`` is not."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def raw_lines(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Every ``\\n``-separated line under ``folder`` with its file and block metadata."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return with_block_columns(reader.text(folder))


def with_block_columns(text: DataFrame) -> DataFrame:
    """Attach file path, file size, block start and scan row id to text rows."""
    return text.select(
        _file_path().alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )


def relative_name(file_path, folder: str):
    """The part of ``file_path`` below ``folder``."""
    base = urlparse(folder).path if "://" in folder or folder.startswith("file:") else folder
    base = base.rstrip("/")
    return F.regexp_extract(file_path, "^.*?" + re.escape(base) + "/(.*)$", 1)


def most_blocks(raw: DataFrame) -> int:
    """At least as many as the blocks that a scan of text files has, told from its plan without reading anything.

    A task reads one full block or several small ones, each of which ends its file.
    """
    return len(raw.inputFiles()) + raw.rdd.getNumPartitions()


def number_lines(raw: DataFrame, few_blocks: bool = False) -> DataFrame:
    """``file_path``, ``line_no``, ``line`` from rows of :func:`with_block_columns`.

    With ``few_blocks`` the table of blocks is broadcast.
    """
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_id").alias("_first_id"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("file_size").alias("_size"),
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_path",
        "block_start",
        "_first_id",
        "_n",
        "_bytes",
        "_size",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    starts = blocks.select("file_path", "block_start", "_first_id", "_before")
    numbered = raw.join(F.broadcast(starts) if few_blocks else starts, on=["file_path", "block_start"])
    lines = numbered.select(
        "file_path",
        (F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1).cast("long").alias("line_no"),
        "line",
    )
    files = blocks.groupBy("file_path").agg(
        F.sum("_n").alias("_lines"), F.sum("_bytes").alias("_bytes"), F.max("_size").alias("_size")
    )
    # Bytes read plus one separator between lines equal the size, unless the
    # file ends with a newline; then one empty line follows it. The size of a
    # compressed file says nothing about its text, so none is added there.
    compressed = F.lower(F.col("file_path")).rlike(r"\.(gz|bz2|zst|lz4|snappy|deflate|xz)$")
    trailing = files.where(~compressed & (F.col("_size") - (F.col("_bytes") - 1) == 1)).select(
        "file_path", (F.col("_lines") + 1).cast("long").alias("line_no"), F.lit("").alias("line")
    )
    return lines.unionByName(trailing)


def scan_lines(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """``file_name`` (path below ``folder``), ``line_no`` and ``line`` of every file.

    The header is an ordinary line; nothing is split, trimmed or typed.
    """
    raw = raw_lines(spark, folder, file_glob)
    numbered = number_lines(raw, few_blocks=most_blocks(raw) <= BROADCAST_BLOCKS)
    return numbered.select(relative_name(F.col("file_path"), folder).alias("file_name"), "line_no", "line")
