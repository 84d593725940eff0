"""Exact deduplication by progressive refinement: length, then a prefix hash, then a full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import BROADCAST_ROWS, WHITESPACE
from ridelake.workspace import stored

PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, " ")


def exact_duplicates(
    docs: DataFrame, digest_all: bool = False, marks: int = BROADCAST_ROWS, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document: its group of equal texts, and whether it is the one that stays.

    Texts are equal when they are the same after :func:`normalised`. ``docs``
    needs doc_id and text; other columns are ignored, but those named in
    ``carry`` are returned too, after doc_id. Returns doc_id, keep_id
    (smallest doc_id of the group), group_size, kept (true for exactly one row
    of the group, which has that id), and digest (SHA-256 of the normalised
    text).

    Rows are grouped by length first. Rows whose length is shared are grouped
    by a hash of their first characters. Only texts in a group that is still
    shared are hashed in full, while the table is read again; the others are
    known to be single. Their digest is null, unless ``digest_all`` asks for it
    as an output. The shared groups are marked in a bitmap of ``marks`` rows,
    whose size doesn't grow with the table. A single text that happens to fall
    on a mark is hashed too, which changes no result.

    Null and empty texts are equal to each other. Rows that repeat both the
    doc_id and the text count one by one in group_size, and all but one of them
    go. A null doc_id is never chosen over a real one.
    """
    text = normalised(F.col("text"))
    rows = docs.select(
        "doc_id",
        *carry,
        text.alias("text"),
    ).select(
        "doc_id",
        *carry,
        "text",
        F.length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
    )
    brief = stored(rows.select("length", "prefix"), "text-outlines")
    lengths = stored(brief.groupBy("length").count().where("count > 1").select("length"), "shared-lengths")
    slot, bit = f"pmod(xxhash64(length, prefix), {marks})", "int(pmod(xxhash64(prefix, length), 64))"
    shared = stored(
        brief.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix")
        .count()
        .where("count > 1")
        .selectExpr(f"{slot} AS marked", f"shiftleft(1L, {bit}) AS bit")
        .groupBy("marked")
        .agg(F.bit_or("bit").alias("bits")),
        "shared-prefixes",
    )
    rows = rows.withColumn("slot", F.expr(slot)).join(F.broadcast(shared), F.col("slot") == F.col("marked"), "left")
    rows = rows.withColumn("shared", F.expr(f"getbit(bits, {bit}) = 1"))
    full = F.sha2("text", 256)
    digest = full if digest_all else F.when(F.col("shared"), full)
    hashed = rows.select("doc_id", *carry, F.coalesce("shared", F.lit(False)).alias("shared"), digest.alias("digest"))
    # Numbered once and stored, so that one of several rows with the smallest id can be chosen.
    hashed = stored(hashed.withColumn("place", F.monotonically_increasing_id()), "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    groups = stored(
        hashed.where("shared")
        .groupBy("digest")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(
            F.col("digest").alias("shared_digest"),
            F.col("first.doc_id").alias("keep_id"),
            F.col("first.place").alias("keep_place"),
            "group_size",
        ),
        "equal-texts",
    )
    # Single rows are joined on a hash of their id, so that those without a digest don't meet in one task.
    key = F.when(F.col("shared"), F.col("digest")).otherwise(F.xxhash64("doc_id").cast("string"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, key == F.col("shared_digest"), "left").select(
        "doc_id",
        *carry,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("place") == F.coalesce("keep_place", "place")).alias("kept"),
        "digest",
    )
