"""Line deduplication: remove lines that many different sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import lookup
from ridelake.workspace import stored


#: A line on this many different sites is boilerplate.
MIN_SITES = 8
#: Size of a sketch (2 to this power registers), and how many standard errors count as near the threshold.
SKETCH_BITS, NEAR = 8, 4
#: Bytes of removed line numbers that may be broadcast, and what one document takes of them beside its numbers.
BROADCAST_BYTES, ROW_BYTES = 64 * 1024 * 1024, 64


def cross_site_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The line hashes (columns h1 and h2) found on at least ``min_sites`` different sites.

    ``lines`` (stored) has h1, h2 and site. A line is counted by a HyperLogLog
    sketch of its sites. Every task sketches its own rows first and only the
    sketches are merged, so a line that occurs everywhere is never gathered in
    one task. Where the estimate lies so close to the threshold that the sketch
    cannot tell, sites are counted exactly.
    """
    line = ["h1", "h2"]
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    error = NEAR * 1.04 / 2 ** (SKETCH_BITS / 2)
    low, high = min_sites * (1 - error), min_sites * (1 + error)
    counted = lines.groupBy(*line).agg(F.count(F.lit(1)).alias("places"), sites)
    # A line that occurs fewer times than that cannot be on enough sites.
    counted = stored(counted.where((F.col("places") >= min_sites) & (F.col("sites") >= low)), "line-sites")
    near = counted.where(F.col("sites") <= high).select(*line)
    # Stored before it is counted: a join alone can be split where one line has most rows.
    places = stored(lines.select(*line, "site").join(near, line, "left_semi"), "near-threshold-lines")
    exact = places.distinct().groupBy(*line).count()
    return counted.where(F.col("sites") > high).select(*line).unionByName(
        exact.where(F.col("count") >= min_sites).select(*line)
    )


def remove_cross_site_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Every document without the lines that at least ``min_sites`` sites share.

    ``docs`` needs doc_id, text and source, which names the site; other columns
    are ignored. Returns doc_id, text, n_lines and n_removed. Lines are
    compared without surrounding white space, and blank ones always stay.
    Documents without a source count as one site. A null text stays null and
    has no lines. Repeated rows are cleaned alike.
    """
    split = F.split("text", "\n")
    key = ["doc_id", "text_hash"]
    docs = docs.select("doc_id", "text", "source", F.xxhash64("text").alias("text_hash"))
    site = F.coalesce(F.col("source").cast("string"), F.lit(""))
    line = F.trim("line", F.lit(" \t\r\f\x0b"))
    lines = stored(
        docs.select(*key, site.alias("site"), F.posexplode(split).alias("at", "line"))
        .select(*key, "site", "at", line.alias("line"))
        .where("line != ''")
        # Two hashes with different seeds, so that different lines don't collide in a large corpus.
        .select(*key, "site", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")),
        "lines",
    )
    shared = stored(cross_site_lines(lines, min_sites), "cross-site-lines")
    removed = stored(
        lines.join(shared, ["h1", "h2"])
        .groupBy(*key)
        .agg(F.collect_set("at").alias("removed"))
        .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "removed"),
        "removed-lines",
    )
    joined = docs.join(
        lookup(removed, BROADCAST_BYTES, weight=F.size("removed") * 4 + ROW_BYTES),
        F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")),
        "left",
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("removed"))
    cleaned = F.array_join(F.transform(kept, lambda at: F.get(split, at)), "\n")
    return joined.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(cleaned).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
    )
