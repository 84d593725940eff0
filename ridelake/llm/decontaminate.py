"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

A window is ``window`` consecutive words of a benchmark item (a shorter item is
one window of its own). A document is searched for exact occurrences of all
windows, without comparing every document with every window:

1. Each window is a set of shingles (``shingle`` consecutive words). The
   shingles are ordered by how often they occur in the whole corpus.
2. Containment must be complete, so any single shingle is a necessary prefix:
   only the rarest one of each window is joined with the documents' shingles.
3. Where it occurs, its place in the window fixes where the window must start
   and end. Starts before the first word or ends past the last are dropped.
4. The words between those bounds are compared with the window's words.

All steps are DataFrame functions. Document text never leaves the task that
reads it: the join keys are broadcast, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import broadcast_blocks, words_of
from ridelake.workspace import stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated when at least this share of its words is hit: 1 in 20.
HIT_SHARE = 20


def _positions(words: Column) -> Column:
    """One row per word position from 0; a text without words gives position 0 too."""
    return F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))))


def _shingle_at(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from position ``at`` on."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each different window once, with the ids of the items that hold it.

    Columns: window_id, window (its words), item_ids. Items that are null or
    have no word give no window.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(window - 1), F.lit(1)))
    windows = items.select("item_id", "words", F.explode(starts).alias("start"))
    return (
        windows.groupBy(F.slice("words", F.col("start"), window).alias("window"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .select(F.xxhash64("window").alias("window_id"), "window", "item_ids")
    )


def _rarest_shingles(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Each window with its rarest shingle in the corpus: columns key, place, window_id, window."""
    words, place = F.col("window"), F.col("place")
    inside = stored(
        windows.select("window_id", "window", _positions(words).alias("place"))
        .where(place + size <= F.size(words))
        .select("window_id", "window", "place", _shingle_at(words, place, size).alias("key")),
        "window-shingles",
    )
    known = stored(inside.select("key").distinct(), "shingle-keys")
    corpus = docs.select("words", _positions(F.col("words")).alias("at")).select(
        _shingle_at(F.col("words"), F.col("at"), size).alias("key")
    )
    counts = [corpus.join(block, "key").groupBy("key").count() for block in broadcast_blocks(known, F.col("key"))]
    seen = stored(reduce(DataFrame.unionByName, counts), "shingle-counts")
    rarity = F.struct(F.coalesce("count", F.lit(0)), "key", "place")
    return (
        inside.join(seen, "key", "left")
        .groupBy("window_id", "window")
        .agg(F.min_by("key", rarity).alias("key"), F.min_by("place", rarity).alias("place"))
    )


def window_hits(docs: DataFrame, windows: DataFrame, keys: list[str]) -> DataFrame:
    """Where windows occur in texts: ``keys`` of the document, window_id, first word and end (exclusive).

    A window shorter than a shingle would have none, so shingles are as short as the shortest window.
    """
    shortest = windows.agg(F.min(F.size("window"))).first()[0]
    size = min(SHINGLE_WORDS, shortest or SHINGLE_WORDS)
    worded = docs.select(*keys, words_of(F.col("text")).alias("words"))
    prefixes = stored(_rarest_shingles(worded, windows, size), "window-prefixes")
    placed = worded.select(*keys, "words", _positions(F.col("words")).alias("at"))
    placed = placed.withColumn("key", _shingle_at(F.col("words"), F.col("at"), size))
    first = F.col("at") - F.col("place")
    end = first + F.size("window")
    found = [
        placed.join(block, "key")
        .where((first >= 0) & (end <= F.size("words")))
        .where(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("window")) == F.col("window"))
        .select(*keys, "window_id", first.alias("first"), end.alias("end"))
        for block in broadcast_blocks(prefixes, F.col("key"))
    ]
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, benchmark: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: how much of it is benchmark text.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored, but those of ``docs`` named in ``carry`` are returned
    too, after doc_id. Returns doc_id, n_words, n_hit (words inside any
    occurrence of a window), item_ids (sorted as strings) and contaminated
    (``n_hit`` is at least a twentieth of ``n_words``, and not zero). A null or
    wordless text has no words and is clean, and so is everything when the
    benchmark is empty. Repeated rows each get their own, equal result.
    """
    docs = docs.select("doc_id", *carry, "text", F.xxhash64("text").alias("text_hash"))
    keys = ["doc_id", "text_hash"]
    windows = stored(item_windows(benchmark), "windows")
    hits = stored(window_hits(docs, windows, keys), "hits")

    # Words covered by the union of the occurrences: each adds what lies past all earlier ones.
    before = Window.partitionBy(*keys).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("end").over(before), F.lit(0)), F.col("first"))
    covered = (
        hits.select(*keys, "first", "end")
        .distinct()
        .withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy(*keys)
        .agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        hits.select(*keys, "window_id")
        .distinct()
        .join(windows.select("window_id", F.explode("item_ids").alias("item_id")), "window_id")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    found = stored(covered.join(items, keys, "left"), "contaminated").select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "n_hit", "item_ids"
    )
    counted = docs.select(*keys, *carry, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left"
    ).select(
        "doc_id",
        *carry,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
    )
