"""SimHash near-duplicates: fingerprints compared bit-sliced inside buckets, then joined into components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.tables import map_texts
from ridelake.workspace import stored

BITS = 64
SEED = 42
#: Fingerprints compared in one task at most twice over; fuller buckets are split into tiles of this size.
TILE = 8192
#: Hashes whose bits are counted at once.
CHUNK = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words
    than a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    first, last = [0, *(ends[:-1] + 1).tolist()], ends.tolist()
    spans = list(zip(first, last[shingle - 1 :], strict=False)) or [(0, len(joined))]
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at : at + CHUNK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, ``carry`` and fingerprint (a signed long holding the 64 bits) of every document."""

    def work(texts: pd.Series) -> pd.DataFrame:
        found = np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64)
        return pd.DataFrame({"fingerprint": found.view(np.int64)})

    return map_texts(docs, work, "fingerprint long", carry)


def bit_planes(values: np.ndarray) -> list[int]:
    """Plane b holds bit b of every value, value i at bit i."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(np.packbits(plane, bitorder="little").tobytes(), "little") for plane in bits.T]


def near_at_shift(planes: list[int], shift: int, asked: int, radius: int) -> int:
    """The lanes i in ``asked`` whose value differs from value ``i + shift`` in at most ``radius`` bits.

    One carry-save counter runs for each lane, stored vertically and started so
    that it overflows just past the radius. The block is abandoned as soon as
    every lane asked for has overflowed.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counter = [asked if start >> k & 1 else 0 for k in range(width)]
    over = 0
    for number, plane in enumerate(planes):
        carry = (plane ^ (plane >> shift)) & asked
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        over |= carry
        if number % 8 == 7 and over == asked:
            return 0
    return asked & ~over


def link_buckets(bucket: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the index of the first value of its linked group within its bucket.

    ``bucket`` must be sorted. All buckets are compared at the same time, each
    value with the next one, then the one after it, and so on. A bucket drops
    out once all its values are compared or linked together.
    """
    group = np.arange(len(values))
    sizes = np.diff(np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]))
    left = np.repeat(sizes, sizes)  # values of the bucket from here to its end
    left = left - (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    planes = bit_planes(values)
    opened = np.ones(len(values), dtype=bool)
    for shift in range(1, int(sizes.max(initial=0))):
        lanes = opened & (left > shift)
        if not lanes.any():
            break
        asked = int.from_bytes(np.packbits(lanes, bitorder="little").tobytes(), "little")
        near = near_at_shift(planes, shift, asked, radius)
        if near:
            size = (len(values) + 7) // 8
            near = np.unpackbits(np.frombuffer(near.to_bytes(size, "little"), np.uint8), bitorder="little")
            one = np.flatnonzero(near)
            apart = group[one] != group[one + shift]
            for lane in one[apart].tolist():
                a, b = _first(group, lane), _first(group, lane + shift)
                group[max(a, b)] = min(a, b)
            if apart.any():
                while (up := group[group] != group).any():
                    group = np.where(up, group[group], group)
                whole = np.repeat(np.add.reduceat(group == np.arange(len(group)), np.cumsum(sizes) - sizes) == 1, sizes)
                opened &= ~whole
    return group


def _first(group: np.ndarray, at: int) -> int:
    while group[at] != at:
        at = group[at]
    return at


def _bucket_keys(radius: int) -> list[tuple[int, int]]:
    """(number, mask) of the bucket keys: two of ``radius + 2`` blocks of bits.

    ``radius`` differing bits leave at least two blocks equal, so two linked
    fingerprints share a bucket for at least one of these keys.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [one | other for one, other in combinations(blocks, 2)]
    return [(i, mask - (1 << BITS) if mask >> (BITS - 1) else mask) for i, mask in enumerate(masks)]


def fingerprint_links(nodes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links that join all fingerprints within ``radius`` bits: columns a and b, ids with b < a.

    ``nodes`` has a node id and a fingerprint, each different fingerprint once.
    A bucket gives at most one link per fingerprint, to the smallest id of
    those it hangs together with, never all pairs. A bucket of over ``tile``
    fingerprints is cut into tiles, and each pair of tiles is a task's work of
    its own, so no bucket has to fit into one task.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("n"), F.lit(mask).alias("mask")) for i, mask in _bucket_keys(radius)])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("k")).select(
        "node", "fingerprint", F.xxhash64("k.n", F.col("fingerprint").bitwiseAND(F.col("k.mask"))).alias("bucket")
    )
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    sizes = stored(sizes.select("bucket", F.ceil(F.col("count") / tile).alias("tiles")), "bucket-sizes")
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles"))
    tiled = (
        keyed.join(sizes, "bucket")
        .select("node", "fingerprint", "bucket", own.alias("own"), F.explode(F.expr("sequence(1, tiles)")).alias("with"))
        .select(
            "node",
            "fingerprint",
            F.xxhash64(
                "bucket", F.least("own", F.col("with") - 1), F.greatest("own", F.col("with") - 1)
            ).alias("bucket"),
        )
    )

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                last = batch["bucket"].to_numpy()[-1]
                done = batch["bucket"].to_numpy() != last
                if not done.any() and (not held or held[-1]["bucket"].iloc[-1] == last):
                    held.append(batch)
                    continue
                whole = pd.concat([*held, batch])
                cut = whole["bucket"].to_numpy() != last
                yield links(whole[cut])
                held = [whole[~cut]]
        if held:
            yield links(pd.concat(held))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        # Ordered by id within the bucket, so the first of a group has its smallest id.
        rows = rows.sort_values(["bucket", "node"], kind="stable")
        node = rows["node"].to_numpy()
        group = link_buckets(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
        linked = node[group] != node
        return pd.DataFrame({"a": node[linked], "b": node[group][linked]})

    return (
        tiled.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(work, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its fingerprint and the group of near-duplicates it hangs together with.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id that can
    be reached over links of at most ``radius`` differing bits. Equal
    fingerprints are compared once, whatever the number of their documents.
    Null, empty and blank texts all have fingerprint zero, which links like
    any other. Rows with a null doc_id are linked like any other too; a
    component of only such rows has a null component_id.
    """
    return near_copies(docs, shingle, radius).select("doc_id", "fingerprint", "component_id")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`near_duplicates` with the columns ``carry`` (long, no nulls), and kept: true for one row per component.

    The row that stays is one with the smallest doc_id; a null doc_id is never
    chosen over a real one.
    """
    marked = fingerprints(docs, shingle, carry).withColumn("place", F.monotonically_increasing_id())
    marked = stored(marked, "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    # Fingerprints are their own node ids: a doc_id can be null, or stand for several texts.
    nodes = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    nodes = stored(nodes.withColumn("node", F.col("fingerprint")), "fingerprint-nodes")
    links = stored(fingerprint_links(nodes, radius), "fingerprint-links")
    roots = connected_components(links)
    linked = nodes.join(roots, "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("root"))
    linked = stored(linked, "fingerprint-roots")
    firsts = stored(linked.groupBy("root").agg(F.min("first").alias("keep")), "component-firsts")
    groups = stored(linked.join(firsts, "root").select("fingerprint", "keep"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id",
        *carry,
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep.doc_id").alias("component_id"),
        (F.col("place") == F.col("keep.place")).alias("kept"),
    )
