"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.ordering import number_rows
from ridelake.workspace import stored

#: The ring is a circle of this many cells. All tables about the ring are bounded by it.
RING_CELLS = 65_536
VIRTUAL_NODES = 256


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[int]:
    """The shard that owns each cell: that of the first virtual node at or after it, clockwise.

    A shard's virtual nodes depend on its number only, so one more shard takes
    cells from the others and moves none between them.
    """
    points: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=16).digest()
            cell = int.from_bytes(digest[:8], "big") % cells
            points[cell] = min(points.get(cell, (digest, shard)), (digest, shard))
    owners = [0] * cells
    owner = points[min(points)][1]
    for cell in range(cells - 1, -1, -1):
        owner = points[cell][1] if cell in points else owner
        owners[cell] = owner
    return owners


def bounded_loads(owners: list[int], loads: list[int], shards: int, slack: float = 0.0) -> list[tuple[int, ...]]:
    """Which rows of each cell go to which shard: (cell, first row, end row, shard, first slot).

    A shard holds at most its even share of the rows times ``1 + slack``; with
    no slack, counts differ by one at most. Every cell offers its rows to its
    owner first. What no longer fits continues clockwise to the next shards
    that still have room.
    """
    total = int(sum(loads) * (1 + slack))
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    runs, waiting = [], []

    def put(cell: int, start: int, end: int, shard: int) -> int:
        take = min(end - start, room[shard] - used[shard])
        if take > 0:
            runs.append((cell, start, start + take, shard, used[shard]))
            used[shard] += take
        return start + max(take, 0)

    for cell, load in enumerate(loads):
        start = put(cell, 0, load, owners[cell])
        if start < load:
            waiting.append((cell, start, load))
    for cell, start, load in waiting:
        at = cell
        while start < load:
            at = (at + 1) % len(owners)
            start = put(cell, start, load, owners[at])
    return runs


def shard_rows(
    rows: DataFrame, key: str, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """``rows`` with a ``shard`` from 0 to ``shards - 1`` and a ``slot``, gapless from 0 within the shard.

    A row's place on the ring is a hash of ``key``. Rows are numbered along the
    ring by a distributed sort on all their columns, so rows of one frequent
    key spread over many tasks as long as they differ in any column. Only the
    number of rows in each ring cell reaches Spark's driver, and only the
    table of runs, bounded by the ring, is broadcast.

    ``rows`` should be narrow: it is sorted. A null key is a key like any
    other, and equal rows may swap places without changing the result. An
    empty table gives an empty result.
    """
    spark, columns = rows.sparkSession, rows.columns
    placed = rows.select(F.struct(*columns).alias("row"), F.pmod(F.xxhash64(key), F.lit(RING_CELLS)).alias("cell"))
    numbered = stored(number_rows(placed, [F.col("cell"), F.col("row")]), "ring-rows")
    loads = [0] * RING_CELLS
    for cell, count in numbered.groupBy("cell").count().collect():
        loads[cell] = count
    before, starts = 0, []
    for load in loads:
        starts.append(before)
        before += load
    runs = bounded_loads(ring_owners(shards, virtual_nodes), loads, shards, slack)
    table = pd.DataFrame(
        [(cell, starts[cell] + start + 1, starts[cell] + end, shard, slot) for cell, start, end, shard, slot in runs],
        columns=["cell", "from_row", "to_row", "shard", "from_slot"],
    )
    plan = spark.createDataFrame(
        table.astype("int64"), "cell long, from_row long, to_row long, shard int, from_slot long"
    )
    return (
        numbered.join(F.broadcast(plan), "cell")
        .where(F.col("position").between(F.col("from_row"), F.col("to_row")))
        .select("row.*", "shard", (F.col("from_slot") + F.col("position") - F.col("from_row")).alias("slot"))
    )
