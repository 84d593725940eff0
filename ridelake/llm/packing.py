"""Mixture-controlled packing: deficit round-robin over source queues fills training sequences.

Every source is a queue of tokens. In each round, one per sequence, a source
earns credit for its target share of the sequence and sends as many tokens.
What is left over, its deficit, is carried to the next round. A backlogged
queue has therefore sent, after round r, r times its credit. This tells where
its documents have to be cut and in which round each piece is sent, from the
piece's place in the queue, so deficits carry over sequences, blocks and
partitions alike without one task having to see the whole queue.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tokens import Encoder
from ridelake.workspace import stored

SEQUENCE_TOKENS = 2048
#: A source whose credit is smaller saves it up to this before it sends, so that documents aren't cut into crumbs.
PIECE_TOKENS = 64
#: Tokens of a document that are stored in one row at most.
STORED_TOKENS = 8192
#: Rounds packed together by one task. Only the last sequence of a block can need padding.
BLOCK_ROUNDS = 256
#: Follows every document.
END_TOKEN = 1

#: Ids travel as text: pandas turns integers next to a null into floats, which cannot hold large ids.
_PIECE = "doc_id string, start long, length long, doc_tokens long"


def _queued_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """The tokens of every document, with the tokens its source has queued in this partition up to its end."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = Encoder(shared.value), TaskContext.get().partitionId()
        queued: dict[str, int] = defaultdict(int)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text, source in zip(batch["doc_id"], batch["text"], batch["source"], strict=True):
                ids = np.append(encoder.encode(text or ""), encoder.dtype.type(END_TOKEN))
                for start in range(0, len(ids), STORED_TOKENS):
                    part_ids = ids[start : start + STORED_TOKENS]
                    queued[source] += len(part_ids)
                    rows.append(
                        (doc_id, start, len(part_ids), len(ids), source, part, queued[source], part_ids.tobytes())
                    )
                    held += len(part_ids)
                    if held > 2_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    schema = f"{_PIECE}, source string, part int, queued long, ids binary"
    names = [field.split()[0] for field in schema.split(", ")]
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    columns = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", source.alias("source"))
    return columns.mapInPandas(work, schema)


def _sent_pieces(queued: DataFrame, window: int, mixture: dict[str, float] | None, piece: int, width: int) -> DataFrame:
    """The queued tokens in the pieces that their sources send, each with its round. ``width`` is the bytes of an id."""
    parts = queued.groupBy("source", "part").agg(F.max("queued").alias("tokens"))
    queue = Window.partitionBy("source")
    earlier = queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        parts.select(
            "source",
            "part",
            F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
            F.sum("tokens").over(queue).alias("total"),
        ),
        "source-queues",
    )
    sources = parts.groupBy("source").agg(F.first("total").alias("total"))
    everything = sources.agg(F.sum("total")).first()[0] or 1
    share = F.col("total") / F.lit(everything)
    if mixture:
        wanted = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        share = F.coalesce(F.get(F.array(wanted[F.col("source")]), F.lit(0)).cast("double"), share)
        share = share / F.lit(sources.agg(F.sum(share)).first()[0] or 1.0)
    # Until the first queue runs dry all targets are met. The rest is sent in the proportions that are left.
    sources = sources.withColumn("credit", share * window)
    dry = sources.where("credit > 0").agg(F.min(F.col("total") / F.col("credit"))).first()[0] or 0.0
    sources = sources.withColumn("late", F.least("total", F.round(F.col("credit") * dry).cast("long")))
    all_left = sources.agg(F.sum(F.col("total") - F.col("late"))).first()[0] or 1
    # Two stretches of each queue: its tokens, the round before the first of them is sent, and how many go in a round.
    spans = f"""inline(array(
        struct(0L AS low, late AS high, 0D AS since, credit AS speed),
        struct(late AS low, total AS high, {dry!r}D AS since, (total - late) * {window}D / {all_left} AS speed)))"""
    spans = sources.selectExpr("source", spans).where("high > low").withColumn("every", F.ceil(F.greatest(F.lit(1.0), piece / F.col("speed"))))
    spans = parts.select("source", "part", "before").join(spans, "source")
    spans = stored(spans.withColumn("phase", F.expr("pmod(hash(source), every)")), "queue-stretches")

    rows = queued.join(spans, ["source", "part"]).selectExpr(
        "*", "greatest(before + queued - length, low) AS first", "least(before + queued, high) AS last"
    )
    turn = "bigint(floor((since + ({} - low) / speed - phase) / every))"
    rows = rows.where("last > first").selectExpr("*", f"{turn.format('first')} AS one", f"{turn.format('(last - 1)')} AS other")
    rows = rows.selectExpr("*", "explode(sequence(one, greatest(one, other))) AS turn")
    ends = "least(last, greatest(first, low + bigint(floor(((turn + {}) * every + phase - since) * speed))))"
    rows = rows.selectExpr(
        "*",
        f"CASE WHEN turn = one THEN first ELSE {ends.format(0)} END AS here",
        f"CASE WHEN turn >= other THEN last ELSE {ends.format(1)} END AS there",
    ).where("there > here")
    skipped = "(here - (before + queued - length))"
    return rows.selectExpr(
        "doc_id", f"start + {skipped} AS start", "there - here AS length", "doc_tokens", "source", "here AS place",
        "(turn + 1) * every + phase AS round",
        f"substring(ids, int({skipped} * {width} + 1), int((there - here) * {width})) AS ids",
    )


def pack(
    docs: DataFrame,
    definition: str,
    window: int = SEQUENCE_TOKENS,
    mixture: dict[str, float] | None = None,
    piece: int = PIECE_TOKENS,
    block_rounds: int = BLOCK_ROUNDS,
) -> DataFrame:
    """All documents as token ids, packed into sequences of at most ``window`` tokens.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    ``definition`` is a tokenizer's JSON text. ``mixture`` maps sources to
    their target shares of each sequence; a source without a target keeps its
    share of the corpus, which is also the default for all. A source with a
    target of 0 is packed once another queue has run dry.

    Returns one row per piece: doc_id, start (tokens of its document before
    it), length, doc_tokens (of the document, with its end token), source,
    sequence_id, offset (its place in the sequence) and ids (unsigned 32-bit,
    little-endian). Every token is in exactly one piece and only the last
    sequence of a block is shorter than ``window``. Null and empty texts are
    documents of one end token. Documents without a source share a queue.
    Repeated rows are packed as often as they occur. An empty table gives no
    sequences.
    """
    width = Encoder(definition).dtype
    queued = stored(_queued_tokens(docs, definition), "queued-tokens")
    pieces = _sent_pieces(queued, window, mixture, piece, width.itemsize)
    pieces = pieces.withColumn("block", F.greatest(F.floor((F.col("round") - 1) / block_rounds), F.lit(0)))
    order = ["block", "round", "source", "place"]

    def cut(rows: pd.DataFrame, filled: int) -> pd.DataFrame:
        """The pieces of one block in their sequences, of which the block has ``filled`` tokens already."""
        length = rows["length"].to_numpy()
        end = filled + np.cumsum(length)
        begin = end - length
        number = (end - 1) // window - begin // window + 1  # sequences that each piece is in
        row = np.repeat(np.arange(len(rows)), number)
        sequence = begin[row] // window + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        a, b = np.maximum(begin[row], sequence * window), np.minimum(end[row], (sequence + 1) * window)
        ids = np.frombuffer(b"".join(rows["ids"]), width).astype("<u4").tobytes()
        found = rows[["doc_id", "doc_tokens", "source"]].iloc[row].reset_index(drop=True)
        found["start"], found["length"] = rows["start"].to_numpy()[row] + a - begin[row], b - a
        found["sequence_id"], found["offset"] = (int(rows["block"].iloc[0]) << 32) + sequence, a % window
        found["ids"] = [ids[x:y] for x, y in zip(((a - filled) * 4).tolist(), ((b - filled) * 4).tolist(), strict=True)]
        return found[names]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, filled = None, 0
        for batch in batches:
            for block, rows in batch.groupby("block", sort=False):
                filled = filled if block == current else 0
                current = block
                yield cut(rows, filled)
                filled += int(rows["length"].sum())

    schema = f"{_PIECE}, source string, sequence_id long, offset long, ids binary"
    names = [field.split()[0] for field in schema.split(", ")]
    ready = pieces.select(*order, "doc_id", "start", "length", "doc_tokens", "ids")
    packed = ready.repartition("block").sortWithinPartitions(*order).mapInPandas(work, schema)
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
