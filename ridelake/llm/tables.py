"""Helpers shared by the corpus operators: bounded broadcasts, the words of a text, and Python work on whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a lookup table that may be broadcast. The tables so limited hold a few numbers a row.
BROADCAST_ROWS = 1_000_000

WHITESPACE = r"[\x20\x09-\x0D]+"
#: What separates words: every ASCII character but digits and small letters.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def broadcast_blocks(table: DataFrame, key: Column, limit: int = BROADCAST_ROWS) -> list[DataFrame]:
    """``table`` (stored) as one or more disjoint blocks of about ``limit`` rows, each marked for broadcast.

    Joining with every block in turn equals joining with the whole table, and
    needs a bounded amount of memory however large the table is.
    """
    parts = max(1, -(-table.count() // limit))
    if parts == 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)) for i in range(parts)]


def lookup(table: DataFrame, limit: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """``table`` (stored) for a join with whole texts: broadcast up to ``limit`` rows, so that the texts stay in place.

    ``weight`` says how much of the limit each row takes, where rows hold arrays.
    A larger table is left to an ordinary shuffle join.
    """
    if weight is None:
        return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table
    return F.broadcast(table) if (table.agg(F.sum(weight)).first()[0] or 0) <= limit else table


def lowered(text: Column) -> Column:
    """The text with A-Z lower-cased, and nothing else."""
    # lower() is quicker, but equal only where there are no letters beyond ASCII to change.
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(lowered(F.coalesce(text, F.lit(""))), NON_WORD), "")


def map_texts(
    docs: DataFrame, work: Callable[[pd.Series], pd.DataFrame], schema: str, carry: Sequence[str] = ()
) -> DataFrame:
    """doc_id with the columns (``schema``) that ``work`` makes of whole texts, one row per document.

    ``carry`` names long columns without nulls that are returned after doc_id.
    Ids travel as text: pandas turns integers next to a null into floats, which cannot hold large ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = work(batch["text"])
            for at, name in enumerate(["doc_id", *carry]):
                found.insert(at, name, batch[name])
            yield found

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), *carry, "text")
    carried = "".join(f"{name} long, " for name in carry)
    return rows.mapInPandas(run, f"doc_id string, {carried}{schema}").withColumn("doc_id", F.col("doc_id").cast("long"))
