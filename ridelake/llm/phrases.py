"""Phrase mining by Toivonen's method: a sample proposes phrases, the whole corpus counts them exactly.

A phrase can only be frequent if the phrases left of its last word and right of
its first word are. The candidates are therefore the phrases found in a sample,
with a lowered threshold, and their negative border: phrases that were not
found, but both of whose parts were. One pass over the corpus counts both, by
their hashes. If a phrase of the border is frequent after all, longer ones may
have been missed. The last pass counts whatever contains such a phrase, to its
full length, so that nothing is left to expand, and all phrases found before by
their words.

What a pass knows is held as a bitmap of hashes. Equal hashes only make it count
more phrases; the last pass keeps them apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import lookup
from ridelake.workspace import stored

FREQUENT = 100
LONGEST = 5
#: One document in this many is in the sample; a phrase is proposed at this part of its share of FREQUENT.
SAMPLE, LOWERED = 8, 0.75
TOP = 2000
#: Most bits of a bitmap, and bits for each phrase below that.
BITMAP_BITS, PHRASE_BITS = 1 << 28, 32

#: Bytes of text, and words, worked on at once.
CHUNK, BLOCK = 8_000_000, 1_000_000
#: A-Z lower-cased, a tab as a space, and what ends a piece as a byte that is in no UTF-8 text.
BREAK = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_NAMED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase. Its size is bounded, and what reaches the driver with it."""
    bits = 1 << 16
    while bits < min(BITMAP_BITS, phrases.count() * PHRASE_BITS):
        bits *= 2
    slots = phrases.selectExpr(f"(code & {bits - 1}) >> 6 AS slot", "shiftleft(1L, CAST(code & 63 AS int)) AS bit")
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, dtype=np.uint64)
    bitmap[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _holds(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slots = codes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_ids(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of some texts as numbers, and what they stand for. Number 0 separates pieces."""
    data, numbers, found = BREAK.join(texts).translate(_LETTERS).replace(BREAK, b" \xff "), defaultdict(count().__next__), []
    numbers[BREAK]
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK) if at + CHUNK < len(data) else -1
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.int32), list(numbers)


def _word_codes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of a language's words. Those of phrases are made of them."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _longer(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that are a word longer, given those of ``words``."""
    return codes[:-1] * _FACTOR + words[len(words) - len(codes) + 1 :]


def _counted_words(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in some texts."""
    ids, words = _word_ids(texts)
    hashes = _word_codes(lang, words)[1:].view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(ids, minlength=len(words))[1:])], ["code", "count"])


def _hashed_candidates(lang: str, texts: list[bytes], known: np.ndarray, fresh: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often candidates occur in some texts: phrases with both parts ``known``, and one of them ``fresh``."""
    ids, words = _word_ids(texts)
    hashes = _word_codes(lang, words)
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK + LONGEST - 1]
        codes, whole = hashes[block], block > 0
        for _ in range(2, LONGEST + 1):
            held = whole & _holds(known, codes)
            new = held & _holds(fresh, codes)
            asked = held[:-1] & held[1:] & (new[:-1] | new[1:])
            codes, whole = _longer(codes, hashes[block]), whole[:-1] & whole[1:]
            found, counts = np.unique(codes[:BLOCK][asked[:BLOCK]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["code", "count"])


def _words_and_candidates(lang: str, texts: list[bytes], known: np.ndarray, fresh: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from _counted_words(lang, texts)
    yield from _hashed_candidates(lang, texts, known, fresh)


def _named_candidates(lang: str, texts: list[bytes], known: np.ndarray, fresh: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often phrases occur in some texts: all ``known`` ones, and those that contain a ``fresh`` one and may be frequent."""
    ids, words = _word_ids(texts)
    hashes, words = _word_codes(lang, words), pa.array(words, pa.binary())

    def batch(parts: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        phrase = pc.binary_join_element_wise(*[words.take(pa.array(part)) for part in parts], b" ").cast(pa.string())
        same = pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int32)))
        return pa.RecordBatch.from_arrays([same, phrase, pa.array(np.full(len(counts), len(parts), np.int32)), pa.array(counts)], schema=_NAMED)

    yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": "", "words": 0, "count": int((ids > 0).sum())}], _NAMED)
    for start in range(0, len(ids), BLOCK):
        block = ids[start : start + BLOCK + LONGEST - 1]
        codes, whole = hashes[block], block > 0
        asked = np.zeros(len(block), dtype=bool)
        for size in range(1, LONGEST + 1):
            held = whole & (asked | _holds(known, codes))
            places = np.flatnonzero(held[:BLOCK])
            if len(places):
                places = places[np.argsort(codes[places], kind="stable")]
                parts = [block[places + k] for k in range(size)]
                # Equal neighbours are one phrase. Different phrases with equal hashes stay apart.
                edges = np.r_[True, np.any([part[1:] != part[:-1] for part in parts], axis=0), True].nonzero()[0]
                yield batch([part[edges[:-1]] for part in parts], np.diff(edges))
            new = held & (asked | _holds(fresh, codes))
            asked = held[:-1] & held[1:] & (new[:-1] | new[1:])
            codes, whole = _longer(codes, hashes[block]), whole[:-1] & whole[1:]


def _counted(docs: DataFrame, candidates: Callable, schema: str, least: int, *sets: DataFrame) -> DataFrame:
    """The ``candidates``, given what the ``sets`` of hashes hold, with at least ``least`` occurrences."""
    known = docs.sparkSession.sparkContext.broadcast([_bitmap(table) for table in sets])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held[lang].append(text)
                size += len(text)
                if size >= CHUNK:
                    for key in list(held):
                        yield from candidates(key, held.pop(key), *known.value)
                    size = 0
        for key, texts in held.items():
            yield from candidates(key, texts, *known.value)

    found = docs.select("lang", "text").mapInArrow(work, f"{schema}, count long")
    found = found.groupBy(*[column for column in found.columns if column != "count"]).agg(F.sum("count").alias("count"))
    return stored(found.where(F.col("count") >= least), "counted-phrases")


def _sample_phrases(sample: DataFrame, least: int) -> DataFrame:
    """Hashes of the phrases with at least ``least`` occurrences in a sample. Each pass finds those a word longer."""
    known = fresh = _counted(sample, _counted_words, "code long", least)
    for _ in range(2, LONGEST):
        fresh = _counted(sample, _hashed_candidates, "code long", least, known, fresh)
        known = known.unionByName(fresh)
    return stored(known.select("code").distinct(), "proposed-phrases")


def frequent_phrases(docs: DataFrame, least: int = FREQUENT, sample: int = SAMPLE) -> DataFrame:
    """Phrases of up to LONGEST words that occur at least ``least`` times in a language.

    ``docs`` needs doc_id, text and lang; other columns are ignored. Texts are
    cut into pieces at ``.,;:!?`` and line breaks, and pieces into words at
    spaces and tabs, with A-Z lower-cased. No phrase goes across pieces. Null
    texts have no words; documents without a language form one called ``und``.
    Repeated rows count as often as they occur. Returns lang, phrase, words
    (its length) and count. The empty phrase has the number of
    all words.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text)
    chosen = stored(texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0), "phrase-sample")
    proposed = _sample_phrases(chosen, max(1, int(LOWERED * least / sample)))
    known = _counted(texts, _words_and_candidates, "code long", least, proposed, proposed)
    border = stored(known.join(proposed, "code", "left_anti"), "border-phrases")
    return _counted(texts, _named_candidates, "lang string, phrase string, words int", least, known, border)


def collocations(docs: DataFrame, least: int = FREQUENT, top: int = TOP, sample: int = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together far more often than by chance.

    For the input see :func:`frequent_phrases`. A phrase of ``a`` occurrences
    that falls into parts of ``l`` and ``r`` occurrences, among ``n`` words, is
    ``1000 * a * n / (l * r)`` times as frequent as by chance, in thousandths;
    its score is the lowest over all cuts. Phrases that only occur within a
    longer one are left out. Returns lang, rank, phrase, a, l, r, n and score.
    """
    frequent = frequent_phrases(docs, least, sample)
    counts = frequent.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("count"))
    totals = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))

    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS head", "substring_index(phrase, ' ', cut - words) AS tail"
    )
    scored = (
        cuts.join(counts.withColumnsRenamed({"part": "head", "count": "l"}), ["lang", "head"])
        .join(counts.withColumnsRenamed({"part": "tail", "count": "r"}), ["lang", "tail"])
        .join(lookup(totals), "lang")
        .withColumn("score", F.expr("(CAST(1000 * a AS decimal(19)) * CAST(n AS decimal(18))) div (CAST(l AS decimal(19)) * CAST(r AS decimal(18)))"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    inner = (
        phrases.where("words > 2")
        .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
        .withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
        .selectExpr("lang", "array_join(slice(split(phrase, ' '), start, size), ' ') AS phrase", "a AS within")
        .groupBy("lang", "phrase")
        .agg(F.max("within").alias("within"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(F.col("within").isNull() | (F.col("within") < F.col("a")))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
