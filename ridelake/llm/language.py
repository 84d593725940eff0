"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. An n-gram's vector
binds those of its letters, each permuted by its place, and a text's vector
bundles those of its n-grams. A language's prototype bundles the texts known to
be in it. A text is in the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import lookup
from ridelake.workspace import stored

DIMENSIONS = 1024
SEED = 7
#: Labelled texts learned from in each language, about.
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_CHUNK = 1 << 20


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The class of each character (0: not a letter), and three places' permuted vectors of each class.

    There are 255 classes of letters. Letters of one script fall into different ones.
    """
    classes = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            classes[code] = ord(char.lower()[0]) % 255 + 1
    vectors = np.random.default_rng(SEED).choice(np.array([-1, 1], dtype=np.int8), (256, DIMENSIONS))
    return classes, np.stack([np.roll(vectors, 2 - place, axis=1) for place in range(3)])


def text_vector(text: str | None) -> np.ndarray | None:
    """The bundled vector of a text's letter trigrams, word boundaries included; None without letters."""
    classes, places = _letters()
    total = None
    for at in range(0, len(text or ""), _CHUNK):
        codes = classes[np.frombuffer(text[at : at + _CHUNK].encode("utf-32-le", "replace"), "<u4")]
        if codes.any():
            codes = np.r_[0, codes, 0]
            codes = codes[(codes > 0) | np.r_[True, codes[:-1] > 0]].astype(np.uint32)
            grams, counts = np.unique(codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:], return_counts=True)
            found = np.zeros(DIMENSIONS, dtype=np.float32)
            for k in range(0, len(grams), 4096):
                some = grams[k : k + 4096]
                bound = places[0][some >> 16] * places[1][some >> 8 & 255] * places[2][some & 255]
                found += counts[k : k + 4096].astype(np.float32) @ bound.astype(np.float32)
            total = found if total is None else total + found
    return total


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit prototype vector for each language of labelled texts (columns doc_id, text and lang).

    Learns from about TEXTS_PER_LANGUAGE texts a language, chosen by a hash of
    doc_id. Rows without text or language teach nothing.
    """
    known = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = stored(known.groupBy("lang").count(), "language-sizes").withColumnRenamed("lang", "known_lang")
    if sizes.isEmpty():
        return {}
    known = known.join(lookup(sizes), F.col("lang") == F.col("known_lang"))
    rate = F.least(F.lit(1.0), TEXTS_PER_LANGUAGE / F.col("count")) * (1 << 20)
    picked = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 20)) < rate

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (vector := text_vector(text)) is not None and (length := np.linalg.norm(vector)):
                    sums[lang] = sums.get(lang, 0) + vector / length
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "value": total.astype(float)})

    sums = known.where(picked).select("lang", "text").mapInPandas(work, "lang string, at int, value double")
    # One vector of fixed size for each language reaches the driver.
    found = sums.groupBy("lang", "at").agg(F.sum("value").alias("value")).orderBy("lang", "at").toArrow()
    vectors = found["value"].to_numpy().astype(np.float32).reshape(-1, DIMENSIONS)
    names = found["lang"].to_pylist()[::DIMENSIONS]
    return {lang: vector / np.linalg.norm(vector) for lang, vector in zip(names, vectors, strict=True)}


def has_letters(text: Column) -> Column:
    """Whether a text has any letter, without which it is in no language; false for null."""

    @F.pandas_udf("boolean")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)

    return search(text)


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang_pred, the most similar language, and score, its cosine (0 at least).

    Null texts and texts without letters are ``und`` with score 0, and so is
    every text when there are no prototypes. Ties go to the first language in
    alphabetical order.
    """
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = []
            for text in batch:
                vector = text_vector(text) if names else None
                if vector is None:
                    found.append((UNDETERMINED, 0.0))
                else:
                    cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best = int(np.argmax(cosines))
                    found.append((names[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(text)
