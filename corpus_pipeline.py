"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder of
tables), and ``docs`` is what the stage before it kept, read from Parquet. All
but the last return the rows they keep, with all columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, exact_dedup, language, packing, simhash
from ridelake.llm.jobs import id_bucket, tokenizer_definition
from ridelake.llm.tables import lookup
from ridelake.workspace import read_table, stored


#: A row's file (hashed) and its place there. Unlike doc_id these are never null and never shared.
ROW = ["_row_file", "_row_index"]


def _located(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet, with the columns ROW."""
    file, index = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return docs.select("*", file.alias(ROW[0]), index.alias(ROW[1]))


def _without(docs: DataFrame, dropped: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose ROW is in ``dropped``."""
    return _located(docs).join(lookup(stored(dropped.select(*ROW), label)), ROW, "left_anti").drop(*ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without letters.

    Without labelled texts no language is known, and the same documents are dropped.
    """
    prototypes = language.learn_languages(docs.where(id_bucket(3) != 1))
    if not prototypes:
        return docs.where(language.has_letters(F.col("text")))
    found = language.language(F.col("text"), prototypes)
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of equal texts, keep the document with the smallest id."""
    found = exact_dedup.exact_duplicates(_located(docs), carry=ROW)
    return _without(docs, found.where(~F.col("kept")), "copies")


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    found = simhash.near_copies(_located(docs), carry=ROW)
    return _without(docs, found.where(~F.col("kept")), "near-copies")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a notable part is benchmark text."""
    found = decontaminate.contamination(_located(docs), read_table(spark, tables_dir, "benchmark"), carry=ROW)
    return _without(docs, found.where("contaminated"), "contaminated-rows")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece of a document."""
    return packing.pack(docs, tokenizer_definition())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_first_copies),
    ("near copies", keep_distinct_documents),
    ("benchmark", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
