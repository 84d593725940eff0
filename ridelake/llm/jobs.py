"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder.

Each job takes (spark, folder of tables) and returns a DataFrame with one row
per document, or per piece where documents are packed. Texts, token ids and
spans are reduced to counts and digests, by which two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import (
    boilerplate,
    decontaminate,
    exact_dedup,
    language,
    licenses,
    manifest,
    packing,
    phrases,
    privacy,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from ridelake.llm.tables import lowered
from ridelake.workspace import read_table

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON text of the corpus tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def id_bucket(buckets: int) -> Column:
    """The remainder by which labelled documents are held out from learning: CRC-32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _count(kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def clean_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return boilerplate.remove_cross_site_lines(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into training sequences that mirror the mixture of sources."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_definition())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by known format, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != secret_scan.NOVEL)
    counts = [_count(kind) for kind, *_ in secret_scan.FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def repeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one that stays of each."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), digest_all=True)
    return found.withColumnRenamed("digest", "text_sha256")


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.weight"), F.lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_bucket(3) == 1
    prototypes = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_bucket(5) == 0
    model = quality.learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_SCORE).cast("int"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in a manifest by language, tried on a third of them with upper case lost."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaf = manifest.row_digest(*fields, F.col("text"))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        leaf.alias("leaf"),
        F.when(tampered, manifest.row_digest(*fields, lowered(F.col("text")))).alias("tampered_leaf"),
    )
    found = manifest.proofs(rows, "lang", "doc_id", "leaf", "tampered_leaf")
    folded = manifest.folded(F.coalesce("tampered_leaf", "leaf"), F.col("proof"))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the terms around it that would give it away."""
    found = privacy.find_personal_data(read_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != privacy.TERM)
    counts = [_count(kind) for kind in privacy.FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
