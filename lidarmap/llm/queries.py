"""Jobs that apply the corpus operators to the tables of a folder.

Each takes a session and the folder, reads whole tables, and returns one row per
document, piece or neighbour with digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.llm import (
    byte_pairs,
    divergence,
    license_scan,
    neighbours,
    packing,
    personal_data,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from lidarmap.llm.common import read_table, text_or_empty


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces, packed into as few 1024-token sequences as possible."""
    docs = read_table(spark, tables, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"))
    placed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(placed)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode(byte_pairs.encode(docs, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document once bytes in repeated 400-byte strings are removed."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeats(docs, length=400)
    return cut.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Emails, addresses, cards, phones and other personal data in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE]
    base = listed(of_kinds(*personal_data.BASE))
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Surface counts of every document and whether its text is worth training on."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    trusted = quality.trusted_documents(docs, read_table(spark, tables, "labels"))
    weights, least_ratio = quality.fit_ratio(trusted, docs)
    return quality.judge(docs, weights, least_ratio).drop("text")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.summarise_licenses(read_table(spark, tables, "documents"))


def classify_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, by a classifier chain fitted on the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, read_table(spark, tables, "labels")).drop("text")


def search_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts stand together."""
    text = text_or_empty()
    docs = read_table(spark, tables, "documents").select(
        "doc_id", F.crc32(text).alias("text_crc32"), F.octet_length(text).alias("n_bytes"), F.xxhash64("text").alias("text_key")
    )
    placed = sharding.shard(docs, F.col("n_bytes") + 8, F.col("text_key"), F.col("doc_id"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the word use of every source differs from its language's other sources, and in which words."""
    return divergence.audit_sources(read_table(spark, tables, "documents"))
