"""Prepare the documents of a folder for training: filter, deduplicate, redact and pack.

Each stage takes a session, the documents that its predecessor kept and the folder
of tables, and returns a DataFrame. ``run`` writes what each stage returns to the
cluster's shared folder and starts the next one from the files, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidarmap.llm import packing, personal_data, simhash, suffix_dedup, toxicity
from lidarmap.llm.common import read_table, stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, with the length that belongs to the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the classifier chain finds toxic."""
    scored = toxicity.score_toxicity(docs, read_table(spark, tables, "labels"))
    return scored.where(~F.col("toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 240 bytes or more, which is some 40 words, that also stand elsewhere."""
    cut = suffix_dedup.remove_repeats(docs, length=240, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.decode("kept", "UTF-8"))
    return _with_text(cut.withColumn("text", text), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by a mark of its kind."""
    return _with_text(personal_data.redact(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents in pieces, with the 1024-token sequence that each belongs to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
