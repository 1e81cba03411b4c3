"""Packing groups stay small when few documents give many pieces."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lidarmap.llm import packing


def test_a_long_document_is_dealt_to_many_groups(spark):
    pieces = spark.range(1000).select(
        F.lit(1).alias("doc_id"), F.col("id").cast("int").alias("piece"), (F.col("id") % 16 + 1).alias("length"),
        F.col("id").cast("string").cast("binary").alias("ids"),
    )
    rows = packing.pack(pieces, capacity=16, per_group=50).collect()
    assert sorted((r["piece"], bytes(r["ids"])) for r in rows) == [(i, str(i).encode()) for i in range(1000)]
    assert max(Counter(r["sequence_id"] >> 32 for r in rows).values()) <= 100
