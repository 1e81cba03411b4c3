"""The prefix trie of a set of conversations: which openings they share, and what sharing saves.

Every distinct sequence of first turns is a node. A node is found by two hashes of its
turns, each turn hashed together with its place; the exclusive or of them runs along a
conversation, so even one with very many turns is spread over tasks. Texts are never
moved, only their hashes and lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.centroids import roll_up
from lidarmap.llm.common import stored, text_or_empty
from lidarmap.llm.ordering import numbered, running_xor

#: Conversations whose ids are joined to one text before it is hashed.
IDS_PER_TEXT = 10_000


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(n).to_pylist() for n in ("node", "depth", "conv_id")), strict=True)
        out = []
        for (node, depth), run in groupby(rows, key=lambda row: row[:2]):
            ids = [row[2] for row in run]
            for at in range(0, len(ids), IDS_PER_TEXT):
                part = ids[at : at + IDS_PER_TEXT]
                out.append((node, depth, part[0], ",".join(map(str, part))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out, strict=True)], names=["node", "depth", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("node", "depth", "ids")), strict=True)

    def hashed() -> Iterator[tuple]:
        for (node, depth), run in groupby(rows(), key=lambda row: row[:2]):
            digest = hashlib.sha256(next(run)[2].encode())
            for row in run:
                digest.update(b"," + row[2].encode())
            yield node, depth, digest.hexdigest()

    out = []
    for row in hashed():
        out.append(row)
        if len(out) == IDS_PER_TEXT:
            yield _hashes(out)
            out = []
    if out:
        yield _hashes(out)


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["conv_id", "depth", "ends_sha256"])


def hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each (``node``, ``depth``).

    A node where very many conversations end has its ids joined by many tasks; the one
    that hashes them reads long texts one after the other.
    """
    order = ["node", "depth", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    texts = joined.mapInArrow(_join_ids, "node long, depth long, first long, ids string")
    by_node = texts.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
    return by_node.mapInArrow(_hash_ids, "conv_id long, depth long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one at the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns are
    taken in the order of ``turn``, null first, and equal ones in an order that depends
    only on their content. Null roles and texts count as empty. ``conversations`` may name
    all ``conv_id``, so that those without turns count too; other columns are ignored.

    A node is named by its smallest ``conv_id`` and its ``depth``. ``n_convs`` have it,
    ``n_children`` nodes follow it, ``n_leaves`` childless nodes lie in its subtree, and
    ``saved_tokens`` are the characters that need not be processed again there, because
    conversations share them. ``ends_sha256`` digests the ids of those that end there.
    Without any conversation there is no node.
    """
    content = [F.coalesce("role", F.lit("")), text_or_empty()]
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit(1), *content).alias("b"),
        F.length(content[1]).cast("long").alias("chars"),
    )
    placed = numbered(hashed, "conv_id", "turn", "a", "b").withColumn("depth", (F.col("place") + 1).cast("long"))
    tagged = placed.select(
        "conv_id", "part", "depth", "chars", F.xxhash64("depth", "a").alias("own_a"), F.xxhash64("depth", "b").alias("own_b")
    )
    hashes = running_xor(tagged.withColumns({"a": F.col("own_a"), "b": F.col("own_b")}), "conv_id", "depth", ["a", "b"])
    steps = stored(
        hashes.select(
            "conv_id", "depth", "chars", "a", "b",
            F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
        ),
        "steps",
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    lengths = stored(
        ids.select(F.col("conv_id").cast("long")).distinct()
        .join(steps.groupBy("conv_id").agg(F.count("*").alias("length")), "conv_id", "left")
        .na.fill(0, ["length"]),
        "lengths",
    )
    root = lengths.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("length") + 1).alias("weight")
    ).where("n_convs > 0")
    root_id = F.broadcast(root.select(F.col("conv_id").alias("root")))

    # Conversations that have a node, each with the turns it has from there on: what the
    # node's subtree weighs when every node counts its conversations.
    found = stored(
        steps.join(lengths, "conv_id").groupBy("a", "b", "depth").agg(
            F.min("conv_id").alias("node"),
            F.count("*").alias("n_convs"),
            F.max("chars").alias("chars"),
            F.max("parent_a").alias("parent_a"),
            F.max("parent_b").alias("parent_b"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        ),
        "prefixes",
    )
    above = found.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent")
    )
    named = stored(
        found.where("depth > 1").join(above, ["parent_a", "parent_b", "depth"])
        .unionByName(found.where("depth = 1").join(root_id.withColumnRenamed("root", "parent"))),
        "named-prefixes",
    )
    path = steps.select("conv_id", "a", "b", "depth").join(named.select("a", "b", "depth", "node", "parent"), ["a", "b", "depth"])
    starts = lengths.select("conv_id", F.lit(0).cast("long").alias("depth")).join(root_id.withColumnRenamed("root", "node"))
    paths = stored(path.select("conv_id", "depth", "node", "parent").unionByName(starts, allowMissingColumns=True), "paths")

    children = named.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    top = root.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", F.lit(0).cast("long").alias("chars"), "weight"
    )
    nodes = stored(
        top.union(named.select("node", "depth", "parent", "n_convs", "chars", "weight"))
        .join(children, ["conv_id", "depth"], "left")
        .na.fill(0, ["n_children"])
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")),
        "nodes",
    )
    totals = roll_up(nodes, paths, ["n_leaves", "saved_tokens"])
    last = lengths.withColumnRenamed("length", "depth").join(paths.select("conv_id", "depth", "node"), ["conv_id", "depth"])
    return (
        nodes.drop("n_leaves", "saved_tokens", "chars", "weight")
        .join(totals, ["conv_id", "depth"])
        .join(hash_ends(last), ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
