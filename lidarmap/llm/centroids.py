"""Sums over all subtrees of a very large tree, by centroid decomposition.

A piece of the tree is split at its centroid, the lowest node that still has half of the
piece at or under it. What is under the centroid is added up and given to every node on the
path from there to the top of the piece; the parts that remain have at most half the weight
each and are split in turn. So a chain of any length and a node with any number of
children take a number of rounds that grows with the logarithm of the tree. Parts small
enough for one task are added up there.

A node is one of a conversation's prefixes: (``conv_id``, ``depth``), with the smallest
conversation that has it. ``paths`` gives the nodes on the way from the root to the end of
every conversation, which is where a node's ancestors are looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.common import groups_for, stored
from lidarmap.session import broadcast_if_small

#: Nodes that one task adds up; larger pieces are split.
PIECE = 10_000

NODE = ["conv_id", "depth"]
TOP = ["top_conv", "top_depth"]


def _sum_pieces(values: list[str]):
    """A kernel that adds up whole pieces, deepest nodes first."""

    def kernel(group: pa.Table) -> pa.Table:
        nodes = list(zip(*(group.column(n).to_pylist() for n in NODE), strict=True))
        tops = list(zip(*(group.column(n).to_pylist() for n in TOP), strict=True))
        parents = group.column("parent_conv_id").to_pylist()
        sums = np.stack([group.column(v).to_numpy() for v in values], axis=1).tolist()
        row_of = {node: row for row, node in enumerate(nodes)}
        for row in sorted(range(len(nodes)), key=lambda r: -nodes[r][1]):
            if nodes[row] != tops[row]:
                above = sums[row_of[parents[row], nodes[row][1] - 1]]
                for i, value in enumerate(sums[row]):
                    above[i] += value
        totals = {v: pa.array([s[i] for s in sums], pa.int64()) for i, v in enumerate(values)}
        return pa.table({"conv_id": group.column("conv_id"), "depth": group.column("depth"), **totals})

    return kernel


def roll_up(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """For every node the sums of ``values`` over its subtree, itself included.

    ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id`` (null at the root), ``weight``
    (a number of at least 1 for each node, added up over its subtree) and the values, all
    long. ``paths`` has ``conv_id``, ``depth``, ``node`` and ``parent``, the smallest
    conversations of the node there and of its parent.
    """
    root = nodes.where("depth = 0").select(F.col("conv_id").alias("top_conv"), F.col("depth").alias("top_depth"))
    waiting = stored(nodes.select(*NODE, "parent_conv_id", "weight", *values).join(F.broadcast(root)), "tree")
    sums = []
    small = []
    while True:
        pieces = waiting.groupBy(*TOP).agg(F.count("*").alias("nodes"), F.max("weight").alias("total"))
        large = broadcast_if_small(pieces.where(F.col("nodes") > PIECE).drop("nodes"))
        small.append(waiting.join(large, TOP, "left_anti"))
        if large.isEmpty():
            break
        inside = waiting.join(large, TOP)
        lowest = F.max_by(F.struct("conv_id", "depth", "weight"), "depth").alias("centroid")
        centroids = inside.where(2 * F.col("weight") >= F.col("total")).groupBy(*TOP).agg(lowest)
        centroids = broadcast_if_small(centroids.select(*TOP, *[F.col(f"centroid.{n}").alias(f"cut_{n}") for n in ("conv_id", "depth", "weight")]))

        first_below = paths.select("conv_id", (F.col("depth") - 1).alias("cut_depth"), F.col("node").alias("below"), F.col("parent").alias("cut_conv_id"))
        is_cut = (F.col("conv_id") == F.col("cut_conv_id")) & (F.col("depth") == F.col("cut_depth"))
        deeper = inside.join(centroids, TOP).withColumn("lookup", F.when(F.col("depth") > F.col("cut_depth"), F.col("conv_id")))
        split = stored(
            deeper.alias("n")
            .join(first_below.alias("b"), (F.col("n.lookup") == F.col("b.conv_id")) & (F.col("n.cut_depth") == F.col("b.cut_depth")) & (F.col("n.cut_conv_id") == F.col("b.cut_conv_id")), "left")
            .select("n.*", "b.below")
            .withColumn("is_cut", is_cut)
            .drop("lookup", "total"),
            "split-tree",
        )
        under = split.where(F.col("is_cut") | F.col("below").isNotNull())
        totals = stored(under.groupBy(*TOP, "cut_conv_id", "cut_depth", "cut_weight").agg(*[F.sum(v).alias(v) for v in values]), "totals")
        at_cut = totals.select(F.col("cut_conv_id").alias("conv_id"), F.col("cut_depth").alias("depth"), *values)
        to_top = stored(
            totals.alias("t")
            .join(paths.alias("p"), (F.col("t.cut_conv_id") == F.col("p.conv_id")) & F.col("p.depth").between(F.col("t.top_depth"), F.col("t.cut_depth") - 1))
            .select(F.col("p.node").alias("conv_id"), "p.depth", F.col("t.cut_weight").alias("lost"), *[F.col(f"t.{v}") for v in values]),
            "to-top",
        )
        sums += [at_cut, to_top.drop("lost")]
        rest = split.where(~F.col("is_cut")).join(to_top.select(*NODE, "lost"), NODE, "left")
        is_below = F.col("below").isNotNull()
        waiting = stored(
            rest.select(
                *NODE,
                "parent_conv_id",
                F.when(is_below, F.col("weight")).otherwise(F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
                *values,
                F.when(is_below, F.col("below")).otherwise(F.col("top_conv")).alias("top_conv"),
                F.when(is_below, F.col("cut_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            ),
            "tree",
        )
    pieces = small[0]
    for more in small[1:]:
        pieces = pieces.union(more)
    pieces = stored(pieces, "pieces")
    group = F.pmod(F.xxhash64(*TOP), F.lit(groups_for(pieces.count(), 5 * PIECE)))
    schema = ", ".join(f"{name} long" for name in [*NODE, *values])
    added = pieces.groupBy(group.alias("group")).applyInArrow(_sum_pieces(values), schema)
    for more in sums:
        added = added.union(more)
    return added.groupBy(*NODE).agg(*[F.sum(v).alias(v) for v in values])
