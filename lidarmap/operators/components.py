"""Connected components of a large graph by alternating star contraction.

Each pass links every node's larger neighbours to its smallest one, then does the
same for its smaller neighbours. Both are an aggregate and a join on the node, so
a node with very many links is combined before the shuffle and its join can be
split. The number of passes grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (columns ``a`` and ``b``, long).

    Nodes without a link to another node are left out. Links may repeat and run
    either way; those with a null end are ignored.
    """
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    before = None
    while True:
        summary = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if not summary[0] or summary == before:
            return stars
        before = summary
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(nearest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("component"))
            .distinct()
        )
        roots = larger.groupBy("node").agg(F.min("component").alias("root"))
        stars = materialize(
            larger.join(roots, "node")
            .select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("component").alias("node"), "root"))))
            .select("col.node", F.col("col.root").alias("component"))
            .where("node != component")
            .distinct()
        )
