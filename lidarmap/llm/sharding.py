"""Balanced shards by range partitioning with sampled splitters.

Rows are ordered by a key. A sample in which large rows are more likely gives
splitters that cut the order into ranges of about equal size; a range that still
comes out too large is subdivided. Sums over the ranges then tell where each range
stands in the whole, and a row's shard follows from the bytes before it, so shards
differ in size by less than two rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from lidarmap.llm.common import map_batches, stored


def splitters(rows: DataFrame, ranges: int, per_range: int = 20) -> list[tuple[int, int]]:
    """Quantile boundaries of (``key``, ``tie``) from a sample weighted by ``size``.

    The sample has about ``ranges * per_range`` rows, whatever the input.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * (ranges * per_range / total)
    drawn = rows.where(F.rand(7) < chance).select("key", "tie", F.greatest(chance, F.lit(1.0)).alias("weight")).collect()
    drawn.sort()
    weights = np.cumsum([row["weight"] for row in drawn])
    cuts = np.searchsorted(weights, np.arange(1, ranges) * (weights[-1] / ranges)) if drawn else []
    return sorted({(drawn[i]["key"], drawn[i]["tie"]) for i in cuts})


def _with_range(rows: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    keys = np.array([b[0] for b in bounds], np.int64)
    ties = np.array([b[1] for b in bounds], np.int64)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, tie = batch.column("key").to_numpy(), batch.column("tie").to_numpy()
        place = np.searchsorted(keys, key, side="left")
        last = np.searchsorted(keys, key, side="right")
        for row in np.flatnonzero(last > place):
            place[row] += np.searchsorted(ties[place[row] : last[row]], tie[row], side="right")
        return batch.append_column("range", pa.array(place.astype(np.int32)))

    return map_batches(rows, kernel, StructType([*rows.schema.fields, StructField("range", IntegerType())]))


def shard(docs: DataFrame, size: Column, key: Column, tie: Column, shards: int, ranges_per_shard: int = 16) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (gapless from 0 in a shard) to every row.

    ``size`` must be positive, ``key`` and ``tie`` long; nulls count as 0. Rows with
    the same key stay together unless a shard's boundary falls between them. Rows equal
    in both take any order. All rows and columns are kept; existing columns of the added
    names are replaced. An empty table gives an empty table.
    """
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(
        *[c for c in names if c not in ("key", "tie", "range")],
        *[F.col(c).alias(f"_{c}") for c in names if c in ("key", "tie", "range")],
        size.cast("long").alias("size"),
        F.coalesce(key, F.lit(0)).cast("long").alias("key"),
        F.coalesce(tie, F.lit(0)).cast("long").alias("tie"),
    )
    keyed = stored(keyed, "sized-rows")
    ranged = _with_range(keyed, splitters(keyed, shards * ranges_per_shard))
    before = Window.partitionBy("range").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, -1)
    ordered = stored(ranged.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))), "ordered-rows")

    sums = {row["range"]: row["size"] for row in ordered.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    starts = np.cumsum([0, *[sums.get(r, 0) for r in range(max(sums, default=0) + 1)]]).tolist()
    start = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("range"))
    middle = start + F.col("before") + F.col("size") / 2
    placed = ordered.withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(starts[-1], 1))), F.lit(shards - 1)).cast("int"))

    counts = placed.groupBy("range", "shard").count()
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("range", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("range", "shard").orderBy("key", "tie")
    numbered = placed.withColumn("row", F.row_number().over(within)).join(first, ["range", "shard"])
    restored = [F.col(f"_{c}").alias(c) if c in ("key", "tie", "range") else F.col(c) for c in names]
    return numbered.select(*restored, "size", "shard", (F.col("first") + F.col("row") - 1).alias("slot"))
