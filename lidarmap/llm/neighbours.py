"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are rotated by fast Hadamard pseudo-rotations (random signs and a
Walsh-Hadamard transform, three times) and hashed to the nearest signed axis. A
table's key joins ``hashes`` such axes. Vectors are indexed under one key in each
table; a query also probes the keys that it nearly fell into. Candidates are ranked
by their exact inner product with the query.

For a largest inner product, vectors get one more component that brings all to the
same length, so that nearness on the sphere follows the product. Crowded buckets are
split into blocks; each block returns a query's best, so no task holds a whole bucket
and equal vectors by the thousand cost no more than others. Queries whose buckets hold
too few vectors are compared with all vectors, also in blocks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lidarmap.llm.common import groups_for, map_batches, stored

BLOCK = 4096


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation of rows, padded to a power of two."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for sign in signs:
        turned = turned * sign
        half = 1
        while half < width:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), width)
            half *= 2
        turned /= np.sqrt(width)
    return turned


def table_keys(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` most likely keys of each row in a table, best first."""
    axes, losses = [], []
    for part in range(hashes):
        turned = rotate(vectors, 1000 * table + part)
        both = np.concatenate([turned, -turned], axis=1)
        best = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        values = np.take_along_axis(both, best, axis=1)
        axes.append(best)
        losses.append(np.square(values[:, :1] - values))
    size = 2 * turned.shape[1]
    choices = list(itertools.product(range(min(probes, size)), repeat=hashes))
    key = sum(axes[p][:, [c[p] for c in choices]].astype(np.int64) * size**p for p in range(hashes))
    loss = sum(losses[p][:, [c[p] for c in choices]] for p in range(hashes))
    return np.take_along_axis(key, np.argsort(loss, axis=1, kind="stable")[:, :probes], axis=1)


def _indexed(vectors: DataFrame, length: float, tables: int, hashes: int, probes: int, is_query: bool) -> DataFrame:
    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = _matrix(batch.column(1))
        if is_query:
            unit = np.pad(rows / np.linalg.norm(rows, axis=1, keepdims=True), ((0, 0), (0, 1)))
        else:
            rest = np.sqrt(np.maximum(length**2 - np.square(rows).sum(axis=1, keepdims=True), 0))
            unit = np.concatenate([rows, rest], axis=1) / length
        # The extra component only matters where lengths differ.
        unit = unit if is_query or unit[:, -1].max() > 1e-3 else unit[:, :-1]
        keys = np.stack([table_keys(unit[:, : rows.shape[1]], t, hashes, probes) for t in range(tables)], axis=1)
        row = pa.array(np.repeat(np.arange(len(rows)), tables * probes))
        table = np.tile(np.repeat(np.arange(tables, dtype=np.int32), probes), len(rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(table), pa.array(keys.ravel()), batch.column(0).take(row), batch.column(1).take(row)],
            ["table", "key", "vec_id", "embedding"],
        )

    return map_batches(vectors, kernel, "table int, key long, vec_id long, embedding array<double>")


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (double) of vectors that can be compared.

    Left out are null, empty and zero vectors and those with null or non-finite components.
    """
    cast = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return cast.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _all_pairs(vectors: DataFrame, queries: DataFrame, blocks: int, query_blocks: int) -> DataFrame:
    """Every block of vectors with every block of queries."""

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int, asks: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        rows = rows.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
        return rows.select(F.lit(0).alias("table"), F.col("key").cast("long"), "block", F.lit(asks).alias("asks"), "vec_id", "embedding")

    return dealt(vectors, "block", blocks, "key", query_blocks, False).union(
        dealt(queries, "key", query_blocks, "block", blocks, True)
    )


def _best_of_blocks(rows: DataFrame, k: int) -> DataFrame:
    """The best ``k`` vectors of each query over all blocks that it asks."""

    def rank(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        ids, matrix = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
        order = np.argsort(ids[~asks], kind="stable")
        base_ids, base = ids[~asks][order], matrix[~asks][order]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query, vector in zip(ids[asks], matrix[asks], strict=True) if len(base) else ():
            # Rounded, so that equal vectors tie and the smaller ids come first.
            rough = np.round(base @ vector, 12)
            rough[base_ids == query] = -np.inf
            best = np.argpartition(-rough, k)[:k] if len(rough) > k else np.arange(len(rough))
            best = np.flatnonzero(rough >= rough[best].min())
            best = best[np.argsort(-rough[best], kind="stable")][:k]
            best = best[base_ids[best] != query]
            found.append((np.full(len(best), query), base_ids[best], (base[best] * vector).sum(axis=1)))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    best = rows.groupBy("table", "key", "block").applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 8, hashes: int = 1, probes: int = 20
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query, but not the query's own row.

    Both frames have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A query gets fewer
    than ``k`` only if there are no more other vectors.
    """
    vectors, queries = valid_vectors(vectors), valid_vectors(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    length = vectors.agg(F.max(norm)).first()[0] or 1.0
    index = stored(_indexed(vectors, length, tables, hashes, 1, False), "vector-index")
    probed = _indexed(queries, length, tables, hashes, probes, True)
    blocks = index.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    candidates = index.join(blocks, ["table", "key"]).select(
        "table", "key", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding"
    )
    asking = probed.join(blocks, ["table", "key"]).select(
        "table", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding"
    )

    found = stored(_best_of_blocks(candidates.union(asking), k), "neighbours")
    served = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = stored(queries.join(served, "vec_id", "left_anti"), "short-queries")
    n_short = short.count()
    if not n_short:
        return found
    rest = _best_of_blocks(_all_pairs(vectors, short, groups_for(vectors.count(), BLOCK), groups_for(n_short, BLOCK)), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(rest)
