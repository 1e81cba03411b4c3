"""Queries whose own buckets hold too few vectors still get all their neighbours."""

from __future__ import annotations

import numpy as np

from lidarmap.llm import neighbours


def _frame(spark, rows):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")


def test_a_small_table_gives_all_other_vectors(spark):
    vectors = _frame(spark, np.random.default_rng(5).normal(size=(12, 64)))
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(vectors, vectors, k=20).collect()}
    assert found == {(q, v) for q in range(12) for v in range(12) if q != v}


def test_a_query_far_from_all_vectors_gets_the_best(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(6)
    middle = rng.normal(size=64)
    rows = np.concatenate([-middle[None], middle + 0.01 * rng.normal(size=(400, 64))])
    vectors = _frame(spark, rows)
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0"), k=20).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == (1 + np.argsort(-(rows[1:] @ rows[0]))[:20]).tolist()
