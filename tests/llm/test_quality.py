"""The least ratio of good texts, judged by labels that it was not fitted on."""

from __future__ import annotations

import pytest

from lidarmap.llm import quality
from lidarmap.llm.common import read_table


def test_junk_is_told_from_unseen_good_texts(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").repartition(8)
    labels = read_table(spark, sf001, "labels").dropDuplicates(["doc_id"])
    weights, least_ratio = quality.fit_ratio(quality.trusted_documents(docs, labels.where("doc_id % 2 = 0")), docs)
    known = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = quality.judge(docs, weights, least_ratio).drop("text").collect()
    rows = [r for r in rows if not r["base_failed"] and r["doc_id"] in known]
    good = [r["kept"] for r in rows if known[r["doc_id"]] == 1 and r["doc_id"] % 2]
    junk = [r["kept"] for r in rows if known[r["doc_id"]] == 0]
    assert sum(good) >= 0.97 * len(good) > 0, (sum(good), len(good))
    # With so few trusted texts the weights are coarse; a larger corpus tells more junk apart.
    assert sum(junk) <= len(junk) / 3, (sum(junk), len(junk))


def test_nothing_is_rejected_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "word " * 8 + "and some more that do not repeat at all in this one line here")], "doc_id long, text string")
    weights, least_ratio = quality.fit_ratio(docs.limit(0), docs)
    assert quality.judge(docs, weights, least_ratio).where("kept").count() == 1


@pytest.mark.parametrize("most", [0, 100])
def test_trusted_documents(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_SENT", most)
    docs = spark.createDataFrame([(i, f"text {i}") for i in [*range(50), 7]] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 2)) for i in range(0, 60)] + [(7, 1), (7, 1)], "doc_id long, quality int")
    found = sorted(r["doc_id"] for r in quality.trusted_documents(docs, labels).collect())
    assert found == sorted([*range(2, 50, 5), 7])
