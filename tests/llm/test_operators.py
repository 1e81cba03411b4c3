"""The corpus operators against brute-force versions, on small rows that include odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lidarmap.llm import byte_pairs, license_scan, neighbours, packing, personal_data, quality, sharding, simhash
from lidarmap.llm import suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, places string, ids string, size string, range string"
WORDS = "the river rose over night and people moved their boats to higher ground before dawn came again".split()


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def _frame(spark, texts, first=0):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(first + i, t, "p", "i", "s", "r") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = _text(1, 900)
    near = long.replace("dawn", "dusk", 1)
    return [None, "", " \n ", "a", long, long, near, _text(2, 300) + "\n" + long[500:1400], "é" * 500 + "ü" * 300, "x" * 900, _text(3, 60)]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_repeated_passages(spark, texts):
    length = 400
    encoded = [(t or "").encode() for t in texts]
    strings = Counter(t[i : i + length] for t in encoded for i in range(len(t) - length + 1))
    rows = suffix_dedup.remove_repeats(_frame(spark, texts), length).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, encoded, strict=True):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if strings[text[i : i + length]] > 1:
                covered[i : i + length] = True
        assert bytes(row["kept"]) == bytes(b for b, c in zip(text, covered, strict=True) if not c)
        assert row["n_removed"] == covered.sum()
        assert row["places"] == "p"


def test_repeated_passages_across_buckets(spark, texts, monkeypatch):
    whole = suffix_dedup.remove_repeats(_frame(spark, texts)).select("doc_id", "n_removed").collect()
    monkeypatch.setattr(suffix_dedup, "PART", 1)
    parts = suffix_dedup.remove_repeats(_frame(spark, texts)).select("doc_id", "n_removed").collect()
    assert sorted(whole) == sorted(parts)


def test_cut_keeps_whole_characters():
    text = "aéaé".encode()  # bytes 2 to 5 start and end inside a character
    assert suffix_dedup.cut_spans(text, [{"first": 2, "strings": 1}], 3, True) == ("aéé".encode(), 1, 1)
    assert suffix_dedup.cut_spans(text, [{"first": 2, "strings": 1}], 3, False)[1:] == (3, 1)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts):
    rows = simhash.near_duplicates(_frame(spark, texts)).collect()
    expected = [_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{f:016x}" for i, f in enumerate(expected)}
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(expected):
            group[i] = min(group[j] for j, b in enumerate(expected) if (a ^ b).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_dense_cluster_is_one_group(spark):
    """Fingerprints along a chain of single-bit steps, and one within reach of the chain's end only."""
    chain, bits = [0], 0
    for step in range(40):
        bits ^= 1 << step
        chain.append(bits)
    apart = bits ^ (0b1111 << 50)
    alone = bits ^ (0b11111111 << 55)
    signed = [b - (1 << 64) if b >> 63 else b for b in [*chain, apart, alone]]
    rows = simhash.link_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long")).collect()
    groups = {r["node"]: r["component"] for r in rows}
    assert len({groups[b] for b in signed[:-1]}) == 1
    assert groups[signed[-1]] == signed[-1]


def test_one_of_each_group_stays(spark, texts):
    docs = _frame(spark, texts).union(_frame(spark, texts[4:5], first=4))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert sorted(ids) == sorted(groups)


def test_personal_data(spark):
    card = "4111 1111 1111 1111"
    cases = {
        f"é pay {card} now": "card:6:25",
        "4111 1111 1111 1112": "",
        "a@b.co, c.d@e-f.org.": "email:0:6,email:8:19",
        "x@y.z%q@r.s": "email:0:5,email:5:11",
        "1.2.3.4 and 1.2.3.256": "ip:0:7",
        "call +1 (555) 555-0100!": "phone:5:22",
        "GB82 WEST 1234 5698 7654 32": "iban:0:27",
        "GB83 WEST 1234 5698 7654 32": "",
        "ssn 123-45-6789": "ssn:4:15",
        "part 123-45-6789": "",
        "9" * 50_000 + "a" * 50_000: "",
    }
    found = personal_data.find_personal_data(_frame(spark, [*cases, None, ""])).orderBy("doc_id").collect()
    spans = [",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in row["personal_data"]) for row in found]
    assert spans == [*cases.values(), "", ""]
    redacted = personal_data.redact(_frame(spark, ["to a@b.co or c@d.eu.", None])).orderBy("doc_id").collect()
    assert [r["text"] for r in redacted] == ["to [EMAIL] or [EMAIL].", None]


def test_quality_counts(spark, texts):
    docs = _frame(spark, [*texts, "one two three four five six seven eight nine\n" * 3])
    for row in quality.surface_counts(docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            covered.update(range(i, i + 8) if counts[window] > 1 else ())
        lines = [line for line in text.split("\n") if line.split()]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))


def test_quality_prefers_what_the_trusted_texts_look_like(spark):
    good, bad = [_text(i, 80) for i in range(20)], ["%% ".join(_text(i, 80).split()) for i in range(20)]
    docs = _frame(spark, good + bad)
    weights = quality.ratio_weights(docs.where("doc_id < 10"), docs)
    kept = {r["doc_id"] for r in quality.judge(docs, weights).where("kept").collect()}
    assert kept == set(range(20))


def test_licenses(spark):
    notice = license_scan.NOTICES["mit-text"].split()
    changed = " ".join([*notice[:12], "other", "words", *notice[12:]])
    rows = license_scan.summarise_licenses(
        _frame(spark, ["x MIT License, mit LICENSE", changed, "apache", None, "é CC-BY"])
    ).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) for r in rows] == [
        (5, 2, 1, 3, "mit"), (len(notice) + 2, 0, None, None, "mit-text"), (1, 0, None, None, ""),
        (0, 0, None, None, ""), (3, 1, 1, 1, "cc-by"),
    ]


def test_byte_pairs_follow_the_tokenizer(spark, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    odd = [*texts, "Don't  STOP\t1234 é É ́x 　 <|endoftext|>b 你好 ΣΑΣ", "\x01 a\x01b", "''s ,,%$a"]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    rows = byte_pairs.decode(byte_pairs.encode(_frame(spark, odd), path), path).orderBy("doc_id").collect()
    for row, text in zip(rows, odd, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_is_an_exact_round_trip(spark, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, " a  b <|endoftext|> 你好", _text(5, 3000)]
    rows = packing.pack(packing.token_pieces(_frame(spark, odd), path, capacity=256), capacity=256).collect()
    for doc, text in enumerate(odd):
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 256 for r in pieces[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_limit(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    bins, _ = packing.best_fit(lengths, 100, 3, 6000, (1.0, 0.1, 0.1), rule)
    for b in set(bins.tolist()):
        held = lengths[bins == b]
        assert held.sum() <= 100 and (len(held) == 1 or len(held) <= 3 and (held**2).sum() <= 6000)


def test_toxicity_on_held_out_texts(spark):
    texts = [_text(i, 40) + (" blockhead" if i % 4 == 0 else "") for i in range(400)]
    docs = _frame(spark, [*texts, None])
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, labels).where("doc_id >= 300").collect()
    assert {r["doc_id"] for r in scored if r["toxic"]} == set(range(300, 400, 4))
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("toxic").count() == 0


def test_neighbours_reach_their_recall(spark):
    rows = np.random.default_rng(3).normal(size=(600, 32))
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(600 + i, rows[0].tolist()) for i in range(30)]
    odd = [(700, None), (701, [0.0] * 32), (702, [float("nan")] * 32), (703, [None] * 32)]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    matrix, hits, queries = np.array([v for _, v in data]), 0, range(0, 630, 20)
    for q in queries:
        score = np.round(matrix @ matrix[q], 12)
        score[q] = -np.inf
        best = set(np.lexsort((np.arange(630), -score))[:10].tolist())
        hits += len(best & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * 10 * len(queries)
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(600, 610))


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("key"), F.lit("r").alias("range")
    )
    rows = sharding.shard(docs, F.col("id") % 50 + 1, F.col("key"), F.col("id"), 7, 4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) - min(sizes.values()) <= 100 and len(sizes) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables(spark, tokenizer_dir):
    docs = _frame(spark, ["x"]).limit(0)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert personal_data.redact(docs).count() == 0
    assert license_scan.summarise_licenses(docs).count() == 0
    assert quality.judge(docs, quality.ratio_weights(docs, docs)).count() == 0
    assert packing.pack(packing.token_pieces(docs, path)).count() == 0
    assert sharding.shard(docs, F.lit(1), F.lit(1), F.col("doc_id"), 4).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0


def test_crowded_signatures_lose_no_link(spark):
    """Many fingerprints that share signatures without being near each other, against all pairs."""
    rng = random.Random(7)
    bits = sorted({sum(1 << place for place in rng.sample(range(20, 44), rng.randint(0, 9))) for _ in range(500)})
    least = {b: b for b in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            found = min(least[b] for b in bits if (a ^ b).bit_count() <= 4)
            changed |= found != least[a]
            least[a] = found
    rows = simhash.link_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long"), 4).collect()
    assert {row["node"]: row["component"] for row in rows} == least
