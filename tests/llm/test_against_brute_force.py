"""Fingerprints, the conversation trie and the source audit against brute-force versions.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest

from lidarmap.llm import centroids, divergence, fingerprints, license_scan, personal_data
from lidarmap.llm.conversation_trie import build_trie

WORDS = "tide marsh levee pump gauge storm creek delta barge silt heron reed".split()


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, weights=range(1, len(WORDS) + 1), k=words))


def _jaccard(a: str, b: str) -> float:
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_fingerprints_estimate_weighted_jaccard(spark):
    texts = [[f"{word}{i}" for word in _text(i, 5 + 3 * i).split()] for i in range(60)]  # no word in two pairs
    pairs = [(i, " ".join(words), " ".join(words[: 3 + 2 * i] + words[:4] + [f"new{i}"])) for i, words in enumerate(texts)]
    df = spark.createDataFrame(pairs, "doc_id long, text string, revised_text string")
    near = fingerprints.likeness("fingerprint", "revised_fingerprint").alias("near")
    found = dict(fingerprints.fingerprint_revisions(df).select("doc_id", near).collect())
    errors = [found[i] - _jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < 0.3


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a", " a ", "a a", _text(1, 9000), _text(1, 9000), "x" * 100_000]
    rows = [(i, t, t, "w", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, revised_text string, word string, weight int")
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(df).collect()}
    assert len(alone) == len(texts)
    assert alone[0] == alone[1] == alone[2] != alone[3]
    assert alone[3] == alone[4] and alone[6] == alone[7]
    for row in fingerprints.fingerprint_revisions(df).collect():
        assert row.fingerprint == row.revised_fingerprint == alone[row.doc_id]
    assert fingerprints.fingerprint(df.where("doc_id < 0")).count() == 0


def _openings(turns, ids):
    conversations = {c: [] for c in ids}
    for c, turn, role, text in turns:
        conversations.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        path = tuple(t[1:] for t in sorted(conversations[c]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(c)
    leaves, saved = Counter(), Counter()
    for path, having in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(having) - 1) * len(path[-1][1]) if path else 0
    return {
        (
            having[0], len(path), members[path[:-1]][0] if path else None, len(having), len(children.get(path, ())),
            leaves[path], saved[path], hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest(),
        )
        for path, having in members.items()
    }


@pytest.mark.parametrize("piece", [1, 7, 10_000])
def test_trie(spark, monkeypatch, piece):
    monkeypatch.setattr(centroids, "PIECE", piece)
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", "", None])) for c in range(40) for t in range(rng.randrange(6))]
    turns += [(c, t, "user", "same") for c in range(100, 130) for t in range(3)]  # a large group of copies
    turns += [(200, t, "user", str(t)) for t in range(60)]  # a long chain
    turns += [(300, None, "user", "first"), (300, 0, "user", "second")]
    ids = sorted({c for c, *_ in turns} | {-4, 900})
    df = spark.createDataFrame([(*t, 0, "x") for t in turns], "conv_id long, turn int, role string, text string, depth int, node string")
    rows = build_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    found = {tuple(r) for r in rows}
    assert len(rows) == len(found)
    assert found == _openings(turns, ids)


def test_trie_of_nothing(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def _audit(rows, least, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least]
        mine = {s: c for (of, s), c in uses.items() if of == lang}

        def shares(counts, terms=terms):
            total = sum(counts[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in terms}

        share = {s: shares(c) for s, c in mine.items()}
        whole = shares(sum(mine.values(), Counter()))
        for s in mine:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in terms), o.encode()) for o in mine if o != s)
            telling = sorted((whole[t] - share[s][t], t.encode()) for t in terms if mine[s][t] and share[s][t] > whole[t])
            for part, items in (("pair", pairs), ("term", telling[:top])):
                found |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)}
    return found


@pytest.mark.parametrize(("sources", "terms"), [(2, 3), (32, 8192)])
def test_source_audit(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de"]), rng.choice(["a", "b", "c", "é", None]), _text(i, rng.randrange(40)).title()) for i in range(200)]
    rows += [("en", "quiet", None), ("xx", "a", "one two"), ("xx", None, ""), (None, None, "Ärger 123 ärger")]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, value int, block int")
    found = divergence.audit_sources(df, min_documents=5, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _audit(rows, 5, 4)


def test_source_audit_of_nothing(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(empty).count() == 0


def _spans(kind, text):
    """Cards and addresses as plain patterns find them, with all checks after the match."""
    patterns = {"card": r"[0-9](?:[ -]?[0-9])+", "ip": r"[0-9]+(?:\.[0-9]+){3}"}
    found = []
    for match in re.finditer(patterns[kind], text):
        digits = re.sub("[^0-9]", "", match[0])
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        if (14 <= len(digits) <= 19 and luhn) if kind == "card" else all(int(p) <= 255 for p in match[0].split(".")):
            found.append((match.start(), match.end()))
    return found


def test_very_many_numbers_in_one_text(spark):
    # Numbers made up at random; a tenth of those long enough pass as card numbers.
    rng = random.Random(2)
    numbers = [str(rng.randrange(10 ** rng.choice([1, 2, 4, 15, 16, 18, 20, 25]))) for _ in range(3000)]
    texts = ["".join(n + rng.choice([" ", "-", ", ", "  ", "é", ". ", " -"]) for n in numbers), "1.2.3.4 " * 1500]
    texts.append(",".join(str(10**15 + i) for i in range(10_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    rows = personal_data.find_personal_data(df).orderBy("doc_id").collect()
    assert time.monotonic() - began < 60
    for row, text in zip(rows, texts, strict=True):
        for kind in ("card", "ip"):
            assert [(s["start"], s["end"]) for s in row["personal_data"] if s["kind"] == kind] == _spans(kind, text)
    redacted = personal_data.redact(df.where("doc_id = 1")).first()["text"]
    assert redacted == "[IP] " * 1500


def test_repeated_words_of_a_license_are_no_license(spark):
    notice = license_scan.NOTICES["apache-2.0"]
    texts = ["of the license " * 12, notice, notice.replace("you may not", "one must not"), f"{notice} and more. {notice}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.summarise_licenses(df).orderBy("doc_id").collect()
    assert ["apache-2.0" in r["labels"] for r in rows] == [False, True, True, True]
    assert rows[0]["score"] == 0
