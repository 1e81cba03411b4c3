"""Quality rules: counts of surface faults, and how much a text resembles a trusted corpus.

The resemblance is a log-likelihood ratio of hashed word n-grams between two
multinomials, one over trusted documents and one over the whole corpus, divided by
the number of n-grams. Everything is a DataFrame expression; the only thing that
passes through the driver is the table of weights, whose size is fixed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.common import stored, text_or_empty
from lidarmap.llm.simhash import only_listed

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
BUCKETS = 8192
LEAST_WORDS = 20
#: Ids of trusted documents that are sent to every executor.
MOST_SENT = 1_000_000


def word_hashes(text: Column) -> Column:
    """A hash of every word, in order; words are runs between ASCII white space."""
    words = F.array_remove(F.split(text, SPACE), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def surface_counts(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of every whole text.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``SYMBOLS``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in windows of ``WINDOW`` words that occur twice or more).
    A null text has none of them. All rows and columns are kept; existing columns
    of these names, and ``word_hashes``, are replaced.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_hashes")
    counted = docs.select("*", word_hashes(text).alias("word_hashes"), lines.alias("_lines"))
    hashes = F.col("word_hashes")
    windows = F.when(
        F.size(hashes) > WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW)))
        ),
    )
    counted = counted.select("*", windows.alias("_windows"))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    counted = counted.select("*", F.when(repeats, F.sort_array(placed)).alias("_sorted"))
    ranked = F.col("_sorted")

    def again(window: Column, i: Column) -> Column:
        after = F.get(ranked, i + 1)["window"].eqNullSafe(window["window"])
        return after | ((i > 0) & F.get(ranked, F.greatest(i - 1, F.lit(0)))["window"].eqNullSafe(window["window"]))

    def cover(done: Column, at: Column) -> Column:
        return F.struct((done["words"] + F.least(at - done["last"], F.lit(WINDOW))).alias("words"), at.alias("last"))

    places = F.sort_array(F.transform(F.filter(ranked, again), lambda window: window["at"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(places, none, cover, lambda done: done["words"])
    return counted.select(
        *docs.columns,
        "word_hashes",
        F.size(hashes).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, by: tuple[str, ...] = ()) -> DataFrame:
    """How often each n-gram bucket occurs in all texts, for each value of the columns ``by``."""
    hashed = docs.select(*by, word_hashes(text_or_empty()).alias("hashes"))
    grams = hashed.select(*by, F.explode(_ngram_buckets(F.col("hashes"), buckets)).alias("bucket"))
    return grams.groupBy(*by, "bucket").count()


def _log_ratios(trusted: list[int], corpus: list[int]) -> list[float]:
    sums = [sum(counts) + len(counts) for counts in (trusted, corpus)]
    return [math.log((t + 1) / sums[0]) - math.log((c + 1) / sums[1]) for t, c in zip(trusted, corpus, strict=True)]


def _counted(docs: DataFrame, buckets: int) -> list[int]:
    found = {row["bucket"]: row["count"] for row in bucket_counts(docs, buckets).collect()}
    return [found.get(b, 0) for b in range(buckets)]


def ratio_weights(trusted: DataFrame, corpus: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of each bucket's share in trusted documents and in the corpus, with add-one smoothing."""
    return _log_ratios(_counted(trusted, buckets), _counted(corpus, buckets))


def fit_ratio(
    trusted: DataFrame, corpus: DataFrame, lost: float = 0.001, folds: int = 5, buckets: int = BUCKETS
) -> tuple[list[float], float]:
    """The weights of ``ratio_weights``, and the least ratio of a text that resembles the trusted ones.

    Each trusted document is scored by weights that were counted without its part of
    the trusted documents (equal texts are in one part). The least ratio is the one
    that a share ``lost`` of all those with enough words stays below; without any
    there is nothing to compare with, and it is minus infinity.
    """
    part = F.pmod(F.xxhash64(text_or_empty()), F.lit(folds)).cast("int")
    trusted = stored(trusted.select("text", part.alias("part")), "trusted-documents")
    parts = [[0] * buckets for _ in range(folds)]
    for row in bucket_counts(trusted, buckets, ("part",)).collect():
        parts[row["part"]][row["bucket"]] = row["count"]
    whole, everything = [sum(counts) for counts in zip(*parts, strict=True)], _counted(corpus, buckets)
    weights = [w for counts in parts for w in _log_ratios([a - c for a, c in zip(whole, counts, strict=True)], everything)]
    hashed = trusted.select("part", word_hashes(text_or_empty()).alias("hashes"))
    ratio = likelihood_ratio(F.col("hashes"), weights, F.col("part"), folds)
    unseen = hashed.select(F.when(F.size("hashes") >= LEAST_WORDS, ratio).alias("ratio"))
    least = unseen.agg(F.percentile_approx("ratio", lost, 100_000)).first()[0]
    return _log_ratios(whole, everything), -math.inf if least is None else least


def likelihood_ratio(hashes: Column, weights: list[float], part: Column | None = None, parts: int = 1) -> Column:
    """Mean weight of a text's n-grams; 0 without words.

    ``weights`` may hold several tables of equal size in a row; ``part`` names the one to use.
    """
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    buckets = len(weights) // parts
    grams = _ngram_buckets(hashes, buckets)
    first = F.lit(0) if part is None else part * buckets
    total = F.aggregate(grams, F.lit(0.0), lambda total, bucket: total + F.get(table, first + bucket))
    return F.coalesce(total / F.nullif(F.size(hashes) * 2 - 1, F.lit(-1)), F.lit(0.0))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of documents labelled as good; those without a label or id are left out.

    The labelled ids are sent to the texts, not the texts to them. When there are too many
    for that, a bitmap of fixed size sorts out most other documents before the join.
    """
    good = stored(labels.where("quality = 1").select("doc_id").distinct(), "trusted-ids")
    texts = docs.select("doc_id", "text")
    if good.count() <= MOST_SENT:
        return texts.join(F.broadcast(good), "doc_id", "left_semi")
    key = F.xxhash64("doc_id")
    likely = only_listed(texts.withColumn("signature", key), good.select(key.alias("at"))).drop("signature")
    return likely.join(good, "doc_id", "left_semi")


def judge(docs: DataFrame, weights: list[float], least_ratio: float = -0.5) -> DataFrame:
    """Add the surface counts, ``base_failed``, ``ratio`` and ``kept`` to every document.

    A document fails the base rules with fewer than 20 words or with over 30 % of its
    words in repeated windows. Others are kept if their ratio is at least ``least_ratio``.
    """
    counted = surface_counts(docs)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = counted.select("*", failed.alias("base_failed"), likelihood_ratio(F.col("word_hashes"), weights).alias("ratio"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).drop("word_hashes")
