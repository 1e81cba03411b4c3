"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every sample and
word, a hash of the two gives the gamma and uniform variates of Ioffe (2010): from
them follows a value for the word's weight, and the sample keeps the least value of
the text. Two texts keep the same value with a probability of

    sum of min(weight) / sum of max(weight)        over all words of either,

the generalised Jaccard similarity, so the share of equal samples estimates it. That holds
for every sample alone; a few share the variates that round the weight, which saves most of
the logarithms and widens the estimate's spread for texts of very few words. The variates
depend on nothing but the word and the sample: fingerprints of different runs and tables
can be compared.

Everything runs as built-in expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples of a fingerprint, and how many of them share the variates that round a word's weight.
SAMPLES = 64
SHARED = 4

#: White space between words.
SPACE = "\t\n\x0b\x0c\r "
GAP = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column, shift: int) -> Column:
    """21 bits of a hash as a number between 0 and 1, neither included."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x1FFFFF)) + 0.5) / float(1 << 21)


def _sample(number: int) -> Column:
    """The value of a ``word`` of known ``log_weight`` in one sample; the least of a text is kept."""
    bits = F.xxhash64("word", F.lit(-1 - number // SHARED))
    rate = -F.log(_uniform(bits, 0) * _uniform(bits, 21))
    shift = _uniform(bits, 42)
    rounded = rate * (F.floor(F.col("log_weight") / rate + shift) - shift + 1)
    own = F.xxhash64("word", F.lit(number))
    return -F.log(_uniform(own, 0) * _uniform(own, 21)) * F.exp(-rounded)


def _codes(samples: list[Column]) -> Column:
    """Each kept value as a number of 16 bits."""
    return F.transform(F.array(*samples), lambda s: F.pmod(F.xxhash64(s), F.lit(1 << 16)).cast("int"))


def _least(weighted: DataFrame, *keys: str) -> DataFrame:
    """The least value of every sample (``s0``, ``s1``, ...) over the words of each key."""
    known = weighted.withColumn("log_weight", F.log(F.col("weight").cast("double")))
    return known.groupBy(*keys).agg(*[F.min(_sample(i)).alias(f"s{i}") for i in range(SAMPLES)])


def _words(text: str) -> Column:
    """A row for each word of a text; a text without words has the empty word."""
    return F.explode(F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE)), GAP)).alias("word")


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, an array of numbers, of every document.

    ``doc_id`` must be unique. A null text counts as empty; all texts without words share
    one fingerprint, and so do equal texts. Other columns are ignored.
    """
    words = docs.select("doc_id", _words("text")).withColumn("word", F.xxhash64("word"))
    least = _least(words.groupBy("doc_id", "word").agg(F.count("*").alias("weight")), "doc_id")
    return least.select("doc_id", _codes([F.col(f"s{i}") for i in range(SAMPLES)]).alias("fingerprint"))


def fingerprint_revisions(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``fingerprint`` of ``text`` and ``revised_fingerprint`` of ``revised_text``.

    Gives what ``fingerprint`` gives for each text alone, but words that both versions use
    equally often are sampled only once, which is most of them after a small revision.
    """
    words = docs.select("doc_id", F.lit(0).alias("revised"), F.col("text")).union(
        docs.select("doc_id", F.lit(1), F.col("revised_text"))
    ).select("doc_id", "revised", _words("text")).withColumn("word", F.xxhash64("word"))
    counts = words.groupBy("doc_id", "word").agg(F.sum(1 - F.col("revised")).alias("old"), F.sum("revised").alias("new"))

    def use(version: str, weight: str) -> Column:
        return F.struct(F.lit(version).alias("version"), F.col(weight).alias("weight"))

    uses = F.when(F.col("old") == F.col("new"), F.array(use("both", "old"))).otherwise(F.array(use("old", "old"), use("new", "new")))
    weighted = counts.select("doc_id", "word", F.inline(uses)).where("weight > 0")
    least = _least(weighted, "doc_id", "version")

    def of(version: str) -> Column:
        mine = F.col("version").isin("both", version)
        return _codes([F.min(F.when(mine, F.col(f"s{i}"))) for i in range(SAMPLES)])

    return least.groupBy("doc_id").agg(of("old").alias("fingerprint"), of("new").alias("revised_fingerprint"))


def likeness(codes: str, others: str) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1."""
    same = F.filter(F.zip_with(codes, others, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) / F.size(codes)


def as_text(codes: str) -> Column:
    """A fingerprint as lowercase hexadecimal digits, four to a sample."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 4, "0"))), "")
