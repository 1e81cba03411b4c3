"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

A fingerprint bit is set where more than half of the hashes of a document's word
shingles have it set. Two fingerprints that differ by at most ``d`` bits, cut into
``d // 2 + 1`` segments, differ by at most one bit in some segment. So each
fingerprint is indexed under every segment with one bit blanked out, equal
signatures are joined, and the candidates' distance is checked.

Copies are folded first: only distinct fingerprints are indexed. A dense cluster
of near copies shares signatures by the thousand, so pairs are never listed within
a signature. Fingerprints that share a whole segment are first compared with a few
representatives; after that, only members of a signature that lie outside its main
component are compared with the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.common import map_batches, stored, utf8_texts
from lidarmap.operators.components import connected_components
from lidarmap.session import materialize

_BLOCK = 1 << 16
#: Words of 64 bits in the filter of crowded signatures, which bounds its broadcast to 4 MB.
_FILTER_WORDS = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, _BLOCK):
        pairs = zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=False)
        hashes = b"".join([digest(joined[a:b], 42) for a, b in pairs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``bits`` (the fingerprint) of every document.

    Words are runs between ASCII white space, with A-Z lowered. A null text counts as empty.
    """

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [fingerprint(text, shingle) for text in utf8_texts(batch.column(2))]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(bits, pa.int64())], ["doc_id", "text_key", "bits"]
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return map_batches(rows, kernel, f"doc_id {kind}, text_key long, bits long")


def _bounds(max_bits: int) -> list[tuple[int, int]]:
    """First and last bit, end exclusive, of the segments."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).round().astype(int).tolist()
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def signatures(bits: Column, max_bits: int) -> Column:
    """One signature for every bit of the fingerprint: its segment without that bit."""
    masks = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in _bounds(max_bits) for bit in range(low, high)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _same_segment(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a whole segment and three members of each such group."""
    bounds = _bounds(max_bits)
    whole = [F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low)) for low, high in bounds]
    index = distinct.select("bits", F.explode(F.array(*whole)).alias("segment"))
    some = (
        index.groupBy("segment")
        .agg(F.count("*").alias("n"), F.min("bits").alias("low"), F.max("bits").alias("high"), F.min_by("bits", F.hash("bits")).alias("any"))
        .where("n > 1")
    )
    with_some = index.join(some, "segment").select("bits", F.explode(F.array("low", "high", "any")).alias("other"))
    links = with_some.where((F.col("bits") != F.col("other")) & _near("bits", "other", max_bits))
    return links.distinct().toDF("a", "b")


def only_listed(index: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``index`` whose signature is probably in ``listed`` (column ``at``); none that is gets lost.

    A bitmap of fixed size does this before the shuffle, so only rows that may match are sent.
    """

    def word(signature: str) -> Column:
        return F.shiftrightunsigned(signature, 6).bitwiseAND(F.lit(_FILTER_WORDS - 1))

    def bit(signature: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(signature).bitwiseAND(F.lit(63)).cast("int"))

    bitmap = listed.groupBy(word("at").alias("word")).agg(F.bit_or(bit("at")).alias("mask"))
    found = index.join(F.broadcast(bitmap), word("signature") == F.col("word"))
    return found.where(F.col("mask").bitwiseAND(bit("signature")) != 0).select(*index.columns)


def link_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """``node`` and ``component`` of fingerprints (column ``bits``, distinct) linked within ``max_bits``.

    Fingerprints are linked through chains; ``component`` is the smallest of them, as
    a signed integer.
    """
    first = connected_components(_same_segment(distinct, max_bits)).withColumnRenamed("node", "bits")
    placed = distinct.join(first, "bits", "left").select("bits", F.coalesce("component", "bits").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    placed = materialize(placed.join(sizes, "component").select("bits", "component", "size"))

    # What is still to be compared are signatures whose members lie in different components.
    # Up to three members follow from an aggregate alone, and most signatures have no more.
    index = placed.select("*", F.explode(signatures(F.col("bits"), max_bits)).alias("signature"))
    third = F.col("all").bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high"))
    mixed = (
        index.groupBy("signature")
        .agg(
            F.count("*").alias("members"),
            F.min("bits").alias("low"),
            F.max("bits").alias("high"),
            F.bit_xor("bits").alias("all"),
            F.min("component").alias("a"),
            F.max("component").alias("b"),
            F.max_by("component", "size").alias("main"),
        )
        .where("a != b")
        .withColumn("third", F.when(F.col("members") == 3, third))
    )
    sides = [("low", "high"), ("low", "third"), ("high", "third")]
    near = {pair: F.coalesce(_near(*pair, max_bits), F.lit(False)) for pair in sides}
    mixed = stored(mixed.where(near[sides[0]] | near[sides[1]] | near[sides[2]] | (F.col("members") > 3)), "signatures")
    pairs = F.array(*[F.when(near[a, b], F.struct(F.col(a).alias("a"), F.col(b).alias("b"))) for a, b in sides])
    links = mixed.select(F.inline(F.array_compact(pairs)))

    # In a larger group, members outside its main component are compared with all others.
    crowded = stored(mixed.where("members > 3").select(F.col("signature").alias("at"), "main"), "crowded-signatures")
    index = only_listed(index, crowded)
    apart = index.join(crowded, [F.col("signature") == F.col("at"), F.col("component") != F.col("main")])
    apart = stored(apart.select("at", F.col("bits").alias("a"), F.col("component").alias("a_component")), "apart")
    across = index.join(
        apart,
        [F.col("signature") == F.col("at"), F.col("component") != F.col("a_component"), _near("a", "bits", max_bits)],
    )
    links = links.union(across.select("a", "bits"))

    named = placed.select(F.col("bits").alias("a"), F.col("component").alias("from"))
    links = links.join(named, "a").join(named.toDF("b", "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    second = connected_components(links).withColumnRenamed("component", "root")
    merged = placed.join(second, F.col("component") == F.col("node"), "left")
    return merged.select(F.col("bits").alias("node"), F.coalesce("root", "component").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns ``doc_id``, ``text_key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable through links. Documents
    without words all have fingerprint zero and are linked like any others. A null
    text counts as empty, repeated rows stay, and rows with a null ``doc_id`` never
    name a group unless it has no other rows. An empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    folded = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")))
    linked = link_fingerprints(folded.select("bits"), max_bits)
    groups = folded.join(linked.withColumnRenamed("node", "bits"), "bits")
    names = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = groups.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id",
        "text_key",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    All columns of the documents are kept. Of repeated rows, one stays.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = groups.groupBy("fingerprint", "component_id").agg(first).groupBy("component_id").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_text_key"] == kept["_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
