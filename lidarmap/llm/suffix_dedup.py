"""Removal of long byte strings that occur more than once anywhere in a corpus.

A sparse suffix array finds them. Any two equal strings of ``length`` bytes hold
the same smallest (by hash) ``ANCHOR``-byte gram at the same offset, so it is
enough to index the suffixes that start at such anchors, about one in every 170
bytes. The strings that share an anchor form a segment of at most twice their
length.

1. Equal segments are counted; one that occurs again is repeated as a whole.
2. Of the others, only segments whose anchor also stands in a different segment
   can repeat in part. Their text is fetched, and sampled splitters range-partition
   them by the leading tokens of the anchored suffix.
3. Each bucket sorts all strings of its segments by multikey quicksort; equal
   strings end up side by side. An anchor with more than ``PART`` different segments
   is dealt over several buckets; these hand their distinct strings on, and those are
   compared across the boundaries.

Copies are folded before every shuffle, so a passage in a third of all documents
costs one segment and not a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lidarmap.llm.common import map_batches, stored, utf8_texts

ANCHOR = 64
PART = 16_384
_POSITION_BITS = 24
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one integer."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def _gram_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes at every position."""
    words, count = _words(text), len(text) - width + 1
    mixed = np.zeros(count, np.uint64)
    for at in [*range(0, width - 8, 8), width - 8]:
        mixed ^= words[at : at + count]
        mixed *= _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def anchored_segments(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """First string, number of strings and anchor offset of every segment of a text."""
    step = (1 << _POSITION_BITS) - length
    for base in range(0, max(0, len(text) - length + 1), step):
        part = np.frombuffer(text, np.uint8, min(len(text) - base, step + length - 1), base)
        grams = _gram_hashes(part, ANCHOR)
        ranked = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(grams), dtype=np.uint64)
        window = length - ANCHOR + 1
        blocks = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(-1, window)
        count = len(part) - length + 1
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()[window - 1 : window - 1 + count]
        anchors = (np.minimum(to_end, from_start) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1])
        sizes = np.diff(np.append(starts, count))
        yield from zip((starts + base).tolist(), sizes.tolist(), (anchors[starts] - starts).tolist(), strict=True)


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """One row for each segment: its place, the hash of its anchor and of its text."""

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, first, strings, anchor, segment = [], [], [], [], []
        digest = xxhash.xxh3_64_intdigest
        for row, text in enumerate(utf8_texts(batch.column(2))):
            for start, size, at in anchored_segments(text, length):
                rows.append(row)
                first.append(start)
                strings.append(size)
                anchor.append(digest(text[start + at : start + at + ANCHOR]))
                segment.append(digest(text[start : start + size + length - 1]))
        taken = pa.array(rows, pa.int64())
        hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (anchor, segment)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(first, pa.int64()),
             pa.array(strings, pa.int64()), *hashes],
            ["doc_id", "text_key", "first", "strings", "anchor", "segment"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, kernel, f"doc_id {kind}, text_key long, first long, strings long, anchor long, segment long")


def _with_places(docs: DataFrame, places: DataFrame, names: list[str]) -> DataFrame:
    """Documents with the list of their rows in ``places`` as ``_places`` (null without any).

    The documents are partitioned first and alike on every call, so that Spark
    shuffles their text once for all uses in a plan.
    """
    listed = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*names)).alias("_places"))
    same = docs["doc_id"].eqNullSafe(listed["doc_id"]) & (docs["_text_key"] == listed["text_key"])
    return docs.join(listed, same, "left").select(docs["*"], "_places")


def sort_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all ``length``-byte strings of the texts by multikey quicksort.

    Returns, for every string in text order, the number of equal strings, whether
    it is the first of them, and a hash. Strings are compared token by token of a
    quarter of their length; only those still equal go on to the next token.
    """
    token = length // 4
    hashed = [_gram_hashes(np.frombuffer(t, np.uint8), token) for t in texts]
    sizes = np.array([len(t) - length + 1 for t in texts])
    base = np.cumsum([0, *[len(h) for h in hashed]])[:-1]
    tokens = np.concatenate(hashed)
    place = np.arange(sizes.sum()) + np.repeat(base - np.cumsum(sizes) + sizes, sizes)
    equal, first = np.ones(len(place), np.int64), np.ones(len(place), bool)
    alive, group = np.arange(len(place)), np.zeros(len(place), np.int64)
    for depth in (0, token, 2 * token, length - token):
        keys = tokens[place[alive] + depth]
        order = np.lexsort((keys, group)) if depth else np.argsort(keys, kind="stable")
        alive, keys, group = alive[order], keys[order], group[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new) - 1
        shared = np.bincount(group, minlength=1)[group] > 1
        alive, group = alive[shared], group[shared]
        if not len(alive):
            break
    if len(alive):
        counts = np.bincount(group)
        equal[alive] = counts[group]
        first[alive] = np.concatenate([[True], group[1:] != group[:-1]])
    whole = np.zeros(len(place), np.uint64)
    for depth in (0, token, 2 * token, length - token):
        whole = (whole ^ tokens[place + depth]) * _MIX
        whole ^= whole >> np.uint64(31)
    return equal, first, whole


def _compare_strings(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated strings of single segments, in runs.

    Rows with a ``string`` hash come from anchors that are dealt over several buckets
    and are still to be compared across them; ``first`` is null where only the hash counts.
    """
    texts = rows["bytes"].to_pylist()
    equal, is_first, whole = sort_strings(texts, length)
    sizes = np.array([len(t) - length + 1 for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    single = (rows["copies"].to_numpy() == 1)[row]
    first = rows["first"].to_numpy()

    hit = np.flatnonzero((equal > 1) & single)
    begin = np.flatnonzero(np.diff(row[hit], prepend=-1) | (np.diff(at[hit], prepend=-1) != 1))
    strings = np.diff(np.append(begin, len(hit)))
    dealt = np.flatnonzero(is_first & (rows["parts"].to_numpy() > 1)[row])
    settled = (equal > 1) | ~single

    taken = np.concatenate([hit[begin], dealt])
    inside = np.arange(len(taken)) < len(begin)
    source = pa.array(row[taken])
    return pa.RecordBatch.from_arrays(
        [
            rows["doc_id"].combine_chunks().take(source),
            rows["text_key"].combine_chunks().take(source),
            pa.array(first[row[taken]] + at[taken], mask=~inside & settled[taken]),
            pa.array(np.concatenate([strings, np.ones(len(dealt), int)])),
            pa.array(whole[taken].view(np.int64), mask=inside),
        ],
        ["doc_id", "text_key", "first", "strings", "string"],
    )


def _compare_buckets(length: int, least_rows: int = 2048):
    """A kernel over range partitions sorted by anchor and part; segments of one part are compared together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, least_rows):
                table = pa.Table.from_batches([batch.slice(at, least_rows)])
                held = table if held is None else pa.concat_tables([held, table])
                anchor, part = held["anchor"].to_numpy(), held["part"].to_numpy()
                whole = int(((anchor != anchor[-1]) | (part != part[-1])).sum())
                if whole >= least_rows:
                    yield _compare_strings(held.slice(0, whole), length)
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _compare_strings(held, length)

    return run


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes covered by a ``length``-byte string that also starts elsewhere in the corpus.

    ``docs`` has ``doc_id``, ``_text_key`` (a hash of the text) and ``text``. Returns ``doc_id``,
    ``text_key``, ``first`` and ``strings``: so many repeated strings start at
    ``first`` and the places after it. Overlapping strings of one document count.
    """
    segments = stored(_segments(docs, length), "segments")
    place = F.min(F.struct("doc_id", "text_key", "first", "strings")).alias("place")
    distinct = stored(
        segments.groupBy("segment", "anchor").agg(F.count("*").alias("copies"), place).select("segment", "anchor", "copies", "place.*"),
        "distinct-segments",
    )
    repeated = distinct.where("copies > 1").select("segment")
    whole = segments.join(repeated, "segment").select("doc_id", "text_key", "first", "strings")

    partly = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    parts = partly.select("anchor", F.ceil(F.col("n") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("segment"), "parts").alias("part")
    wanted = distinct.join(parts, "anchor").select("*", part)
    kind = docs.schema["doc_id"].dataType
    carried = ["first", "anchor", "part", "parts", "copies"]

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found, texts = [], [], []
        for row, (text, places) in enumerate(zip(utf8_texts(batch.column("text")), batch.column("_places").to_pylist(), strict=True)):
            for p in places or ():
                rows.append(row)
                found.append(p)
                texts.append(text[p["first"] : p["first"] + p["strings"] + length - 1])
        taken = pa.array(rows, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(taken), batch.column("_text_key").take(taken),
             *[pa.array([p[n] for p in found], pa.int64()) for n in carried],
             pa.array(texts, pa.binary())],
            ["doc_id", "text_key", *carried, "bytes"],
        )

    keys = [StructField("doc_id", kind), StructField("text_key", LongType())]
    longs = [StructField(n, LongType()) for n in carried]
    texts = map_batches(
        _with_places(docs, wanted, ["strings", *carried]), fetch, StructType([*keys, *longs, StructField("bytes", BinaryType())])
    )
    buckets = texts.repartitionByRange("anchor", "part").sortWithinPartitions("anchor", "part")
    compared = stored(
        buckets.mapInArrow(_compare_buckets(length), StructType([*keys, *[StructField(n, LongType()) for n in ("first", "strings", "string")]])),
        "compared-segments",
    )
    across = (
        compared.where("string is not null")
        .groupBy("string")
        .agg(F.count("*").alias("n"), F.collect_list(F.when(F.col("first").isNotNull(), F.struct("doc_id", "text_key", "first"))).alias("at"))
        .where("n > 1")
        .select(F.explode("at").alias("at"))
        .select("at.*", F.lit(1).cast("long").alias("strings"))
    )
    inside = compared.where("string is null").select("doc_id", "text_key", "first", "strings")
    return whole.unionByName(inside).unionByName(across)


def cut_spans(text: bytes, places: list[dict], length: int, whole_characters: bool) -> tuple[bytes, int, int]:
    """The text without the strings at ``places``, the bytes removed and the number of runs."""
    spans: list[list[int]] = []
    for start, end in sorted((p["first"], p["first"] + p["strings"] + length - 1) for p in places):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    if whole_characters:
        for span in spans:
            while span[0] < span[1] and text[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[1] < len(text) and span[1] > span[0] and text[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), sum(e - s for s, e in spans), len(spans)


def remove_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes that repeated strings cover.

    Adds ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (maximal
    removed runs) to all columns of ``docs``; existing columns of these names are
    replaced. Strings are judged on the input, so all copies go. ``whole_characters``
    keeps a character whose bytes repeat only in part. A null text counts as empty;
    texts shorter than ``length`` and empty tables pass unchanged; repeated rows are
    copies of each other.
    """
    added = ["kept", "n_removed", "n_spans"]
    docs = docs.drop(*added)
    slim = docs.select("doc_id", F.xxhash64("text").alias("_text_key"), "text")
    spans = repeated_spans(slim, length)
    keyed = docs.withColumn("_text_key", F.xxhash64("text")) if docs.columns != ["doc_id", "text"] else slim
    names = docs.columns

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, places = utf8_texts(batch.column("text")), batch.column("_places").to_pylist()
        cut = [cut_spans(t, p or [], length, whole_characters) for t, p in zip(texts, places, strict=True)]
        kept, removed, runs = zip(*cut, strict=True)
        return pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in names], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            [*names, *added],
        )

    fields = [StructField("kept", BinaryType()), *[StructField(n, LongType()) for n in added[1:]]]
    return map_batches(_with_places(keyed, spans, ["first", "strings"]), kernel, StructType([*docs.schema.fields, *fields]))
