"""How the word use of a language's sources differs, from each other and from the language.

Every source gives each term a smoothed share of its words. Two sources are compared over
all terms, so with many sources the work is a cube: source by source by term. It is cut
into cells of a block of sources, another block of sources and a block of terms. Each
cell is a task that gets the slices of its blocks, and adds up the differences there; the
sums of the cells along the terms give the result. The memory of a cell is bounded
whatever the number of sources, terms or words.

Shares are whole billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lidarmap.llm.common import stored, utf8_texts
from lidarmap.session import broadcast_if_small

#: ASCII letters in lower case; other ASCII bytes separate terms, and all others belong to them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 8192
#: Distinct terms a Python worker counts before it hands them on.
COUNTED = 500_000

SHARE_UNIT = 1_000_000_000
SMOOTHING = 5


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``uses`` and ``documents`` that use it.

    Null languages, sources and texts count as empty. Every pair of a language and a source
    also has a row for the empty term, without uses. Counts are added up in the tasks that
    read the texts, so a large source sends no more rows than others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                names = [b"", *terms]
                within = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(names), pa.string()),
                        pa.array([source] * len(names), pa.string()),
                        pa.array(names, pa.binary()).cast(pa.string()),
                        pa.array([0, *terms.values()], pa.int64()),
                        pa.array([0, *(within[t] for t in terms)], pa.int64()),
                    ],
                    names=["lang", "source", "term", "uses", "documents"],
                )
            uses.clear()
            documents.clear()

        for batch in batches:
            texts = utf8_texts(batch.column("text"))
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                terms = Counter(text.translate(TERM_BYTES).split())
                uses[lang, source].update(terms)
                documents[lang, source].update(terms.keys())
            if sum(map(len, uses.values())) > COUNTED:
                yield from counted()
        yield from counted()

    groups = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    partial = docs.select(*groups, "text").mapInArrow(count, "lang string, source string, term string, uses long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARE_UNIT * (uses + SMOOTHING) / (total + SMOOTHING * terms)), exact for any counts."""
    smoothed = (uses + SMOOTHING).cast("decimal(19,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return F.call_function("div", smoothed, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _dense(shares: pa.Table, terms: int) -> np.ndarray:
    """A row per source with its share of each of the block's ``terms``."""
    dense = np.repeat(shares.column("unused_share").to_numpy().reshape(-1, 1), terms, axis=1)
    for row, used in zip(dense, shares.column("used"), strict=True):
        if used.is_valid and len(used.values):
            row[used.values.field("place").to_numpy()] = used.values.field("share").to_numpy()
    return dense


def _compare_cell(cell: pa.Table) -> pa.Table:
    """Differences between the two blocks of sources, added up over one block of terms."""
    terms = cell.column("terms")[0].as_py()
    sources = np.array(cell.column("source").to_pylist(), object)
    in_first = (cell.column("block").to_numpy() == cell.column("first_block")[0].as_py())
    shares = _dense(cell, terms)
    same_block = in_first.all()
    others, other_shares = (sources, shares) if same_block else (sources[~in_first], shares[~in_first])
    left, right, sums = [], [], []
    for source, share in zip(sources[in_first], shares[in_first], strict=True):
        left.append(np.repeat(source, len(others)))
        right.append(others)
        sums.append(np.abs(other_shares - share).sum(axis=1))
    left, right, sums = np.concatenate(left), np.concatenate(right), np.concatenate(sums)
    if same_block:
        keep = left != right
        left, right, sums = left[keep], right[keep], sums[keep]
    else:
        left, right, sums = np.concatenate([left, right]), np.concatenate([right, left]), np.concatenate([sums, sums])
    lang = pa.array([cell.column("lang")[0].as_py()] * len(sums), pa.string())
    return pa.table(
        {"lang": lang, "source": pa.array(left, pa.string()), "item": pa.array(right, pa.string()), "value": pa.array(sums, pa.int64())}
    )


def audit_sources(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language use words differently, and which words set a source apart.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty, other columns are
    ignored. Terms are runs of letters, with ASCII letters in lower case; those in at least
    ``min_documents`` documents of a language count. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (from 1, largest value first, ties by item):

    - ``pair``: every other source of the language, with the sum of the differences between
      their shares over all terms, in billionths;
    - ``term``: the ``top_terms`` terms whose share is furthest above the whole language's.

    A source without counted terms still has its pairs. An empty table gives no rows.
    """
    counts = stored(count_terms(docs), "term-counts")
    by_term = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")
    )
    frequent = stored(by_term.where(F.col("documents") >= min_documents).drop("documents"), "frequent-terms")
    langs = broadcast_if_small(
        frequent.groupBy("lang").agg(F.count("*").alias("lang_terms"), F.sum("lang_uses").alias("lang_total"))
    )
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("lang_terms") / TERMS_PER_BLOCK))
    in_block = Window.partitionBy("lang", "term_block").orderBy("term")
    kept = (
        frequent.join(langs, "lang")
        .withColumn("term_block", block)
        .withColumn("place", (F.row_number().over(in_block) - 1).cast("int"))
    )
    used = counts.select("lang", "source", "term", "uses").join(kept, ["lang", "term"])

    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    member = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        counts.where("term = ''").select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_terms"])
        .withColumn("block", F.floor(member / SOURCES_PER_BLOCK))
    )
    sources = stored(sources, "sources")
    shares = stored(
        used.join(sources.select("lang", "source", "total"), ["lang", "source"]).select(
            "lang", "source", "term", "term_block", "place",
            _share(F.col("uses"), F.col("total"), F.col("lang_terms")).alias("share"),
            _share(F.col("lang_uses"), F.col("lang_total"), F.col("lang_terms")).alias("lang_share"),
        ),
        "shares",
    )

    slices = shares.groupBy("lang", "source", "term_block").agg(F.collect_list(F.struct("place", "share")).alias("used"))
    term_blocks = kept.groupBy("lang", "term_block").agg(F.count("*").alias("terms"))
    last_block = sources.groupBy("lang").agg(F.max("block").alias("last_block"))
    unused = F.when(F.col("lang_terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("lang_terms", F.lit(1))))
    cells = (
        sources.join(last_block, "lang")
        .join(term_blocks, "lang", "left")
        .na.fill(0, ["term_block", "terms"])
        .join(slices, ["lang", "source", "term_block"], "left")
        .withColumn("unused_share", F.coalesce(unused, F.lit(0)))
        .withColumn("with_block", F.explode(F.sequence(F.lit(0).cast("long"), "last_block")))
        .select(
            "lang", "source", "block", "term_block", "terms", "unused_share", "used",
            F.least("block", "with_block").alias("first_block"), F.greatest("block", "with_block").alias("second_block"),
        )
    )
    partial = cells.groupBy("lang", "first_block", "second_block", "term_block").applyInArrow(
        _compare_cell, "lang string, source string, item string, value long"
    )
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = shares.where(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best_first).alias("rank"))

    return ranked("pair", pairs).union(ranked("term", telling).where(F.col("rank") <= top_terms))
