"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut from the end into full pieces, so that
only the first piece may be shorter. Pieces are packed by vector best-fit: each
open sequence has residual capacities for tokens, documents and attention cost
(the sum of squared lengths), and a piece goes to the sequence that scores best
among those that hold it under every constraint.

Packing runs in groups of about equally many pieces, spread by a hash of the piece,
so that a very long document is spread as well. A group holds only the pieces' keys
and lengths; their token ids are joined to the result. A group leaves at most a few
sequences partly filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidarmap.llm.common import groups_for, map_batches, stored
from lidarmap.llm.vocabulary import encoder


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null
    text counts as empty and gives one piece that holds only ``end_id``; repeated
    rows each give their pieces. Other columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        rows, piece, start, ids = [], [], [], []
        for row, encoded in enumerate(encoder(tokenizer).encode_texts(texts)):
            encoded += end
            total = len(encoded) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append(row)
                piece.append(k)
                start.append(a)
                ids.append(encoded[4 * a : 4 * b])
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(docs.select("doc_id", "text"), kernel, schema)


def best_fit(
    lengths: np.ndarray,
    capacity: int,
    max_documents: int,
    max_attention: int,
    weights: tuple[float, float, float],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; pieces come longest first.

    ``rule`` is ``norm`` (smallest weighted norm of what is left after placing)
    or ``dot`` (largest weighted product of demand and residual capacity).
    """
    limits = np.array([capacity, max_documents, max_attention], float)
    scale = np.sqrt(np.array(weights))[:, None]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    smallest = lengths[-1] if len(lengths) else 0
    # Residual shares of the open bins, one column per bin; a closed bin's column is reused.
    left = np.zeros((3, 1024))
    names = np.zeros(1024, np.int64)
    n_open = n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2]) / limits
        at = -1
        if n_open and length < capacity:
            after = left[:, :n_open] - need[:, None]
            fits = after.min(axis=0) >= -1e-12
            if fits.any():
                if rule == "norm":
                    score = np.square(after * scale).sum(axis=0)
                else:
                    score = -(left[:, :n_open] * need[:, None] * scale**2).sum(axis=0)
                at = int(np.where(fits, score, np.inf).argmin())
        if at < 0:
            if n_open == left.shape[1]:
                left = np.concatenate([left, np.zeros_like(left)], axis=1)
                names = np.concatenate([names, np.zeros_like(names)])
            at, n_open = n_open, n_open + 1
            left[:, at], names[at], n_bins = 1.0, n_bins, n_bins + 1
        bins[i] = names[at]
        offsets[i] = capacity - round(left[0, at] * capacity)
        left[:, at] -= need
        if left[0, at] * capacity < smallest - 1e-6:
            n_open -= 1
            left[:, at], names[at] = left[:, n_open], names[n_open]
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacity: int = 1024,
    max_documents: int = 1024,
    max_attention: int = 1024 * 1024,
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4),
    rule: str = "norm",
    per_group: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in a sequence) to pieces.

    A piece that alone exceeds a limit gets a sequence of its own. Pieces need
    ``doc_id``, ``piece`` and ``length``; other columns are kept. An empty table gives
    an empty table. Repeated rows are packed separately.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")

    def kernel(key: tuple, table: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        table = table.sort_by(order).combine_chunks()
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity, max_documents, max_attention, weights, rule)
        ids = bins + (key[0].as_py() << 32)
        return pa.table([table["_row"], pa.array(ids), pa.array(offsets)], ["_row", "sequence_id", "offset"])

    groups = groups_for(pieces.count(), per_group)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group")
    grouped = pieces.select("_row", "doc_id", "piece", "length", group).groupBy("_group")
    placed = grouped.applyInArrow(kernel, "_row long, sequence_id long, offset long")
    return pieces.join(placed, "_row").drop("_row")
