"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting.

Two neighbouring bytes that stand together inside no token of the vocabulary can
never be merged, so the encoder may cut between them. Where a vocabulary marks
word ends, a cut must also end a word; white space does both. The fragments are
encoded independently, each distinct one once, and their ids concatenated.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lidarmap.llm.common import map_batches
from lidarmap.llm.vocabulary import byte_alphabet, encoder


def joined_pairs(tokens: list[str], word_end: str = "") -> np.ndarray:
    """A 256 x 256 table of the byte pairs that occur inside some token."""
    alphabet, inside = byte_alphabet(), np.zeros((256, 256), bool)
    for token in tokens:
        codes = [alphabet[c] for c in (token.removesuffix(word_end) if word_end else token) if c in alphabet]
        inside[codes[:-1], codes[1:]] = True
    return inside


@lru_cache(maxsize=2)
def cut_characters(path: str) -> tuple[str, ...]:
    """The white space at which a text can be cut: no token holds it beside another byte."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described["added_tokens"]}
    model = described["model"]
    tokens = [t for t in model["vocab"] if t not in special]
    inside = joined_pairs(tokens, model.get("end_of_word_suffix") or "")
    return tuple(c for c in " \n" if not inside[ord(c)].any() and not inside[:, ord(c)].any())


def fragments(text: str, cuts: tuple[str, ...]) -> list[str]:
    """The non-empty stretches between cuts; without a cut character, the whole text."""
    if not cuts:
        return [text] if text else []
    for other in cuts[1:]:
        text = text.replace(other, cuts[0])
    return [part for part in text.split(cuts[0]) if part]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column.

    For tokenizers that drop white space and mark word ends. A null or empty text
    has no ids. All rows and columns are kept; an existing ``ids`` column is replaced.
    """
    docs = docs.drop(ids)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        cuts = cut_characters(tokenizer)
        texts = [fragments(t or "", cuts) for t in batch.column(text).to_pylist()]
        encoded = encoder(tokenizer).encode_fragments(texts)
        ends = np.cumsum([0, *[len(e) // 4 for e in encoded]])
        flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return map_batches(docs, kernel, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


@lru_cache(maxsize=2)
def _token_texts(path: str) -> pa.Array:
    tokenizer = encoder(path).tokenizer
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for: the tokens, special ones too, joined by spaces.

    For tokenizers without a decoder of their own. Null or empty ids give an
    empty text. All rows and columns are kept; an existing ``decoded`` is replaced.
    """
    encoded = encoded.drop(decoded)

    def kernel(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(ids)
        tokens = _token_texts(tokenizer).take(lists.flatten())
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")
        return pa.RecordBatch.from_arrays([*batch.columns, joined], [*batch.schema.names, decoded])

    return map_batches(encoded, kernel, StructType([*encoded.schema.fields, StructField(decoded, StringType())]))
