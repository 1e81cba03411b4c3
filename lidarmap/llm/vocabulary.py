"""Fast encoders for byte-pair vocabularies, built from a tokenizer's own file.

Most text goes through a merge table with the same ranks, which is several times
faster than the tokenizer. Text whose treatment depends on more than the table
(special tokens, and for word vocabularies anything beyond Latin-1) goes through
the tokenizer itself, so that the ids are the tokenizer's in every case.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: The split rule of byte-level vocabularies.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stands for the end of a word in the merge table; fragments that hold it themselves take the other way.
WORD_END = "\x01"
_LATIN = re.compile(r"[!-~¡-ÿ]+")


def byte_alphabet() -> dict[str, int]:
    """The byte for which byte-level vocabularies write each printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts or of fragments, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_fragments: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or "(?!)")
        suffix = described["model"].get("end_of_word_suffix") or ""
        alphabet = byte_alphabet()
        ranks, self.ends_word = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, rank in described["model"]["vocab"].items():
            if not self.special.fullmatch(token):
                ends = bool(suffix) and token.endswith(suffix)
                letters = token.removesuffix(suffix) if ends else token
                ranks[bytes(alphabet[c] for c in letters) + WORD_END.encode() * ends] = rank
                self.ends_word[rank] = ends
        if suffix:
            (split,) = (s["pattern"]["Regex"] for s in described["pre_tokenizer"]["pretokenizers"] if "pattern" in s)
            self.words = regex.compile(split)
        rule = f"[^{WORD_END}]*{WORD_END}" if suffix else BYTE_LEVEL_SPLIT
        self.merges = tiktoken.Encoding(path, pat_str=rule, mergeable_ranks=ranks, special_tokens={})
        self.max_fragments = max_fragments
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, for byte-level vocabularies."""
        encode, special = self.merges.encode_ordinary, self.special.search
        return [self._by_tokenizer([t])[0] if special(t) else array("I", encode(t)).tobytes() for t in texts]

    def encode_fragments(self, texts: list[list[str]]) -> list[bytes]:
        """The concatenated ids of each text's fragments, for vocabularies that mark word ends.

        Text repeats its words, so each distinct fragment is encoded once and kept;
        a full cache is emptied.
        """
        if len(self.known) > self.max_fragments:
            self.known.clear()
        new = set().union(*texts).difference(self.known)
        latin = [f for f in new if _LATIN.fullmatch(f) and not self.special.search(f)]
        self.known.update(zip(latin, self._merge_words(latin), strict=True))
        other = list(new.difference(latin))
        self.known.update(zip(other, self._by_tokenizer(other), strict=True))
        look_up = self.known.__getitem__
        return [b"".join(map(look_up, fragments)) for fragments in texts]

    def _by_tokenizer(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge_words(self, fragments: list[str]) -> list[bytes]:
        """All words in one call; the tokens that end a word tell them apart again."""
        words = [self.words.findall(f.lower()) for f in fragments]
        joined = "".join(w + WORD_END for found in words for w in found)
        ids = np.array(self.merges.encode_ordinary(joined), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])] * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)
