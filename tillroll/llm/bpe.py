"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A word's encoding is the only token sequence in which every two neighbours are
*compatible*: merging the pair's bytes by the vocabulary's rules gives the pair again.
So each prefix of a word has exactly one possible last token. An automaton lists the
tokens that end at each position, the compatibility test picks the one that may follow
the prefix before it, and back-pointers from the whole word give the ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.staging import bound_batches

#: How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that stands inside or at the end of a run of white space.
_INNER_SPACE = regex.compile(r"\s (?:\s|$)", regex.V0)

#: Encoded pieces that one Python worker remembers, and the most characters of one: some 100 MB in all.
REMEMBERED, LONGEST = 250_000, 64


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = _byte_letters()
        raw = lambda text: bytes(letters[c] for c in text)
        self.ids = {raw(token): i for token, i in data["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()


class _Remembered(dict):
    """Computes a missing value once; starts afresh when ``limit`` values are held.

    Long keys, such as text without spaces, hardly come again and aren't kept.
    """

    def __init__(self, compute: Callable, limit: int = REMEMBERED):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PrefixEncoder:
    """Encodes one word at a time by the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks, self.tokens = vocabulary.ranks, vocabulary.bytes
        self.endings = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), i))
        self.endings.make_automaton()
        #: For each token, whether the tokens tried after it so far may follow it.
        self.follows: list[dict[int, bool]] = [{} for _ in self.tokens]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens by rank gives the same two tokens."""
        pair = [self.tokens[left], self.tokens[right]]
        parts = [bytes([b]) for b in b"".join(pair)]
        while len(parts) > 1:
            ranks = [self.ranks.get(p, len(self.ranks)) for p in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        found = self.follows[left][right] = parts == pair
        return found

    def __call__(self, word: bytes) -> list[int]:
        last, start = [0] * (len(word) + 1), [0] * (len(word) + 1)
        follows, settled = self.follows, -1
        # the automaton reports the tokens ending at a position one after another
        for end, (size, token) in self.endings.iter(word.decode("latin-1")):
            if end == settled:
                continue
            begin = end + 1 - size
            if begin:
                before = last[begin]
                fits = follows[before].get(token)
                if fits is None:
                    fits = self._may_follow(before, token)
                if not fits:
                    continue
            settled = end
            last[end + 1], start[end + 1] = token, begin
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = start[end]
        ids.reverse()
        return ids


def merging_encoder(vocabulary: Vocabulary) -> Callable[[bytes], list[int]]:
    """The tiktoken library's encoder for the same vocabulary, for the same ids."""
    import tiktoken

    encoding = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary.ids, special_tokens={})
    return lambda word: encoding.encode_ordinary(word.decode())


class TextEncoder:
    """Turns whole texts into ids, remembering the pieces between spaces.

    A text is cut before every single space, where the splitting rule always cuts too;
    texts with spaces inside runs of white space are split by the rule itself.
    """

    def __init__(self, path: str, encoder: Callable[[Vocabulary], Callable] = PrefixEncoder):
        self.vocabulary = Vocabulary(path)
        word_ids = encoder(self.vocabulary)
        self.word = _Remembered(lambda w: array("I", word_ids(w.encode())).tobytes())
        self.piece = _Remembered(self._split)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _split(self, piece: str) -> bytes:
        words = SPLIT.findall(piece)
        return self.word[piece] if len(words) == 1 else b"".join([self.word[w] for w in words])

    def _ordinary(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return self.piece[first] + b"".join([self.piece[" " + p] for p in rest])

    def __call__(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; special tokens keep their own id."""
        if not text:
            return b""
        if not self.special or not self.special.search(text):
            return self._ordinary(text)
        parts = self.special.split(text)
        ids = self.vocabulary.special
        return b"".join(
            np.array([ids[p]], "<u4").tobytes() if i % 2 else self._ordinary(p) for i, p in enumerate(parts) if p
        )


@lru_cache(maxsize=2)
def _text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a whole text as ``array<int>``; empty for a null or empty text.

    ``path`` names a byte-level BPE file that every executor can read.
    """

    bound_batches()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _text_encoder(path or tokenizer_file())
        for batch in batches:
            found = [encoder(text.as_py()) for text in batch]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            values = np.frombuffer(b"".join(found), "<i4")
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """Text of token ids, special tokens included; invalid bytes become U+FFFD.

    Null ids give a null text. An id outside the vocabulary is an error.
    """

    bound_batches()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _vocabulary(path or tokenizer_file()).bytes.__getitem__
        for batch in batches:
            ends, values = batch.offsets.to_pylist(), batch.values.to_numpy(zero_copy_only=False)
            yield pa.array(
                [
                    b"".join(map(token, values[a:b].tolist())).decode("utf-8", "replace") if there else None
                    for a, b, there in zip(ends, ends[1:], batch.is_valid().to_pylist())
                ],
                pa.string(),
            )

    return text(ids)
