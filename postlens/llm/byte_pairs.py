"""Byte-level byte-pair encoding of whole texts by tree reduction, and decoding.

A long text is halved until its parts are short; parts are encoded on their own
and joined in pairs.  A join encodes anew only a window around the seam.  The
window grows on both sides up to a place where a letter or digit is followed by
a space or newline: the split pattern always cuts there, whatever stands around
it, so the tokens outside the window cannot change.  Decoding joins the bytes of
parts in the same tree.
"""

from __future__ import annotations

import base64
import io
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 8192
WINDOW = 64
_CUT = re.compile(r"(?<=[^\W_])[ \n]")


class BytePairs:
    """An encoder for the ranks of one vocabulary file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, io.BytesIO(ranks))}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.width = np.zeros(max(table.values()) + 1, np.int64)
        self.width[list(table.values())] = [len(token) for token in table]

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``, without special tokens."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, lo: int, hi: int) -> list[int]:
        if hi - lo <= LEAF:
            return self.encoding.encode_ordinary(text[lo:hi])
        middle = (lo + hi) // 2
        return self._join(text, lo, middle, hi, self._encode(text, lo, middle), self._encode(text, middle, hi))

    def _join(self, text: str, lo: int, middle: int, hi: int, left: list[int], right: list[int]) -> list[int]:
        start, size = lo, WINDOW
        while True:
            cuts = [m.start() for m in _CUT.finditer(text, max(lo, middle - size), middle)]
            if cuts or middle - size <= lo:
                start = cuts[0] if cuts else lo
                break
            size *= 2
        size = WINDOW
        while True:
            cut = _CUT.search(text, middle + 1, min(hi, middle + size))
            if cut or middle + size >= hi:
                end = cut.start() if cut else hi
                break
            size *= 2
        return [
            *left[:len(left) - self._tokens(reversed(left), text[start:middle])],
            *self.encoding.encode_ordinary(text[start:end]),
            *right[self._tokens(right, text[middle:end]):],
        ]

    def _tokens(self, ids: Iterator[int], text: str) -> int:
        """How many of ``ids`` make up ``text``."""
        left, n = len(text.encode()), 0
        for token in ids:
            if left <= 0:
                break
            left -= self.width[token]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= LEAF:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> BytePairs:
    return BytePairs(ranks, pattern)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "tokens",
                     pattern: str = PATTERN) -> DataFrame:
    """``docs`` with a struct column ``name``: token ``ids`` and the bytes ``decoded`` from them.

    ``ids`` holds unsigned 32-bit little-endian integers, four bytes a token.
    ``vocabulary`` is the path of a rank file, read once on the driver and sent
    to the executors.  A null text counts as empty and has no tokens.  A column
    called ``name`` is replaced.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value, pattern)
        ids, decoded = [], []
        for t in texts:
            tokens = encoder.encode(t.as_py() or "")
            ids.append(np.array(tokens, "<u4").tobytes())
            decoded.append(encoder.decode(tokens))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], names=["ids", "decoded"])

    return docs.withColumn(name, F.arrow_udf(encode, "ids binary, decoded binary")(text))
