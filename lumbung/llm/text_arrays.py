"""Texts as numpy arrays: word boundaries and hashes of many documents at once.

A block joins about a megabyte of documents, so that a handful of array operations
serve hundreds of them and memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# White space: tab to carriage return, and the blank.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes; a bijection."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# One well-spread 64-bit code for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


class SpanHashes:
    """Hashes of arbitrary spans of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length())
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all spans of `length` bytes, by start."""
        out = self._sums[length:] - self._sums[:-length]
        out *= self._inverses[: len(out)]
        return mix(out)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a text column; null reads as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges whose texts hold about `limit` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


class WordBlock:
    """Words of some texts: runs of bytes other than white space, A-Z in lower case.

    `document` numbers the text of each word, `hashes` names its content.
    """

    def __init__(self, texts: list[bytes]):
        self.size = len(texts)
        joined = b"\n".join(texts).lower() + b"\n"
        self.data = np.frombuffer(joined, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[self.data], prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_ends = np.cumsum(lengths + 1)
        self.document = np.searchsorted(self.text_ends, self.starts, side="right")
        self.hashes = SpanHashes(self.data)(self.starts, self.ends)

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every run of `words` words within one text."""
        count = len(self.hashes) - words + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(words):
            total = total * np.uint64(_BASE) + self.hashes[i : i + count]
        inside = self.document[:count] == self.document[words - 1 :]
        return mix(total[inside]), self.document[:count][inside]
