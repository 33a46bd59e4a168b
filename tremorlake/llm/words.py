"""Vectorised word and word-window hashing over Arrow string columns.

Python-side operators share these helpers. Texts are handled as raw UTF-8 bytes in numpy, part
of a megabyte at a time, so memory stays bounded however many or long the texts of a batch are, and
no Python object is made per word. Hashes are 64 bits wide and equal in every process.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so every power of it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that similar inputs give unrelated outputs (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between ASCII white space, and words of letters, digits and everything beyond ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[10] = False


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Chunk:
    """Consecutive texts of a column: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray     # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in data, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk in order: text index, byte range, hash, and word count per text."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


def free_memory() -> None:
    """Gives memory that is no longer used back to the machine, since Python workers live on between
    tasks and would keep it. The C library's own pool is included where it can be told to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def chunks(texts: pa.Array, lower: bool = False, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a string column into runs of whole texts of about ``max_bytes``; null is empty.
    ``lower`` turns A-Z into a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1
        j = min(max(j, i + 1), len(texts))
        part = data[offsets[i]:offsets[j]]
        yield Chunk(i, LOWER[part] if lower else part, offsets[i:j + 1] - offsets[i])
        i = j
    free_memory()


def find_words(chunk: Chunk, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` inside each text, with their hashes."""
    data, offsets = chunk.data, chunk.offsets
    inside = word_bytes[data]
    joined = np.zeros(len(data) + 1, dtype=bool)  # byte i continues the word of byte i - 1
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(np.repeat(np.arange(chunk.rows), counts), start, end, hashes, counts)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word, and hash, of every window of ``size`` words in one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k:k + n]
    return first, mix(total[first])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct shingle, ordered by text and hash. A text with
    fewer words than ``size``, but not none, has its whole word sequence as its one shingle."""
    first, hashes = window_hashes(words, size)
    docs = [words.doc[first]]
    found = [hashes]
    starts = np.concatenate([[0], np.cumsum(words.counts)])[:-1]
    for short in range(1, size):
        rows = np.flatnonzero(words.counts == short)
        if len(rows):
            total = np.full(len(rows), short, dtype=np.uint64)
            for k in range(short):
                total = total * np.uint64(_BASE) + words.hash[starts[rows] + k]
            docs.append(rows)
            found.append(mix(total))
    doc, h = np.concatenate(docs), np.concatenate(found)
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], h[new]
