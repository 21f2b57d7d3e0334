"""Vectorised hashing of the words of whole texts, for operators that compare word sequences.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return. Texts arrive as Arrow string columns and stay byte
buffers: no Python string is made per word. Every hash has 64 bits and depends
only on the bytes of the word, so it is equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Texts hashed at a time, so that the number of a text fits in 16 bits.
SLICE_ROWS = 1 << 16

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.zeros(256, bool)
_NO_LETTER[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Powers:
    """Powers of one odd base modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = _U(pow(int(self.base), len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


@dataclass
class Words:
    """The words of several texts, text after text."""

    data: np.ndarray  #: UTF-8 bytes of all texts
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: first word of each text, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Find and hash the words of every text.

    `lower` folds A-Z to a-z first; with `letters`, ASCII punctuation separates words as space does.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~(_NO_LETTER if letters else _SEPARATOR)[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= edge[1:n] | ~inside[:-1]
    closes[:-1] &= edge[1:n] | ~inside[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP.upto(n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _DOWN.upto(max(n, 1))[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` consecutive words from each word on; the last `length - 1` have none."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of the text column and SLICE_ROWS rows at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1))
            yield batch.slice(at, to - at)
            at = to
