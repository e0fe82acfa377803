"""Words of whole Arrow text columns as numpy arrays.

Texts are cut into words and hashed a few hundred thousand bytes at a time, straight
from Arrow's buffers: no Python string exists per word. Word classes are sets of ASCII
bytes; every byte of a character beyond ASCII belongs to a word, so splitting bytes
gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = _ALNUM[128:] = True
_BLACK = np.ones(256, dtype=bool)
_BLACK[[9, 10, 11, 12, 13, 32]] = False
_LETTERS = _ALNUM.copy()
_LETTERS[48:58] = False
#: Bytes that end a phrase: . , ; : ! ? and line ends.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[10, 11, 12, 13, 33, 44, 46, 58, 59, 63]] = True
_PHRASE = ~BREAKS
_PHRASE[[9, 32]] = False
#: alnum: runs of ASCII letters and digits and of anything beyond ASCII; letters: the same
#: without digits; black: runs of anything but ASCII white space; phrase: runs of anything but
#: space, tab and what ends a phrase.
WORD_BYTES = {"alnum": _ALNUM, "letters": _LETTERS, "black": _BLACK, "phrase": _PHRASE}

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 20, 1 << int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each pair, from prefix sums of a polynomial."""
    power, inverse = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


@dataclass
class Words:
    """Words of consecutive texts: byte range, row and hash of each, and where rows begin."""

    data: np.ndarray  #: lower-cased bytes of the texts
    offsets: np.ndarray  #: byte offset of each text, one more than there are texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: index of each text's first word, one more than there are texts

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.start, self.end)

    def texts(self) -> pa.Array:
        """Every word as a string, in order."""
        size = self.end - self.start
        ends = np.cumsum(size)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        letters = self.data[np.repeat(self.start - (ends - size), size) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(letters))

    def text(self, word: int, count: int) -> list[bytes]:
        return [self.data[self.start[i] : self.end[i]].tobytes() for i in range(word, word + count)]


def cut_words(raw: np.ndarray, offsets: np.ndarray, kind: str) -> Words:
    """The words of texts that lie one after another in ``raw``."""
    data = LOWER[raw]
    inside = WORD_BYTES[kind][data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows that hold about ``max_bytes``.

    A longer text makes a chunk of its own. NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + rows + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1)
        hi = min(hi, rows)
        yield lo, hi, raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[i]:first[i + 1]] for each i, 0 for empty ranges."""
    sums = np.zeros(len(values) + 1, dtype=np.result_type(values.dtype, np.int64) if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
