"""Words, shingles and hashes of many texts at once, with array arithmetic.

Arrow hands a task its texts as one run of UTF-8 bytes.  The functions here
find and hash the words of all of them together, so no Python loop runs
over words.  Words are the longest runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is worked on alone.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd multipliers of the rolling sums; their inverses undo a position's power.
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned 64-bit integers."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = [mix(np.arange(256, dtype=np.uint64), salt) for salt in (1, 2)]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, kept as long as asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * RUN_BYTES)
            self.up, self.down = np.full(size, self.base, dtype=np.uint64), np.full(size, self.inverse, dtype=np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into runs of rows with about ``run_bytes`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


@dataclass
class Words:
    """Words of a run of texts: byte positions, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(texts: Texts) -> Words:
    if not len(texts.data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    solid = ~_SPACE[texts.data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(solid))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def byte_sums(data: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose differences, times the second array at their start, hash any stretch of bytes."""
    up, down = _BYTE_POWERS.first(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[salt][data] * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(texts: Texts, words: Words, lower: bool = False, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z. Salts 0 and 1 are independent."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    sums, down = byte_sums(_LOWER[texts.data] if lower else texts.data, salt)
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def window_hashes(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of one text, and the index of each window's first word."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    up, down = _WORD_POWERS.first(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(hashes))
    at = np.flatnonzero(left >= width)
    return mix((sums[at + width] - sums[at]) * down[at]), at


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as sorted hashes and the first of each text.

    A-Z count as a-z.  A text of fewer than ``width`` words has its whole
    word sequence as its only shingle; one without words has none.
    """
    words = find_words(texts)
    hashes = word_hashes(texts, words, lower=True)
    grams, at = window_hashes(hashes, words, width)
    owner = words.text_of()[at] if len(at) else at
    counts = words.counts()
    for length in range(1, width):
        few = np.flatnonzero(counts == length)
        if len(few):
            whole, begin = window_hashes(hashes, words, length)
            keep = np.isin(begin, words.first[few])
            grams = np.concatenate([grams, mix(whole[keep], length)])
            owner = np.concatenate([owner, words.text_of()[begin[keep]]])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))
