"""Words and word sequences of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. An Arrow string column is one buffer of bytes, so the
words of a whole slice of rows are found and hashed with a few array operations
instead of a loop over texts.

Hashes are 64-bit: a random odd number per byte value, a polynomial over the
bytes of a word, and a final mix. Sequences of words get a polynomial over
their words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE, STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Texts are worked through in slices of about this many bytes, which bounds the arrays.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        have = np.cumprod(table)
        if len(have) <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


@dataclass
class Words:
    """The words of a slice of rows.

    ``first[r] .. first[r + 1]`` are the words of row ``r`` of the slice;
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    row_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(BASE, n), out=sums[1:])
    inverse = pow(BASE, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, n + 1)[starts])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text stands alone."""
    ends = _offsets(texts)
    row, n = 0, len(texts)
    while row < n:
        stop = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        stop = min(n, max(stop, row + 1))
        yield row, stop
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins and the last one ends."""
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a column of texts; a null text has none. ``lower`` turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text that ends in a word meets the next text without a space between them.
    seams = offsets[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    begins[seams] = stops[seams] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops), np.searchsorted(starts, offsets), np.diff(offsets))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each word on; the last ``n - 1`` have none."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    have, size, done, out = words, 1, 0, None
    while True:  # doubling: the binary digits of n say which lengths to join
        if n & size:
            if out is None:
                out = have
            else:
                k = len(have) - done
                out = out[:k] * np.uint64(pow(STEP, size, 1 << 64)) + have[done:]
            done += size
        if done == n:
            return mix(out[: len(words) - n + 1])
        have = have[:-size] * np.uint64(pow(STEP, size, 1 << 64)) + have[size:]
        size *= 2


def whole_sequences(counts: np.ndarray, n: int) -> np.ndarray:
    """Which starts of ``sequence_hashes`` have all ``n`` words in one row."""
    total = int(counts.sum())
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)
    return left[: max(0, total - n + 1)] >= n


def shingles(texts: pa.Array, n: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct ``n``-word sequences of each text, sorted.

    A text of fewer words gives its whole sequence as one; a text without words
    gives none.
    """
    words = split_words(texts, lower)
    hashes, counts, rows = words.hashes(), words.counts, words.rows
    full = sequence_hashes(hashes, n)
    keep = whole_sequences(counts, n)
    row, value = rows[: len(full)][keep], full[keep]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for i in range(n - 1):
            has = counts[short] > i
            at = words.first[short[has]] + i
            whole[has] = mix(whole[has] * np.uint64(STEP) + hashes[at] + np.uint64(i + 1))
        row, value = np.concatenate([row, short]), np.concatenate([value, whole])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def minhash_functions(samples: int, seed: int) -> list[tuple[np.uint32, np.uint32]]:
    """``samples`` functions that reorder 32-bit numbers: an odd factor and a summand each."""
    drawn = np.random.default_rng(seed).integers(0, 1 << 32, (samples, 2), dtype=np.uint64).astype(np.uint32)
    return [(factor | np.uint32(1), summand) for factor, summand in drawn]


def reordered(values: np.ndarray, function: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """One MinHash function over 32-bit values; the least result of a set is its sample."""
    out = values * function[0]
    out += function[1]
    return out


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffer = texts.buffers()[1]
    if not len(texts) or buffer is None:
        return np.zeros(len(texts) + 1, dtype=np.int64)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(buffer, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
