"""Words of Arrow text columns and their 64-bit hashes, computed on whole batches.

Texts stay UTF-8 bytes in one buffer; no Python string is made per word.
A word is a maximal run of bytes of a given set, after A-Z became lower case.
Hashes depend on the word's bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text hashed at a time, and handed out at a time by ``text_slices``.
CHUNK = 1 << 20

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table of the bytes inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and letters, and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
_powers = (np.ones(1, dtype=U64), np.ones(1, dtype=U64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, CHUNK + 4096), base, dtype=U64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=U64))
        _powers = tuple(made)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """Word spans of several texts in one buffer; ``counts`` has the words of each text."""

    data: np.ndarray      # lower-cased bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, first: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``first`` bytes."""
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        return hash_spans(self.data, self.starts, ends)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def text_slices(column: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes of text: first row, end row, bytes, offsets."""
    data, offsets = text_buffer(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    inside = members[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)   # where a new text begins
    fresh[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(FOLD[data], starts, ends, counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans given in rising order of their starts."""
    out = np.empty(len(starts), dtype=U64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + CHUNK)))
        high = int(ends[i:j].max())
        power, inverse = _powers_up_to(high - low)
        sums = np.zeros(high - low + 1, dtype=U64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[:high - low], dtype=U64, out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * inverse[s]
        i = j
    return mix(out)


_PLACES = mix(np.arange(1, 65, dtype=U64)) | U64(1)


def gram_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words that start at each word index in ``first``."""
    total = np.full(len(first), length, dtype=U64)
    for j in range(length):
        total += hashes[first + j] * _PLACES[j]
    return mix(total)


def shingle_starts(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``length`` words inside one text, and their number per text."""
    each = np.maximum(counts - length + 1, 0)
    begin = np.cumsum(counts) - counts
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return np.repeat(begin, each) + within, each


def shingles(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and their number per text.

    A text of fewer words, but not none, gives its whole word sequence as one shingle.
    """
    first, each = shingle_starts(counts, length)
    values = gram_hashes(hashes, first, length)
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        begin = (np.cumsum(counts) - counts)[short]
        own = np.empty(len(short), dtype=U64)
        for n in range(1, length):
            of = counts[short] == n
            own[of] = gram_hashes(hashes, begin[of], n)
        values = np.insert(values, (np.cumsum(each) - each)[short], own)
        each = each.copy()
        each[short] = 1
    return values, each


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``long``."""
    return x.view(np.int64)
