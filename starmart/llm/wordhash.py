"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time, so that memory doesn't follow the size of a batch; one text is never cut.
SLICE_BYTES = 4 << 20
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def byte_table(separators: list[int], lower: bool = True) -> np.ndarray:
    """What each byte stands for: 0 for a separator, otherwise itself, with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[separators] = 0
    return table


SPACES = [0x20, *range(0x09, 0x0E)]
#: Separators that leave ASCII letters, digits and everything beyond ASCII.
PUNCTUATION = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``SLICE_BYTES``: first and last row, their bytes, and where each text starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of several texts: hashes in order, and the first word of each text (one more at the end)."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of k words from each word on, and whether all k lie in its text."""
        n = len(self.hashes)
        h = self.hashes.copy()
        for j in range(1, min(k, n)):
            h[:n - j] = h[:n - j] * BASE + self.hashes[j:]
        left = np.repeat(self.first[1:], self.counts) - np.arange(n)
        return mixed(h), left >= k


def word_bounds(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of non-zero codes; runs end where a text ends."""
    inside = np.zeros(len(codes) + 1, bool)
    inside[:-1] = codes != 0
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(codes)]
    starts, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    starts[1:] &= ~inside[:-2]
    starts[cuts] = inside[cuts]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Equal words have equal hashes wherever they stand."""
    codes = table[data]
    starts, ends = word_bounds(codes, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    lengths = ends - starts
    codes = codes[codes != 0]
    begin = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(begin, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    sums = np.add.reduceat(codes.astype(np.uint64) * powers[place], begin)
    return Words(mixed(sums + lengths.astype(np.uint64)), first)
