"""Words, spans and rolling hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. All
functions take the texts of one Arrow batch and treat nulls as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BARE = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in LOWER], np.uint8)

_BLOCK = 1 << 17
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**64, (2, 256), np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WORD_BASES = (0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, base, np.uint64)])


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


_POWERS = {b: _powers(b) for b in (*_BASES, *_WORD_BASES, *map(_inverse, (*_BASES, *_WORD_BASES)))}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(values, starts: np.ndarray, ends: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hashes of the spans ``starts[i]:ends[i]`` (both ascending) of a sequence.

    ``values(lo, hi)`` gives the sequence's 64-bit values. Works block by
    block, so that memory does not follow the length of the sequence.
    """
    up, down = _POWERS[base], _POWERS[_inverse(base)]
    head, tail, unscale = (np.zeros(len(starts), np.uint64) for _ in range(3))
    total, scale, rescale = np.uint64(0), np.uint64(1), np.uint64(1)
    with np.errstate(over="ignore"):
        for lo in range(0, size, _BLOCK):
            part = values(lo, min(lo + _BLOCK, size))
            sums = np.empty(len(part) + 1, np.uint64)
            sums[0] = total
            np.cumsum(part * (up[: len(part)] * scale), out=sums[1:])
            sums[1:] += total
            a, b = np.searchsorted(starts, (lo, lo + len(part)))
            head[a:b] = sums[starts[a:b] - lo]
            unscale[a:b] = down[starts[a:b] - lo] * rescale
            a, b = np.searchsorted(ends, (lo + 1, lo + len(part) + 1))
            tail[a:b] = sums[ends[a:b] - lo]
            total, scale, rescale = sums[-1], scale * up[_BLOCK], rescale * down[_BLOCK]
        return mix((tail - head) * unscale)


@dataclass
class Texts:
    """The texts of one batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``,
    its words are ``starts[j]:ends[j]`` for j in ``words[i]:words[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.words))

    def hashes(self, which: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``which`` picks one of two independent hashes."""
        return self.hash_spans(self.starts, self.ends, which)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
        """Hashes of byte spans, whose starts and whose ends both ascend."""
        table = _BYTE_VALUES[which]
        return _span_hashes(
            lambda lo, hi: table[self.data[lo:hi]], starts, ends, len(self.data), _BASES[which]
        )

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words that lies inside one text."""
        first = np.arange(len(self.starts))
        return first[first + size <= np.repeat(self.words[1:], np.diff(self.words))]

    def sums(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return count_between(marked, self.offsets)


def count_between(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks lie in each ``bounds[i]:bounds[i + 1]``."""
    at = np.flatnonzero(marked)
    return np.diff(np.searchsorted(at, bounds))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` word hashes that starts at ``first`` (ascending)."""
    return _span_hashes(
        lambda lo, hi: hashes[lo:hi], first, first + size, len(hashes), _WORD_BASES[which]
    )


def read_texts(column: pa.Array, fold: np.ndarray | None = None) -> Texts:
    """Split a text column into words, after replacing bytes by a table.

    ``LOWER`` lower-cases A-Z; ``BARE`` also blanks ASCII punctuation.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold is not None:
        data = fold[data]
    solid = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = solid.copy(), solid.copy()
    if len(data):
        first[1:] &= ~solid[:-1] | cut[1:-1]
        last[:-1] &= ~solid[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    return Texts(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; no row is split or dropped."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        group = np.cumsum(sizes) // limit
        for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                yield batch.slice(part[0], len(part))
