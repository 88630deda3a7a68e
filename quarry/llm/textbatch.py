"""Words, lines and windows of whole Arrow text batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so texts are
split and hashed without decoding them. Hashes are 64-bit polynomials over a
random value per byte; equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = (9, 10, 11, 12, 13, 32)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(_SPACES)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(1729).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_WINDOW_FACTOR = 0xD6E8FEB86659FD93
_PIECE = 1 << 20
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: hash, first and end byte, and each text's first word (with a final end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts())


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _PIECE + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order and any of their bits are near random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of at most ``limit`` bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text (with a final end) and the bytes of all of them; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return offsets - offsets[0], np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash each of the ascending, separate byte spans ``[start, end)``."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _PIECE, "right")))
        size = int(ends[j - 1] - at)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[at: at + size]] * _power_table(_FACTOR, size)[:size], out=sums[1:])
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * _power_table(_INVERSE, size)[s]
        i = j
    return out


def words(offsets: np.ndarray, data: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts; with ``lower``, A-Z count as a-z."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside[1:] & (edge | ~inside[:-1])
    stops = inside[:-1] & (edge | ~inside[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(span_hashes(data, starts, ends, lower), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries (windows may cross texts; see ``within``)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    done, size = None, 0
    block, width = hashes, 1
    while True:
        if n & width:
            if done is None:
                done, size = block, width
            else:  # the part so far, followed by one more block
                keep = len(done) - width
                done = done[:keep] * np.uint64(pow(_WINDOW_FACTOR, width, 2**64)) + block[size: size + keep]
                size += width
        if size == n:
            return done
        keep = len(block) - width
        block = block[:keep] * np.uint64(pow(_WINDOW_FACTOR, width, 2**64)) + block[width:]
        width *= 2


def within(rows: np.ndarray, n: int) -> np.ndarray:
    """For every window of ``n`` entries, whether it lies in one text."""
    if len(rows) < n:
        return np.zeros(0, dtype=bool)
    return rows[: len(rows) - n + 1] == rows[n - 1:]


def covered(window_starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mark the entries that lie in any of the ``n``-entry windows starting at the given places."""
    sums = np.cumsum(np.bincount(window_starts, minlength=size)[:size])
    sums[n:] -= sums[:-n].copy()
    return sums > 0


def per_row(amounts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``amounts`` over each ``[offsets[i], offsets[i + 1])``."""
    sums = np.zeros(len(amounts) + 1, dtype=np.int64)
    np.cumsum(amounts, out=sums[1:])
    return np.diff(sums[offsets])


def per_row_float(amounts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``per_row`` for fractions, summed in double precision."""
    sums = np.zeros(len(amounts) + 1)
    np.cumsum(amounts, dtype=np.float64, out=sums[1:])
    return np.diff(sums[offsets])
