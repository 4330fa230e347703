"""Vectorised hashing of words and shingles over the bytes of an Arrow text column.

A text column of an Arrow batch is one run of UTF-8 bytes with an offset per
row. The functions here work on that run with numpy, so that no Python object
is made per word. Hashes are 64 bits wide and depend on the bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # bytes of text handled at once; temporary arrays take about ten times as much

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` (kept, and grown when needed)."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row in them (one more than rows); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``most`` bytes of text each."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more than rows).

    A word is a run of bytes other than the space and the ASCII control white space (tab to carriage return).
    """
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(~gap[:-1] & (edge[:-1] | np.concatenate(([True], gap[:-2])) if len(data) else edge[:-1]))
    ends = np.flatnonzero(~gap[:-1] & (edge[1:] | gap[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a row, and each run's row.

    A row with fewer words has its whole sequence as its only run; a row without words has none.
    """
    counts = np.diff(first)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - size + 1)
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums += words[k : k + n] * factors[k]
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = rows[:n] == rows[size - 1 : size - 1 + n]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = np.array([(words[first[r] : first[r + 1]] * factors[: counts[r]]).sum(dtype=np.uint64) + np.uint64(counts[r]) for r in short], np.uint64)
    return mix(np.concatenate((sums[whole], few))), np.concatenate((rows[:n][whole], short))


def distinct_by_row(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes, ascending, and the index of each row's first (one more than rows)."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(n_rows + 1))
