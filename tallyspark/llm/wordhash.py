"""64-bit hashes of words, computed for many texts at once with numpy.

A word is a run of bytes other than ASCII white space. The hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OTHER_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)  # for a second hash
STEP = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits of the result, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    out = np.full(max(1, count), STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of a binary column; null texts are empty."""
    column = column.fill_null(b"")
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield start, raw[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_hashes(
    raw: np.ndarray, offsets: np.ndarray, lower: bool = False, byte_values: np.ndarray = BYTE_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes in order, and where each text's words begin among them (texts + 1)."""
    solid = ~IS_SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(raw)]
    first[edges] = solid[edges]
    places = np.flatnonzero(solid)
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    heads = np.flatnonzero(first[places])
    sizes = np.diff(np.append(heads, len(places)))
    inside = np.arange(len(places)) - np.repeat(heads, sizes)
    values = byte_values[LOWERED[raw[places]] if lower else raw[places]] * powers(int(sizes.max()))[inside]
    return mix(np.add.reduceat(values, heads) ^ sizes.astype(np.uint64)), bounds


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` successive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # Runs of 1, 2, 4 ... words, each from two of the size before, add up to the wanted length.
    total, done, part, size = np.zeros(len(words), np.uint64), 0, words, 1
    power = powers(length + 1)
    while True:
        if length & size:
            usable = len(part) - done
            total = total[:usable] + part[done:] * power[done]
            done += size
        if 2 * size > length:
            return mix(total[:count])
        part = part[:-size] + part[size:] * power[size]
        size *= 2
