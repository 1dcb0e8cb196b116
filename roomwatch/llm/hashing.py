"""64-bit hashes of every word of a batch of texts, computed with numpy.

Words are split at single bytes, which is exact for UTF-8 text as long as the
separators are ASCII.  A-Z hash like a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer text is hashed on its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
# ASCII characters other than letters and digits.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_hashes(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.

    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    values = np.where(gaps, np.uint64(0), _VALUES)
    hashes, counts = [], []
    for first, last in _chunks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if not len(part):
            counts.append(np.zeros(last - first, dtype=np.int64))
            continue
        inside = ~gaps[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = at[:-1][at[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        counts.append(np.diff(np.searchsorted(starts, at)))
        if len(starts):
            sums = np.add.reduceat(values[part] * _power_table(_BASE, len(part))[:len(part)], starts)
            hashes.append(mix(sums * _power_table(_BASE_INVERSE, len(part))[starts]))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), bounds.astype(np.int64)
