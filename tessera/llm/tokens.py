"""Words of Arrow text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A to Z lower-cased. Its hash is a polynomial of
random byte values modulo 2**64, so one running sum over a batch gives the hash
of every word at once. Two different words share a hash with a chance of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the next batch."""
    have = _powers.get(name)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[name] = have
    return have[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all of its bits (a one-to-one map)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z lower-cased."""
    return _LOWER[data]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``limit`` bytes: first row, bytes, and the texts' offsets in them.

    Null texts are empty. A text longer than the limit makes a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in a slice, and the first word of each text (one more at the end)."""
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    solid = ~_GAP[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    first[edge] = solid[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = solid[edge]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * _power("up", _BASE, size), out=total[1:])
    h = (total[end] - total[start]) * _power("down", pow(_BASE, -1, 2**64), size)[start]
    return mix(h), start, end, np.searchsorted(start, offsets)
