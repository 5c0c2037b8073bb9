"""Word hashes of whole Arrow columns of text, computed with numpy without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLES: dict[str, np.ndarray] = {}
#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    if not cache or len(cache["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            cache[name] = np.multiply.accumulate(steps)
    return cache["up"], cache["down"]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of the column that hold about SLICE_BYTES of text each."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    row = 0
    while row < len(texts):
        done = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield row, end
        row = end


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin (one entry more than texts).

    A null text has no words. With `lower`, A-Z count as a-z. Equal words have
    equal hashes; different words differ but for a chance of about 2**-64.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0])
    ends = ends - ends[0]
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # where one text ends and another begins
    edge[ends] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:-1]
    first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(len(data), _TABLES)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first]), np.searchsorted(first, ends)


def range_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hash of the words from each place in `low` to that in `high`, which depends on their order."""
    up, down = _powers(len(hashes), _TABLES)
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)]))
    return mix((sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64))
