"""Hashes of the words of many texts at once, with numpy on Arrow's text buffers.

Words are runs of anything but ASCII white space; A-Z count as a-z.  All words of a
batch are hashed together: no Python object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in runs of about this many bytes, which bounds the memory used.
RUN_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# a fixed odd 64-bit number for each byte; upper-case letters share that of the lower case
_VALUES = (np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
           + np.uint64(1))[_LOWER]
_RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: ``hashes``, and where they start and end in the bytes.
    Those of text ``i`` are the range ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def endings(self, data: np.ndarray) -> np.ndarray:
        """The last two bytes of each word as a number."""
        last = _LOWER[data[self.ends - 1]]
        before = _LOWER[data[np.maximum(self.ends - 2, 0)]]
        return last * 256 + np.where(self.ends - self.starts > 1, before, 0)


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into runs: (index of the first text, byte offsets, bytes). Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def hash_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Hash the words of one run of texts, as :func:`runs` gives it."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    # differences of one running sum give the sum over each word, times a power of its place
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_RADIX, len(data))[:-1], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
