"""Minimal perfect hashing of 128-bit keys, as flat numpy arrays.

Every key gets a place of its own from 0 to the number of keys less one, at a
cost of about four bits a key. Keys that were not built in get an arbitrary
place or none, so the caller keeps a fingerprint at each place and compares it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartwheel.llm.text import mix

#: Places offered for each key that still needs one; more places cost memory and save levels.
PLACES_PER_KEY = 2
_STEP = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The place that a level offers to each key; keys that differ in either half part sooner or later."""
    salt = np.uint64((level + 1) * _STEP & (1 << 64) - 1)
    return (mix(keys[:, 0] + mix(keys[:, 1] + salt)) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Levels of bits; ``ranks`` counts the set bits up to each one."""

    sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(sizes: np.ndarray, packed: np.ndarray) -> "PerfectHash":
        """From the stored form: the size of each level, and all bits packed into bytes."""
        bits = np.unpackbits(packed, count=int(sizes.sum())).astype(bool)
        return PerfectHash(sizes, bits, np.cumsum(bits, dtype=np.int32) - 1)

    @staticmethod
    def build(keys: np.ndarray) -> "PerfectHash":
        """For distinct ``keys``: rows of two unsigned 64-bit halves.

        A key that has a place of a level to itself takes it; the others try
        the next level.
        """
        sizes, levels = [], []
        while len(keys):
            size = PLACES_PER_KEY * len(keys)
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            keys = keys[~alone[slots]]
            sizes.append(size)
            levels.append(alone)
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        return PerfectHash.of(np.array(sizes, np.int64), np.packbits(bits))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 for some keys that were not built in."""
        places = np.full(len(keys), -1, np.int64)
        waiting, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = base + _slots(keys[waiting], level, size)
            settled = self.bits[slots]
            places[waiting[settled]] = self.ranks[slots[settled]]
            waiting, base = waiting[~settled], base + size
        return places
