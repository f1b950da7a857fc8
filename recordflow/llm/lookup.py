"""A hash table of whole numbers for numpy arrays of queries."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Finds where numbers stand in ``keys``, which must be sorted and distinct."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.shift = np.uint64(64 - max(8, len(keys).bit_length() + 3))
        slot = self._slot(self.keys)
        self.table = np.zeros(1 << int(np.uint64(64) - self.shift), np.int32)
        self.table[slot] = np.arange(len(keys))
        self.crowded = np.bincount(slot, minlength=len(self.table)) > 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted number, or -1."""
        if not len(self.keys):
            return np.full(len(wanted), -1)
        wanted = wanted.astype(np.uint64, copy=False)
        slot = self._slot(wanted)
        at = self.table[slot]
        wrong = np.flatnonzero(self.keys[at] != wanted)
        at[wrong] = -1
        wrong = wrong[self.crowded[slot[wrong]]]
        other = np.minimum(np.searchsorted(self.keys, wanted[wrong]), len(self.keys) - 1)
        at[wrong] = np.where(self.keys[other] == wanted[wrong], other, -1)
        return at
