"""Texts in parts that no token spans, so that each distinct part is tokenised once.

Where no token of a vocabulary can reach across, a text may be cut and the
tokens of its parts joined.  Words repeat, so each task remembers the parts it
has met.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from recordflow.llm.texts import hash_ranges


def cut(first: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each part, and the text that it is from.  Empty texts have none.

    ``first`` marks the bytes where a part begins, besides those where a text does.
    """
    first = first.copy()
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(first)) if len(start) else start
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions ``start[k] .. start[k] + length[k]`` of all ``k`` in a row."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class Memory:
    """Token ids of the distinct parts met so far, at most ``most`` of them.

    ``encode`` takes the bytes of new parts with their starts and ends, and
    returns the number of ids of each and all ids in a row.  A full memory is
    emptied; that costs time and changes no result.
    """

    def __init__(self, encode: Callable, most: int = 2 << 20):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each part and the ids of all parts in a row."""
        distinct, sample, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        if len(self.hash) > self.most:
            self.forget()
        at = np.searchsorted(self.hash, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hash)
        new[inside] = self.hash[at[inside]] != distinct[inside]
        if new.any():
            length, ids = self.encode(data, start[sample[new]], end[sample[new]])
            order = np.argsort(merged := np.concatenate([self.hash, distinct[new]]))
            begin = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.hash, self.start, self.length = merged[order], begin[order], np.concatenate([self.length, length])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.hash, distinct)
        own = at[which]
        return self.length[own], self.ids[ragged(self.start[own], self.length[own])]
