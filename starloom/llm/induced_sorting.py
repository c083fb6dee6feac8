"""Induced sorting of suffixes with their common prefixes, for many small groups at once.

In each group, strings are compared around one anchor that they share. The
suffixes that start at the anchors come sorted, by Spark's external sorter. All
suffixes that start further left are induced from them, one byte at a time: in
the order of (the byte before, the rank so far), and the common prefix of two
neighbours is one more than the least common prefix between their old ranks.
"""

from __future__ import annotations

import numpy as np

NEVER = -1_000_000


def repeated_strings(group: np.ndarray, right: np.ndarray, right_size: np.ndarray, left: np.ndarray,
                     left_size: np.ndarray, length: int) -> np.ndarray:
    """``rows x offsets``: whether the string of ``length`` bytes that starts so many bytes before a row's anchor
    also starts at another row of its group.

    ``group`` is ascending and ``right``, the bytes from the anchor on, ascends
    within a group; ``left`` holds the bytes before the anchor, the nearest first.
    Bytes beyond a row's sizes belong to no string.
    """
    n, offsets = len(group), left.shape[1] + 1
    found = np.zeros((n, offsets), bool)
    prefix = np.full(n + 1, NEVER)  # of each row with the one before it
    if n > 1:
        same = right[1:] == right[:-1]
        alike = np.where(same.all(axis=1), right.shape[1], same.argmin(axis=1))
        alike = np.minimum(alike, np.minimum(right_size[1:], right_size[:-1]))
        prefix[1:-1] = np.where(group[1:] == group[:-1], alike, NEVER)
    rows = np.arange(n)
    for offset in range(offsets):
        best = np.maximum(prefix[:-1], prefix[1:])
        found[rows, offset] = best >= length
        # A common prefix grows by at most one byte a step: rows that cannot reach the length any more drop out.
        stay = np.flatnonzero((left_size[rows] > offset) & (best + left_size[rows] - offset >= length))
        if not len(stay):
            break
        key = group[rows[stay]] * 256 + left[rows[stay], offset]
        order = np.argsort(key, kind="stable")
        key, old = key[order], stay[order]
        pairs = np.stack([old[:-1] + 1, old[1:] + 1], 1)
        joined = key[1:] == key[:-1]
        after = np.full(len(old) + 1, NEVER)
        if joined.any():
            after[1:-1][joined] = 1 + np.minimum.reduceat(prefix, pairs[joined].ravel())[::2]
        rows, prefix = rows[old], after
    return found
