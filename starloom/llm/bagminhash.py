"""BagMinHash: signatures whose equal components estimate the weighted Jaccard similarity.

Every (element, weight) is a Poisson process of marked points over the element's
weight range. A signature component is the earliest point that carries its mark
and lies below the element's weight, over all elements of the multiset; two
multisets agree in a component with a probability equal to their weighted
Jaccard similarity.

The weight range is cut at 0, 1, 2, 4, 8, ... and each piece has a process of its
own whose rate is the piece's width, so an element of weight ``w`` needs about
``log2(w)`` processes instead of ``w``. The last piece may reach beyond the weight:
its points carry a place in the piece, and those above the weight are left out.
Points come in ascending order, so all processes stop as soon as every component
is filled: the work is about (elements + m log m), not elements times m.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.texts import mix

_STEP = np.uint64(0xD1B54A32D192ED03)


def signatures(elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, m: int = 128) -> np.ndarray:
    """``n_rows x m`` signature values; rows without elements keep infinity.

    ``elements`` hashes (equal elements have equal low 52 bits), ``rows`` their row, ``weights`` positive integers.
    """
    out = np.full((n_rows, m), np.inf)
    todo = np.ones(n_rows, bool)
    todo[rows] = False
    todo = ~todo
    total = np.bincount(rows, weights, n_rows)
    slack = 4.0
    while todo.any():
        limit = np.where(todo, (np.log(m) + slack) / np.maximum(total, 1), 0.0)
        chosen = todo[rows]
        _fill(out, elements[chosen], rows[chosen], weights[chosen], limit, m)
        todo &= np.isinf(out).any(axis=1)
        slack *= 3
    return out


def _fill(out: np.ndarray, elements: np.ndarray, rows: np.ndarray, weights: np.ndarray,
          limit: np.ndarray, m: int) -> None:
    """Lower the components of ``out`` to all points up to each row's time limit."""
    flat = out.reshape(-1)
    for piece in range(int(weights.max()).bit_length() + 1):
        low, width = (0, 1) if piece == 0 else (1 << piece - 1, 1 << piece - 1)
        here = weights > low
        if not here.any():
            break
        seed = mix((elements[here] << np.uint64(12)) ^ np.uint64(piece + 1))
        row, covered = rows[here], np.minimum(weights[here] - low, width) / width
        time, most = np.zeros(len(seed)), limit[row]
        while len(seed):
            seed = seed + _STEP
            draw = mix(seed)
            time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) / (m * width)
            alive = time <= most
            seed, row, covered, time, most, draw = (x[alive] for x in (seed, row, covered, time, most, draw))
            mark = mix(draw ^ _STEP)
            kept = (mark >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 < covered
            component = (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % m
            np.minimum.at(flat, row[kept] * m + component[kept], time[kept])


def band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key per band of ``rows_per_band`` components; equal bands have equal keys."""
    bands = signature.shape[1] // rows_per_band
    bits = np.ascontiguousarray(signature).view(np.uint64)
    out = np.tile(np.arange(bands, dtype=np.uint64) * _STEP, (len(signature), 1))
    for k in range(rows_per_band):
        out = mix(out ^ bits[:, k:bands * rows_per_band:rows_per_band])
    return out.view(np.int64)
