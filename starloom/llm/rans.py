"""Static range asymmetric numeral system (rANS) coding of token ids with numpy.

A frequency table gives every symbol a share of ``2**PRECISION`` slots. A block
of symbols is laid out in rows of ``LANES``; every lane has a state of its own, so
a row is coded with a handful of array operations. Lanes push and pull their
overflow words on one shared stream. Every ``ROWS_PER_CHECKPOINT`` rows the
states and the stream position are kept, so decoding can start there.
"""

from __future__ import annotations

import zlib

import numpy as np

PRECISION = 20
LANES = 1_024
ROWS_PER_CHECKPOINT = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << PRECISION) - 1)
_BITS = np.uint64(PRECISION)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Slots per symbol: proportional to ``counts``, at least one for every symbol that occurs, 2**PRECISION in all."""
    slots, total = 1 << PRECISION, int(counts.sum())
    used = np.flatnonzero(counts)
    if len(used) > slots:
        raise ValueError(f"{len(used)} symbols do not fit {slots} slots")
    out = np.zeros(len(counts), np.int64)
    if total:
        out[used] = np.maximum(1, counts[used] * (slots - len(used)) // total)
        out[used[np.argmax(counts[used])]] += slots - out.sum()
    return out


def encode(symbols: np.ndarray, table: np.ndarray) -> dict:
    """One block: ``n``, ``states`` (of every checkpoint), ``at`` (their stream positions), ``words``, ``crc``."""
    lanes = min(LANES, max(1, len(symbols)))
    rows = -(-len(symbols) // lanes)
    filler = int(table.argmax())
    padded = np.full(rows * lanes, filler, np.int64)
    padded[:len(symbols)] = symbols
    starts = (np.cumsum(table) - table).astype(np.uint64)
    freq = table.astype(np.uint64)
    state = np.full(lanes, _LOW)
    words, states, at, written = [], [], [], 0
    for row in range(rows - 1, -1, -1):
        s = padded[row * lanes:(row + 1) * lanes]
        f = freq[s]
        full = state >= (f << np.uint64(63 - PRECISION))
        if full.any():
            # Lanes are decoded in ascending order from the stream's end backwards.
            out = (state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)[::-1]
            words.append(out)
            written += len(out)
            state[full] >>= _WORD
        quotient = state // f
        state = (quotient << _BITS) + (state - quotient * f) + starts[s]
        if row % ROWS_PER_CHECKPOINT == 0:
            states.append(state.copy())
            at.append(written)
    stream = np.concatenate(words)[::-1] if words else np.empty(0, np.uint32)
    return {"n": len(symbols), "states": np.concatenate(states[::-1]) if states else np.empty(0, np.uint64),
            "at": written - np.array(at[::-1], np.int64), "words": stream,
            "crc": zlib.crc32(np.ascontiguousarray(symbols, "<u4"))}


class Decoder:
    """Decodes the blocks that share one frequency table."""

    def __init__(self, table: np.ndarray):
        self.freq = table.astype(np.uint64)
        self.starts = (np.cumsum(table) - table).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.int32), table)

    def decode(self, block: dict, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
        """The block's symbols from ``checkpoint`` on, for that many checkpoints; a whole block is checked by its sum."""
        n = block["n"]
        if not n:
            return np.empty(0, np.uint32)
        lanes = min(LANES, n)
        rows = -(-n // lanes)
        last = len(block["at"]) if checkpoints is None else checkpoint + checkpoints
        first, end = checkpoint * ROWS_PER_CHECKPOINT, min(rows, last * ROWS_PER_CHECKPOINT)
        state = block["states"][checkpoint * lanes:(checkpoint + 1) * lanes].copy()
        at, words = int(block["at"][checkpoint]), block["words"]
        out = np.empty((end - first, lanes), np.uint32)
        for row in range(end - first):
            slot = state & _MASK
            s = self.symbol[slot.astype(np.int64)]
            out[row] = s
            state = self.freq[s] * (state >> _BITS) + slot - self.starts[s]
            empty = state < _LOW
            count = int(np.count_nonzero(empty))
            if count:
                state[empty] = (state[empty] << _WORD) | words[at:at + count]
                at += count
        out = out.reshape(-1)[:n - first * lanes]
        if checkpoint == 0 and end == rows and zlib.crc32(np.ascontiguousarray(out, "<u4")) != block["crc"]:
            raise ValueError("a block of token ids does not match its checksum")
        return out
