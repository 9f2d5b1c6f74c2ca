"""A static range asymmetric numeral system (rANS) for token ids, computed on many interleaved lanes at once.

Token t of a block belongs to lane t % LANES.  All lanes share one frequency table and one stream of 32-bit words.
Checkpoints hold the lanes' states and the place in the stream after every CHECKPOINT_STEPS tokens of each lane, so
that any part of a block can be decoded without what stands before it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 128
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies of ids, which sum to 2 ** bits."""

    ids: np.ndarray
    frequencies: np.ndarray
    bits: int

    @staticmethod
    def of(ids: np.ndarray) -> Table:
        """The table that fits these ids: each occurring id has at least one share."""
        values, counts = np.unique(ids, return_counts=True)
        bits = max(16, int(len(values)).bit_length() + 2)
        spare = (1 << bits) - len(values)
        shares = 1 + np.floor(counts * (spare / max(1, counts.sum()))).astype(np.int64)
        if len(values):
            shares[counts.argmax()] += (1 << bits) - shares.sum()
        return Table(values.astype("<u4"), shares.astype("<u4"), bits)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.diff(self.ids, prepend=np.uint32(0)).astype("<u4").tobytes() + self.frequencies.tobytes(), 1)

    @staticmethod
    def from_bytes(raw: bytes) -> Table:
        deltas, shares = np.frombuffer(zlib.decompress(raw), "<u4").reshape(2, -1)
        return Table(np.cumsum(deltas, dtype=np.uint32), shares, max(0, int(shares.sum(dtype=np.int64)).bit_length() - 1))

    def starts(self) -> np.ndarray:
        return (np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies).astype(np.uint64)


def encode_block(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The block's words, and its checkpoints: a row of place and lane states for each, the first for its start."""
    places = np.zeros(int(table.ids[-1]) + 1 if len(table.ids) else 0, np.uint32)
    places[table.ids] = np.arange(len(table.ids))
    symbols = places[ids]
    shares, starts = table.frequencies.astype(np.uint64)[symbols], table.starts()[symbols]
    bits = np.uint64(table.bits)
    limits = shares << np.uint64(63 - table.bits)
    states, words, marks, written = np.full(LANES, LOWEST), [], [], 0
    steps = -(-len(ids) // LANES)
    for step in reversed(range(steps)):
        at = slice(step * LANES, min(len(ids), (step + 1) * LANES))
        x = states[: at.stop - at.start]
        full = x >= limits[at]
        if full.any():
            words.append(x[full].astype("<u4"))
            written += len(words[-1])
            x[full] >>= WORD
        quotient, rest = np.divmod(x, shares[at])
        x[:] = (quotient << bits) + rest + starts[at]
        if step % CHECKPOINT_STEPS == 0:
            marks.append(np.concatenate([[np.uint64(written)], states]))
    marks = np.array(marks[::-1], "<u8").reshape(-1, LANES + 1)
    marks[:, 0] = np.uint64(written) - marks[:, 0]
    return b"".join(w.tobytes() for w in reversed(words)), marks.tobytes()


class Decoder:
    """Decodes blocks of one table."""

    def __init__(self, table: Table):
        self.ids, self.bits = table.ids, np.uint64(table.bits)
        self.shares, self.starts = table.frequencies.astype(np.uint64), table.starts()
        self.symbols = np.repeat(np.arange(len(table.ids), dtype=np.uint32), table.frequencies)
        self.mask = np.uint64((1 << table.bits) - 1)

    def decode(self, words: bytes, checkpoints: bytes, n: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids first to last (exclusive) of a block of n ids, from the nearest checkpoint before them."""
        last = n if last is None else last
        stream, marks = np.frombuffer(words, "<u4"), np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
        if first >= last:
            return np.empty(0, "<u4")
        mark = first // (LANES * CHECKPOINT_STEPS)
        at, states = int(marks[mark, 0]), marks[mark, 1:].copy()
        begin = mark * CHECKPOINT_STEPS * LANES
        out = np.empty(last - begin, np.uint32)
        for start in range(begin, last, LANES):
            x = states[: min(n - start, LANES)]
            slots = x & self.mask
            found = self.symbols[slots]
            x[:] = self.shares[found] * (x >> self.bits) + slots - self.starts[found]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << WORD) | stream[at : at + len(low)]
            at += len(low)
            out[start - begin : start - begin + LANES] = found[: last - start]
        return self.ids[out[first - begin :]].astype("<u4")
