"""Range asymmetric numeral system over token ids, with many states coded side by side.

A block keeps ``LANES`` independent 64-bit states.  Ids are dealt to them in
turn, so one numpy operation codes a whole row of ids.  All states write to
one stream of 32-bit words.  A checkpoint every ``STRIDE`` rows keeps the
states and the place in the stream, from which decoding can begin.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 4096
STRIDE = 128
PRECISION = 20
_LOW = np.uint64(1 << 32)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)
_SLOTS = np.uint64((1 << PRECISION) - 1)


class FrequencyTable:
    """Frequencies scaled to a sum of 2**PRECISION, at least 1 for every id that occurs."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        total = 1 << PRECISION
        used = counts > 0
        if used.sum() > total:
            raise ValueError("more ids than the table has slots")
        scaled = np.zeros(len(counts), np.int64)
        if used.any():
            # One slot each, the rest in proportion; what rounding leaves goes to the most frequent id.
            scaled[used] = 1 + np.floor(counts[used] / counts.sum() * (total - used.sum())).astype(np.int64)
            scaled[int(np.argmax(counts))] += total - scaled.sum()
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(len(counts), dtype=np.uint32), scaled)


@dataclass
class Block:
    """``positions[k]`` and ``states[k]`` let decoding begin at row ``k * STRIDE``."""

    n_ids: int
    words: np.ndarray
    positions: np.ndarray
    states: np.ndarray
    checksum: int


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code one block of ids, all of which must have a frequency."""
    rows = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    written: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    total = 0
    for row in range(rows - 1, -1, -1):
        now = ids[row * LANES : (row + 1) * LANES]
        frequency, start = table.frequency[now], table.start[now]
        lanes = state[: len(now)]
        # A state that would leave 64 bits first hands its low word to the stream.
        full = lanes >= (frequency << np.uint64(64 - PRECISION))
        if full.any():
            written.append(lanes[full].astype(np.uint32))
            total += len(written[-1])
            lanes[full] >>= _WORD
        quotient = lanes // frequency
        lanes[:] = (quotient << _BITS) + (lanes - quotient * frequency) + start
        if row % STRIDE == 0:
            marks.append((total, state.copy()))
    words = np.concatenate(written[::-1]) if written else np.empty(0, np.uint32)
    positions = np.array([total - at for at, _ in reversed(marks)], np.int64)
    states = np.array([kept for _, kept in reversed(marks)], np.uint64).reshape(len(marks), LANES)
    return Block(len(ids), words, positions, states, zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes()))


def decode(block: Block, table: FrequencyTable, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The ids from a checkpoint on: to the end, or over so many checkpoints."""
    rows = -(-block.n_ids // LANES)
    first = checkpoint * STRIDE
    last = rows if checkpoints is None else min(rows, first + checkpoints * STRIDE)
    if first >= last:
        return np.empty(0, np.uint32)
    ids = np.empty(min(block.n_ids, last * LANES) - first * LANES, np.uint32)
    state, position = block.states[checkpoint].copy(), int(block.positions[checkpoint])
    for row in range(first, last):
        out = ids[(row - first) * LANES : (row - first + 1) * LANES]
        lanes = state[: len(out)]
        slot = lanes & _SLOTS
        out[:] = table.id_of_slot[slot]
        lanes[:] = table.frequency[out] * (lanes >> _BITS) + slot - table.start[out]
        low = lanes < _LOW
        n = int(np.count_nonzero(low))
        if n:
            lanes[low] = (lanes[low] << _WORD) | block.words[position : position + n]
            position += n
    if len(ids) == block.n_ids and zlib.crc32(ids.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("the block is damaged: its checksum differs")
    return ids
