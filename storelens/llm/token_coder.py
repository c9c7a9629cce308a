"""Compressed blocks of token ids: context-mixing predictions drive a range coder.

An id is predicted from the two ids before it (order 2), from the one before it (order 1)
and from the ids seen lately at all (order 0). What is coded is which prediction holds, as
one of four symbols whose adaptive frequencies depend on the last two outcomes; ids that
no order predicts follow as literals. Every block starts from empty tables and carries a
checksum, so blocks decode independently. All blocks of a call advance in lockstep, one
NumPy lane each.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
_HEADER = "<5I"
_SLOTS, _RECENT = 1024, 256
_TOP, _BOTTOM = np.uint32(1 << 24), np.uint32(1 << 16)
#: Weight of one outcome; total from which old outcomes count half, looked at every so many ids.
_STEP, _LIMIT, _AGING = 32, 1 << 14, 256


class _Lanes:
    """The prediction tables and symbol frequencies of `n` blocks."""

    def __init__(self, n: int, dtype: np.dtype):
        self.two, self.one = (np.zeros(n * _SLOTS, dtype) for _ in range(2))
        self.recent = np.zeros(n * _RECENT, dtype)
        self.base, self.recent_base, self.lane = np.arange(n) * _SLOTS, np.arange(n) * _RECENT, np.arange(n)
        self.last = self.before = np.zeros(n, np.int64)
        self.counts, self.context = np.ones((n * 16, 4), np.uint32), np.arange(n) * 16
        self.history = np.zeros(n, np.int64)
        self.steps = 0
        self.sums = np.zeros((5, n), np.uint32)
        self.low, self.range = np.zeros(n, np.uint32), np.full(n, 0xFFFFFFFF, np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        self.at_two = self.base + ((self.before * 40503 ^ self.last * 30011) >> 3 & _SLOTS - 1)
        self.at_one = self.base + (self.last & _SLOTS - 1)
        return self.two.take(self.at_two), self.one.take(self.at_one)

    def frequencies(self) -> None:
        self.at_counts = self.context + self.history
        now = self.counts.take(self.at_counts, axis=0)
        for k in range(4):
            np.add(self.sums[k], now[:, k], out=self.sums[k + 1])
        self.unit = self.range // self.sums[4]

    def narrow(self, symbol: np.ndarray) -> None:
        """Take the symbol's part of the range and learn from it."""
        at = symbol * len(self.lane) + self.lane
        low, high = self.sums.take(at), self.sums.take(at + len(self.lane))
        self.low = self.low + self.unit * low
        self.range = self.unit * (high - low)
        self.counts.reshape(-1)[self.at_counts * 4 + symbol] += _STEP
        self.steps += 1
        if self.steps % _AGING == 0:
            self.counts[self.counts.sum(axis=1) > _LIMIT] >>= np.uint32(1)
            np.maximum(self.counts, 1, out=self.counts)
        self.history = (self.history & 3) << 2 | symbol

    def settled(self) -> np.ndarray:
        """Lanes whose top byte is decided, or whose range is cut short so that it is."""
        same = (self.low ^ (self.low + self.range)) < _TOP
        lanes = np.flatnonzero(same | (self.range < _BOTTOM))
        short = lanes[~same[lanes]]
        self.range[short] = -self.low[short] & (_BOTTOM - np.uint32(1))
        return lanes

    def shift(self, lanes: np.ndarray) -> None:
        self.low[lanes] <<= np.uint32(8)
        self.range[lanes] <<= np.uint32(8)

    def learn(self, ids: np.ndarray) -> None:
        self.two[self.at_two] = self.one[self.at_one] = ids
        self.recent[self.recent_base + (ids & _RECENT - 1)] = ids
        self.before, self.last = self.last, ids


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The ids (uint16 or uint32) as independent blocks of up to BLOCK_IDS ids."""
    n = -(-len(ids) // BLOCK_IDS)
    if not n:
        return []
    steps = min(len(ids), BLOCK_IDS)
    table = np.zeros(n * steps, ids.dtype)
    table[:len(ids)] = ids
    columns = np.ascontiguousarray(table.reshape(n, steps).T)
    lanes, symbols = _Lanes(n, ids.dtype), np.empty((steps, n), np.uint8)
    out, filled = np.zeros((n, 3 * steps + 16), np.uint8), np.zeros(n, np.int64)
    for step in range(steps):
        now = columns[step].astype(np.int64)
        two, one = lanes.predict()
        known = lanes.recent[lanes.recent_base + (now & _RECENT - 1)] == now
        symbol = 3 - known
        symbol[one == now] = 1
        symbol[two == now] = 0
        symbols[step] = symbol
        lanes.frequencies()
        lanes.narrow(symbol)
        while len(ready := lanes.settled()):
            out[ready, filled[ready]] = lanes.low[ready] >> np.uint32(24)
            filled[ready] += 1
            lanes.shift(ready)
        lanes.learn(now)
    for _ in range(4):
        out[lanes.lane, filled] = lanes.low >> np.uint32(24)
        filled += 1
        lanes.low <<= np.uint32(8)
    blocks = []
    for k in range(n):
        own = ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS]
        kinds = symbols[:, k]
        padded = table[k * steps:(k + 1) * steps]
        recent, literal = padded[kinds == 2].astype(np.uint8).tobytes(), padded[kinds == 3].tobytes()
        blocks.append(struct.pack(_HEADER, len(own), zlib.crc32(own.tobytes()), filled[k], len(recent), len(literal))
                      + out[k, :filled[k]].tobytes() + recent + literal)
    return blocks


def _joined(parts: list[bytes], dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All parts as one array with a spare element, and where each begins."""
    sizes = [len(p) // np.dtype(dtype).itemsize for p in parts]
    return np.append(np.frombuffer(b"".join(parts), dtype), np.zeros(8, dtype)), np.cumsum([0, *sizes[:-1]])


def decode_blocks(data: bytes, dtype: np.dtype) -> np.ndarray:
    """The ids of consecutive blocks. Raises ValueError where a block fails its checksum."""
    heads, parts, at = [], ([], [], []), 0
    while at < len(data):
        heads.append(struct.unpack_from(_HEADER, data, at))
        at += struct.calcsize(_HEADER)
        for part, size in zip(parts, heads[-1][2:]):
            part.append(data[at:at + size])
            at += size
    if not heads:
        return np.zeros(0, dtype)
    (coded, read), (recent, recent_at), (literal, literal_at) = (
        _joined(p, t) for p, t in zip(parts, (np.uint8, np.uint8, dtype)))
    steps, lanes = max(h[0] for h in heads), _Lanes(len(heads), dtype)
    out = np.empty((steps, len(heads)), dtype)
    code = np.zeros(len(heads), np.uint32)
    for _ in range(4):
        code = code << np.uint32(8) | coded[read]
        read = read + 1
    for step in range(steps):
        two, one = lanes.predict()
        lanes.frequencies()
        value = (code - lanes.low) // lanes.unit
        symbol = (value >= lanes.sums[1]).astype(np.int64) + (value >= lanes.sums[2]) + (value >= lanes.sums[3])
        lanes.narrow(symbol)
        while len(ready := lanes.settled()):
            code[ready] = code[ready] << np.uint32(8) | coded[np.minimum(read[ready], len(coded) - 1)]
            read[ready] += 1
            lanes.shift(ready)
        slot, new = symbol == 2, symbol == 3
        seen = lanes.recent[lanes.recent_base + recent[np.minimum(recent_at, len(recent) - 1)]]
        now = np.where(new, literal[np.minimum(literal_at, len(literal) - 1)],
                       np.where(slot, seen, np.where(symbol == 1, one, two))).astype(np.int64)
        recent_at, literal_at = recent_at + slot, literal_at + new
        out[step] = now
        lanes.learn(now)
    blocks = []
    for k, (size, checksum, *_) in enumerate(heads):
        blocks.append(np.ascontiguousarray(out[:size, k]))
        if zlib.crc32(blocks[-1].tobytes()) != checksum:
            raise ValueError(f"block {k} fails its checksum")
    return np.concatenate(blocks)
