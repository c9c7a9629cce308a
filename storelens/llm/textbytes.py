"""Vectorised hashing of words in UTF-8 text, many documents at a time.

Arrow hands a batch of texts over as one byte buffer. Word and shingle hashes come
from prefix sums over that buffer, so no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in runs of about `limit` bytes of text: (rows, bytes, offset of each text and the end).

    A NULL text has no bytes. One text longer than the limit is a run of its own.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(column), "")
        if not len(text):
            continue
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIER
    return values ^ (values >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte; with fold_case, A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse powers): hash of bytes s..e is (sums[e] - sums[s]) * inverse[s], modulo 2**64."""
    n = len(data)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * powers[:n], out=sums[1:])
    powers[1:] = pow(_BASE, -1, 1 << 64)
    np.multiply.accumulate(powers, out=powers)
    return sums, powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each white-space separated word with A-Z folded, index of each document's first word)."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1])))
    last = inside & (edge[1:] | np.concatenate((~inside[1:], [True])))
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums, inverse = prefix_sums(data, byte_codes(fold_case=True))
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each document's distinct word shingles as sorted hashes; fewer words than `size` make one shingle."""
    words, bounds = word_hashes(data, offsets)
    grams, padded = np.zeros(len(words), np.uint64), np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        grams = mixed(grams * np.uint64(_BASE) + padded[k:k + len(words)])
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(grams[start:stop - size + 1]))
        else:
            short = np.full(min(stop - start, 1), stop - start, np.uint64)
            for word in words[start:stop]:
                short = mixed(short * np.uint64(_BASE >> 1) + word)
            sets.append(short)
    return sets


def class_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One long per shingle set, the same for equal sets."""
    digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in sets)
    return np.frombuffer(digests, np.int64)
