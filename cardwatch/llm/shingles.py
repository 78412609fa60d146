"""Words and word shingles of many texts at once, as 64-bit hashes computed on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_WHITE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.random.default_rng(8).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; different inputs stay different."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins, with the end last. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(offsets):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without white space, A-Z in lower case), and each text's first word."""
    data, offsets = utf8_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    black = ~_WHITE[data]
    begins = black.copy()
    begins[1:] &= ~black[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = black[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    sizes = np.diff(np.append(starts, len(data)))
    places = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _STEP, np.uint64))
    values = _VALUE[data[starts[0] :]] * powers[places]
    values[~black[starts[0] :]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of so many words, sorted.

    A text with fewer words has one shingle, all its words; a text without
    words has none.
    """
    hashes, first = word_hashes(texts)
    whole = len(hashes) - words + 1
    joined = np.zeros(max(whole, 0), np.uint64)
    for k in range(words if whole > 0 else 0):
        joined += hashes[k : k + whole] * _PLACES[k]
    joined = mixed(joined)
    for begin, end in zip(first[:-1], first[1:]):
        n = end - begin
        if n >= words:
            yield np.unique(joined[begin : end - words + 1])
        elif n:
            yield mixed((hashes[begin:end] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)
