"""Hashing all words of many texts at once with numpy.

Words are runs of bytes other than ASCII white space, with A to Z in lower
case. Equal words get equal 64-bit hashes in every task; among a billion
distinct words, the chance that any two share a hash is about one in forty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
BYTE_VALUES = _RANDOM.integers(1, 2 ** 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a well-known finalising step for hashes)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a string column without nulls, where each text's words begin, and their last two bytes."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate(([False], ~BLANK[data], [False]))
    first = np.zeros(len(data) + 1, bool)  # a text's first byte begins a word, whatever stands before
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (first[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (first[1:] | ~inside[2:])) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    lengths = ends - starts
    values = BYTE_VALUES[data]
    powers = np.cumprod(np.full(lengths.max(), STEP, np.uint64))
    # How far each byte is from the start of its word; blanks do not count.
    places = np.arange(len(data))
    places[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    np.minimum(places, lengths.max() - 1, out=places)
    values = values * powers[places] * inside[1:-1]
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    endings = BYTE_VALUES[data[ends - 1]] * STEP + BYTE_VALUES[data[np.maximum(ends - 2, starts)]]
    return hashes, np.searchsorted(starts, offsets), endings
