"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; working arrays take some 60 bytes for each.
BLOCK_BYTES = 250_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Words are runs of bytes other than the space and the characters 9 to 13.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: A number for each byte; A to Z share those of a to z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut texts into slices, as offset and length, of at most ``most_bytes`` or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = done = 0
    while first < len(sizes):
        stop = max(first + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield first, stop - first
        first, done = stop, int(sizes[stop - 1])


def _hash_block(data: np.ndarray, first_bytes: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a block's words; ``first_bytes`` are the places where texts begin."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first_bytes] = inside[first_bytes]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = mix(np.arange(1, place.max() + 2, dtype=np.uint64))[place] | np.uint64(1)
    return starts, mix(np.add.reduceat(np.where(between, np.uint64(0), BYTE_CODES)[data[starts[0] :]] * weights, starts - starts[0]))


def word_hashes(texts: pa.Array, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and where each text's words begin among them.

    ``between`` tells for each byte value whether it separates words. A to Z are lower-cased and nothing
    else. A missing text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    places, hashes, at = [], [], int(bounds[0])
    end = int(bounds[-1])
    while at < end:
        stop = min(at + BLOCK_BYTES, end)
        while stop < end and not between[data[stop]]:  # a block ends where a word does
            ahead = np.flatnonzero(between[data[stop : min(stop + BLOCK_BYTES, end)]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + BLOCK_BYTES, end)
        firsts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        found, codes = _hash_block(data[at:stop], firsts, between)
        places.append(found + at)
        hashes.append(codes)
        at = stop
    places = np.concatenate(places) if places else np.empty(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.searchsorted(places, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` neighbouring words, as a sorted array of hashes.

    A text of fewer words has one shingle, its whole word sequence; one without words has none. Memory depends
    on the longest text, not on how many there are.
    """
    factors = mix(np.arange(1000, 1000 + words, dtype=np.uint64)) | np.uint64(1)
    for offset, length in text_slices(texts, BLOCK_BYTES):
        hashes, bounds = word_hashes(texts.slice(offset, length))
        n = max(0, len(hashes) - words + 1)
        shingles = np.zeros(n, np.uint64)
        for i, factor in enumerate(factors):
            shingles += hashes[i : i + n] * factor
        shingles = mix(shingles)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= words:
                yield np.unique(shingles[first : last - words + 1])
            elif last > first:
                short = (hashes[first:last] * factors[: last - first]).sum(dtype=np.uint64, keepdims=True)
                yield mix(short + np.uint64(last - first))
            else:
                yield np.empty(0, np.uint64)
