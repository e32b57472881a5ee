"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy over the UTF-8 bytes.

Every function treats a null text as an empty one. Separators are ASCII, so byte positions never cut a character.
Hashes are 64 bits wide: among a billion distinct words the chance that any two share one is about three percent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are hashed in runs of about this many bytes, to keep the working arrays small; one text is never cut.
RUN_BYTES = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes) -> np.ndarray:
    """A random odd 64-bit code per byte, equal for both cases of A-Z and 0 for separators."""
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]]] if len(x) else x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets between them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about RUN_BYTES each, at least one text in each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the n + 1 offsets of each text's words among them.

    With ``first_bytes``, words that begin with the same so many bytes get the same hash.
    """
    codes = _byte_codes(separators)[data]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # Bytes before the first word and after each word count as 0.
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    place[~inside] = 0
    if first_bytes is not None:
        inside = place < first_bytes
        codes, place = codes * inside, place * inside
    hashes = mix(np.add.reduceat(codes * _powers(1 << max(8, int(place.max()).bit_length()))[place], starts))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted distinct hashes.

    A text of fewer words, but not none, has its whole word sequence as one shingle; a text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in text_runs(offsets):
        at = offsets[first:last + 1]
        hashes, words = word_hashes(data[at[0]:at[-1]], at - at[0])
        rolled = np.zeros(len(hashes), np.uint64)
        for k in range(size):
            rolled[:len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 3)
        rolled = mix(rolled)
        for a, b in zip(words[:-1], words[1:]):
            if b - a >= size:
                yield distinct(rolled[a:b - size + 1])
            elif b > a:
                yield mix((hashes[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
