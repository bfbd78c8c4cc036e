"""Word and word-sequence hashes of whole Arrow text columns, without a Python loop per word.

Words are runs of bytes other than space and the control characters 9 to 13.  All of
these separators are single bytes in UTF-8, so the bytes are split without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
#: All of ASCII but digits and letters, for words without punctuation.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: ``bounds[i]`` to ``bounds[i + 1]`` are those of text i."""

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True,
                separators: np.ndarray = _SEPARATOR) -> Words:
    """Hash every word of ``texts``; ``lower`` folds A-Z first.  ``separators`` marks byte values."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, ends, data)
    letters = (_LOWER[data] if lower else data)[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    values = _BYTE_CODES[letters] * powers[np.arange(len(letters)) - np.repeat(first, lengths)]
    return Words(mix(np.add.reduceat(values, first)), bounds, starts, ends, data)


def sequence_codes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, and the index of its first word."""
    count = len(words.codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _BASE + words.codes[i:i + count]
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))
    whole = np.flatnonzero(np.arange(count) + length <= last[:count])
    return mix(total[whole]), whole


def slices(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most_bytes`` together, or of one longer text."""
    sizes = np.diff(text_bytes(texts)[1])
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most_bytes:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
