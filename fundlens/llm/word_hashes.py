"""64-bit hashes of the words of many texts, computed on whole Arrow batches.

Words are found and hashed on the UTF-8 bytes with numpy, without a Python
object per word. Equal words have equal hashes in every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that end a word: the space, and tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ASCII_ALNUM = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]
#: Every byte but ASCII letters, digits and the bytes of other characters.
NOT_ALNUM = ~np.isin(np.arange(256), [*_ASCII_ALNUM, *range(0x80, 0x100)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte; the second table ignores ASCII case.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_CASELESS = _VALUES.copy()
_CASELESS[0x41:0x5B] = _VALUES[0x61:0x7B]


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


@dataclass
class Words:
    """Words of a run of rows; ``first[i]:first[i + 1]`` are those of row i."""

    row: int
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def batch_words(
    text: pa.Array, ends_word: np.ndarray = WHITE_SPACE, caseless: bool = False, most_rows: int | None = None
) -> Iterator[Words]:
    """Words of each row of a string array, in runs of about SLICE_BYTES and at most ``most_rows`` rows."""
    text = pc.fill_null(text, "").cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(text):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(text), row + (most_rows or len(text)))
        yield _slice_words(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], ends_word, caseless)
        row = stop


def _slice_words(row: int, data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray, caseless: bool) -> Words:
    n = len(data)
    inside = ~ends_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # Texts lie back to back, so a word also ends where its text does.
    cuts = np.unique(offsets[(offsets > 0) & (offsets < n)])
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1

    size = 1 << max(21, int(n).bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_CASELESS if caseless else _VALUES)[data] * _powers(int(_BASE), size)[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(int(_BASE_INVERSE), size)[start])
    return Words(row, np.searchsorted(start, offsets), start, end, hashes, data)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, in order."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    count = len(hashes) - n + 1
    out = hashes[:count].copy()
    for i in range(1, n):
        out *= _BASE
        out += hashes[i : i + count]
    return mix(out)


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, whatever the case of its
    ASCII letters; 0 for words that are shorter."""
    out = np.full(len(words.start), size, dtype=np.uint64)
    last = len(words.data) - 1
    for i in range(size):
        out = out * _BASE + _CASELESS[words.data[np.minimum(words.start + i, last)]]
    return np.where(words.end - words.start >= size, mix(out), np.uint64(0))


def word_hash(word: str, caseless: bool = False) -> int:
    """Hash of one word, as ``batch_words`` gives it."""
    never = np.zeros(256, dtype=bool)
    return int(next(batch_words(pa.array([word]), never, caseless)).hash[0])
