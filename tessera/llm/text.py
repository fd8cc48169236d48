"""Whole texts as numpy arrays: word boundaries, word hashes and n-gram hashes.

Words are maximal runs of bytes that are no separators; by default the
separators are the six ASCII white-space bytes.  A word is hashed by a
polynomial over its bytes modulo 2**64, an n-gram by mixing the hashes of its
words, so a whole block of documents is hashed without a Python loop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(2 * _CHUNK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(2 * _CHUNK, pow(_BASE, -1, 1 << 64), np.uint64))
_LEFT, _RIGHT, _MIX = (np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


class Alphabet:
    """Which bytes separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE, lower: bool = False):
        self.separators = separators
        self.fold = _LOWER if lower else np.arange(256, dtype=np.uint8)
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.codes = np.where(separators, np.uint64(0), codes[self.fold])


PLAIN = Alphabet()
LOWER = Alphabet(lower=True)


class Words(NamedTuple):
    """Words of a block of texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry a text and a last one: the number of words


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = buffers(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()  # workers live on after a task


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and each text's offset (null counts as empty)."""
    values = column.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = PLAIN) -> Words:
    """Find and hash the words of every text; no word crosses from one text to the next."""
    inside = ~alphabet.separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(_hash_words(data, starts, ends, alphabet), starts, ends, np.searchsorted(starts, offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        if ends[i] - low > _CHUNK:  # a word too long for the table of powers
            word = alphabet.fold[data[low:ends[i]]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        j = int(np.searchsorted(starts, low + _CHUNK))
        if ends[j - 1] - starts[j - 1] > _CHUNK:
            j -= 1
        values = alphabet.codes[data[low:ends[j - 1]]]
        values *= _POWER[:len(values)]
        at = starts[i:j] - low
        out[i:j] = np.add.reduceat(values, at) * _INVERSE[at]
        i = j
    return mix(out)


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _LEFT + b * _RIGHT
    return (x ^ (x >> _SHIFT)) * _MIX


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on; ``n - 1`` fewer entries than values."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, width, out = 0, 1, None
    power = hashes
    while True:  # by doubling: the binary digits of n say which widths are joined
        if n & width:
            out = power if out is None else _join(out[:len(power) - done], power[done:][:len(out)])
            done += width
            if done == n:
                return out[:len(hashes) - n + 1]
        power = _join(power[:-width], power[width:])
        width *= 2


def inside_texts(first: np.ndarray, n: int) -> np.ndarray:
    """For each n-gram position of a block, whether the n-gram lies in one text."""
    total = int(first[-1])
    keep = np.ones(max(0, total - n + 1), bool)
    for back in range(1, n):
        at = first[1:-1] - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    return keep


def owner(first: np.ndarray) -> np.ndarray:
    """The text each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
