"""Periodic runs of words: stretches that repeat one pattern four times or more.

A stretch of period q and length 4q or more holds a whole aligned block whose
copy lies q words further on.  The length of that block is the power of two
that fits q, so each such scale has its own range of periods.  At each scale
the sum of squared differences between every block and the window after it is
computed for all distances at once, by a number-theoretic transform over the
integers modulo 65537.  Where the sum is zero the block occurs again; the
distance is then extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tessera.llm.text import Words, blocks, buffers, owner, words

PRIME = 65537  # 2**16 + 1: transforms of up to 2**16 values
GENERATOR = 3
LARGEST_BLOCK = 1 << 15
DIRECT = 128  # longest transform in one matrix product
_AT_ONCE = 1 << 16  # values in one transform pass


class Runs(NamedTuple):
    """Periodic runs by start, then period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def centred(x: np.ndarray) -> np.ndarray:
    """The residue nearest to zero of exact integers; zero for multiples of the prime alone."""
    return x - PRIME * np.rint(x * (1 / PRIME))


@lru_cache(maxsize=64)
def powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The root of unity of order ``size`` to the power of row times column."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    table = np.ones(size, np.int64)
    for width in (1 << k for k in range(size.bit_length() - 1)):
        table[width:2 * width] = table[:width] * pow(root, width, PRIME) % PRIME
    return centred(table[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64))


def _split(size: int) -> tuple[int, int]:
    rows = 1 if size <= DIRECT else 1 << (size.bit_length() // 2)
    return rows, size // rows


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row.

    Matrix products over residues stay below 2**53, so floating-point units
    compute them exactly.  Long rows are transformed as a table, first down its
    columns and then along its rows, and stay in that order.
    """
    count, size = x.shape
    rows, columns = _split(size)
    if rows > 1:
        x = centred(np.matmul(powers(rows, rows, rows, inverse), x.reshape(count, rows, columns)))
        x = centred(x * powers(size, rows, columns, inverse)).reshape(-1, columns)
    return centred(x @ powers(columns, columns, columns, inverse)).reshape(count, size)


def restore(x: np.ndarray) -> np.ndarray:
    """The sequences, times their length, whose transforms the rows are."""
    count, size = x.shape
    rows, columns = _split(size)
    x = centred(x.reshape(-1, columns) @ powers(columns, columns, columns, True))
    if rows > 1:
        x = centred(x.reshape(count, rows, columns) * powers(size, rows, columns, True))
        x = centred(np.matmul(powers(rows, rows, rows, True), x))
    return x.reshape(count, size)


def occurrences(values: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by number) and distances ``low`` to ``high`` at which the sum of squared differences is zero."""
    size, count = 2 * block, high - low + 1
    total = np.append(0, np.cumsum((values * values).astype(np.int64)))
    squares = ((total[block:] - total[:-block]) % PRIME).astype(np.float64)
    # rows from any word on; the padding is never part of a match that counts
    ahead = sliding_window_view(np.append(values, np.zeros(low + size)), size)
    squares_ahead = sliding_window_view(np.append(squares, np.zeros(high + block)), count)
    step, parts = max(1, _AT_ONCE // size), []
    for begin in range(0, len(starts), step):
        at = starts[begin:begin + step]
        own = np.zeros((len(at), size))
        own[:, :block] = ahead[at, :block]
        product = restore(centred(transform(own, inverse=True) * transform(ahead[at + low])))[:, :count]
        both = squares[at, None] + squares_ahead[at + low]
        number, distance = np.nonzero(centred(both * size - 2 * product) == 0)
        parts.append((number + begin, distance + low))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Block length and range of periods of each scale, for texts of up to ``longest`` words."""
    block, low = 2, 1
    while 4 * low <= longest:
        high = (4 * block - 2) // 3 if block < LARGEST_BLOCK else low + block
        yield block, low, high
        low, block = high + 1, min(2 * block, LARGEST_BLOCK)


def equal_blocks(hashes: np.ndarray, start: np.ndarray, distance: np.ndarray, block: int) -> np.ndarray:
    """Which blocks truly occur again at the distance."""
    out = np.ones(len(start), bool)
    step = max(1, _AT_ONCE // block)
    for i in range(0, len(start), step):
        at = start[i:i + step, None] + np.arange(block)
        out[i:i + step] = (hashes[at] == hashes[at + distance[i:i + step, None]]).all(1)
    return out


def reach(hashes: np.ndarray, at: np.ndarray, distance: np.ndarray, limit: np.ndarray, block: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``distance`` further on: less than a block, at most ``limit``."""
    out, offsets = np.zeros(len(at), np.int64), np.arange(block)
    size = max(1, _AT_ONCE // block)
    for i in range(0, len(at), size):
        part = slice(i, i + size)
        inside = offsets < limit[part, None]
        place = np.where(inside, at[part, None] + step * offsets, 0)
        same = inside & (hashes[place] == hashes[np.where(inside, place + distance[part, None], 0)])
        out[part] = np.where(same.all(1), block, same.argmin(1))
    return out


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = 6, times: int = 4) -> Runs:
    """All maximal runs with ``times`` periods (four or more) and ``least`` words or more.

    ``first`` holds the first word of each text and the number of all words; no
    run leaves its text.
    """
    none = np.zeros(0, np.int64)
    runs = Runs(none, none, none)
    lengths = np.diff(first)
    values = centred((hashes % np.uint64(PRIME)).astype(np.float64))
    for block, low, high in scales(int(lengths.max(initial=0))):
        starts = np.arange(0, len(hashes) - block + 1, block)
        text = np.searchsorted(first, starts, "right") - 1
        fits = (lengths[text] >= times * low) & (starts + block + low <= first[text + 1])
        starts, text = starts[fits], text[fits]
        if not len(starts):
            continue
        number, distance = occurrences(values, starts, block, low, high)
        start, begin, end = starts[number], first[text[number]], first[text[number] + 1]
        possible = (start + block + distance <= end) & (times * distance <= end - begin)
        # inside a run of a short period a block repeats at the multiples of that period
        short = runs.period <= block
        known, until = runs.start[short], np.maximum.accumulate(runs.end[short])
        before = np.searchsorted(known, start, "right")
        possible &= np.append(0, until)[before] < start + block + distance
        start, distance, begin, end = (x[possible] for x in (start, distance, begin, end))
        same = equal_blocks(hashes, start, distance, block)
        start, distance, begin, end = (x[same] for x in (start, distance, begin, end))

        # neighbouring blocks at one distance are one stretch, which ends within a block of them
        order = np.lexsort((start, distance))
        start, distance, begin, end = (x[order] for x in (start, distance, begin, end))
        joined = (distance[1:] == distance[:-1]) & (start[1:] == start[:-1] + block) & (begin[1:] == begin[:-1])
        head, tail = np.append(True, ~joined)[:len(start)], np.append(~joined, True)[:len(start)]
        left, right, distance, begin, end = start[head], start[tail] + block, distance[head], begin[head], end[head]
        left = left - reach(hashes, left - 1, distance, left - begin, block, -1)
        right = right + reach(hashes, right, distance, end - distance - right, block, 1) + distance
        long = right - left >= np.maximum(least, times * distance)
        runs = _with(runs, left[long], right[long], distance[long])
    return runs


def _with(runs: Runs, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Runs:
    """Add runs; of those over the same words only the smallest period stays."""
    start, end, period = (np.concatenate(x) for x in zip(runs, (start, end, period), strict=True))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def collapsed_words(runs: Runs, total: int) -> np.ndarray:
    """Which words stay when every run keeps its first period alone."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    return np.cumsum(change[:-1]) == 0


def joined_words(data: np.ndarray, offsets: np.ndarray, found: Words, stays: np.ndarray) -> pa.Array:
    """The words that stay of each text, joined by single spaces."""
    text = owner(found.first)
    spaced = np.insert(data, offsets[1:], 32)  # so that a separator follows every word
    starts, ends = found.starts + text, found.ends + text
    spaced[ends] = 32
    kept = np.flatnonzero(stays)
    change = np.zeros(len(spaced) + 1, np.int8)
    change[starts[kept]] += 1
    change[ends[kept] + 1] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    edges = np.searchsorted(kept, found.first)
    filled = edges[1:] > edges[:-1]
    inside[ends[kept[edges[1:][filled] - 1]]] = False  # no separator after the last word
    sizes = np.append(0, np.cumsum((ends - starts + 1)[kept]))[edges]
    places = sizes - np.append(0, np.cumsum(filled))
    return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(places.astype(np.int64)),
                                            pa.py_buffer(spaced[inside])).cast(pa.string())


def periodic_runs(docs: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Find every periodic run of words in every whole text, and the text without the repeats.

    A run is a stretch of at least six words and four periods in which words one
    period apart are equal; it has no smaller period and cannot be longer.

    Returns ``columns`` of the input (all by default; those named like a result
    are left out), runs (start, length and period in words, by start, then
    period) and collapsed (words joined by single spaces, each run cut to its
    first period).  A null, empty or blank text has no runs and collapses to an
    empty text.  Words are compared by 64-bit hashes.  One pass without a
    shuffle; rows are independent, so repeated rows give repeated results.
    """
    names = ["runs", "collapsed"]
    keep = [c for c in (docs.columns if columns is None else columns) if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            data, offsets = buffers(batch.column(text_col))
            found = words(data, offsets)
            runs = find_runs(found.hashes, found.first)
            stays = collapsed_words(runs, len(found.hashes))
            edges = np.searchsorted(runs.start, found.first)
            base = np.repeat(found.first[:-1], np.diff(edges))
            listed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(runs.start - base), pa.array(runs.end - runs.start), pa.array(runs.period)],
                names=["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), listed, joined_words(data, offsets, found, stays)],
                                             names=[*keep, *names])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*{*keep, text_col}).mapInArrow(
        run, fields + "runs array<struct<start: long, length: long, period: long>>, collapsed string")
