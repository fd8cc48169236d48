"""Quality rules from repetition coverage.

A document that repeats itself has a large part of its characters inside
n-grams or lines that occur more than once.  Rolling hashes find the repeated
n-grams of several lengths for a block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text import WHITE_SPACE, Words, blocks, buffers, inside_texts, mix, ngrams, owner, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8


class Limits(NamedTuple):
    """When a document is rejected; shares are of its characters in words."""

    min_words: int = 20
    repeat_words_percent: int = 30
    repeated_ngram_chars: tuple[tuple[int, float], ...] = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))
    repeated_line_chars: float = 0.20
    repeated_lines: float = 0.30


def repeated_positions(hashes: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the n-gram positions ``at`` whose n-gram occurs again in the same text."""
    keys = mix(hashes[at] + text[at].astype(np.uint64))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return at[np.isin(keys, twice)] if len(twice) else at[:0]


def covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in an ``n``-gram that starts at one of ``at``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + n, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words (or bytes)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def repeated_lines(data: np.ndarray, offsets: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """For each text: lines with a word, those equal to an earlier line, and their word characters."""
    raw, out = data.tobytes(), np.zeros((3, len(offsets) - 1), np.int64)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        seen: set[bytes] = set()
        for line in raw[start:end].split(b"\n"):
            after = start + len(line)
            if line and not line.isspace():
                out[0, row] += 1
                if line in seen:
                    out[1, row] += 1
                    out[2, row] += chars[after] - chars[start]
                seen.add(line)
            start = after + 1
    return out


def measure(data: np.ndarray, offsets: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """All figures of a block of texts, and the verdicts."""
    found: Words = words(data, offsets)
    text, first, total = owner(found.first), found.first, len(found.hashes)
    is_char = ~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)  # first bytes of code points
    chars = np.concatenate([[0], np.cumsum(is_char, dtype=np.int64)])
    word_chars = chars[found.ends] - chars[found.starts]
    out = {"n_words": np.diff(first), "word_chars": per_text(word_chars, first),
           "n_symbols": per_text(SYMBOLS[data], offsets)}
    n_lines, out["n_dup_lines"], line_chars = repeated_lines(data, offsets, chars)
    least = np.maximum(out["word_chars"], 1)
    rejected = (line_chars > limits.repeated_line_chars * least) | (out["n_dup_lines"] > limits.repeated_lines * n_lines)
    at, out["n_repeat_words"] = None, np.zeros(len(first) - 1, np.int64)
    shares = dict(limits.repeated_ngram_chars)
    most = np.zeros(len(first) - 1)
    for n in sorted({*shares, WINDOW}):
        hashes = ngrams(found.hashes, n)
        # a repeated n-gram begins with a repeated shorter one
        at = np.flatnonzero(inside_texts(first, n)) if at is None else at[at < len(hashes)]
        at = at[text[at] == text[at + n - 1]]
        at = repeated_positions(hashes, text, at)
        inside = covered(at, n, total)
        if n == WINDOW:
            out["n_repeat_words"] = per_text(inside, first)
        if n in shares:
            share = per_text(np.where(inside, word_chars, 0), first) / least
            rejected |= share > shares[n]
            most = np.maximum(most, share)
    out["repeated_share"] = most
    out["base_failed"] = (out["n_words"] < limits.min_words) | (100 * out["n_repeat_words"] > limits.repeat_words_percent * out["n_words"])
    out["kept"] = ~(out["base_failed"] | rejected)
    return out


def repetition_rules(docs: DataFrame, text_col: str = "text", limits: Limits = Limits(),
                     columns: list[str] | None = None) -> DataFrame:
    """Measure repetition in every whole text and decide which documents stay.

    Returns ``columns`` of the input (all by default; those named like a figure
    are left out) and n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, repeated_share (largest share of characters in repeated
    n-grams of one length), base_failed and kept.  A null or empty text has no
    words and is rejected.  One pass without a shuffle; rows are independent.
    """
    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "repeated_share double, base_failed boolean, kept boolean")
    names = [part.split()[0] for part in schema.split(", ")]
    keep = [c for c in (docs.columns if columns is None else columns) if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            figures = measure(*buffers(batch.column(text_col)), limits)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(figures[n]) for n in names)],
                                             names=[*keep, *names])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*{*keep, text_col}).mapInArrow(run, fields + schema)
