"""Removal of long passages that occur more than once, by seed and extend.

Every run of ``min_words`` words holds a seed: the n-gram with the smallest
hash, which depends on the run's words alone.  Seeds that occur at one place
only are dropped.  Around each other seed the match is extended to all runs
that hold it, equal runs are brought together, and all but the earliest go.
Neighbouring runs join into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import join_small, stored
from tessera.llm.text import blocks, buffers, inside_texts, ngrams, owner, words

MIN_WORDS = 20
SEED_WORDS = 6


class Runs(NamedTuple):
    """All runs of ``min_words`` words in a block of texts."""

    first: np.ndarray   # first word of each text
    text: np.ndarray    # text of each word
    start: np.ndarray   # first word of each run
    seed: np.ndarray    # where the run's seed starts
    hashes: np.ndarray  # of the words
    grams: np.ndarray   # of the seeds' n-grams


def find_runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> Runs:
    """Runs and their seeds; of equal n-grams in a run the leftmost counts."""
    found = words(data, offsets)
    grams = ngrams(found.hashes, SEED_WORDS)
    least, at, width, want = grams, np.arange(len(grams)), 1, min_words - SEED_WORDS + 1
    while width < want and len(least):
        step = min(width, want - width)  # sliding minimum by doubling
        take = least[:len(least) - step] <= least[step:]
        least, at = np.where(take, least[:len(least) - step], least[step:]), np.where(take, at[:len(at) - step], at[step:])
        width += step
    start = np.flatnonzero(inside_texts(found.first, min_words))
    return Runs(found.first, owner(found.first), start, at[start], found.hashes, grams)


def listed(column: pa.Array, first: np.ndarray, total: int) -> np.ndarray:
    """Marks the words that each text's list of positions names."""
    marks = np.zeros(total + 1, bool)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marks[np.repeat(first[:-1], lengths) + column.flatten().to_numpy(zero_copy_only=False)] = True
    return marks


def _seeds(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            runs = find_runs(*buffers(batch.column("text")), min_words)
            at = np.unique(runs.seed)
            text = runs.text[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.grams[at].view(np.int64)), batch.column("row").take(pa.array(text)),
                 pa.array((at - runs.first[text]).astype(np.int32))], names=["seed", "row", "at"])
    return run


def _extended(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            runs = find_runs(*buffers(batch.column("text")), min_words)
            marks = listed(batch.column("seeds"), runs.first, len(runs.hashes))
            start = runs.start[marks[runs.seed]]
            text = runs.text[start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ngrams(runs.hashes, min_words)[start].view(np.int64)), batch.column("id").take(pa.array(text)),
                 batch.column("row").take(pa.array(text)), pa.array((start - runs.first[text]).astype(np.int32))],
                names=["run", "id", "row", "at"])
    return run


def _cut(min_words: int, keep: dict[str, str], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = buffers(batch.column("text"))
            runs = find_runs(data, offsets, min_words)
            total = len(runs.hashes)
            repeated = listed(batch.column("seeds"), runs.first, total)[runs.seed]
            repeated &= ~listed(batch.column("earliest"), runs.first, total)[runs.start]
            repeated |= batch.column("copy").to_numpy(zero_copy_only=False)[runs.text[runs.start]]
            start = runs.start[repeated]
            gone = np.cumsum(np.bincount(start, minlength=total + 1) - np.bincount(start + min_words, minlength=total + 1))[:total] > 0
            yield _results(batch, data, offsets, runs.first, gone, keep, names)
    return run


def _results(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, first: np.ndarray, gone: np.ndarray,
             keep: dict[str, str], names: list[str]) -> pa.RecordBatch:
    found, raw = words(data, offsets), data.tobytes()
    columns: dict[str, list] = {name: [] for name in names}
    for row in range(batch.num_rows):
        a, b = first[row], first[row + 1]
        own, text = gone[a:b], raw[offsets[row]:offsets[row + 1]]
        kept, spans = text.split(), []
        if own.any():
            kept = list(compress(kept, (~own).tolist()))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
            spans = [{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)]
            if "kept_text" in columns:
                cuts = np.append(found.starts[a:b], offsets[row + 1]) - offsets[row]
                ends = [0, *(int(cuts[s["end"]]) for s in spans)]
                text = b"".join(text[e:cuts[s]] for e, s in zip(ends, [*(s["start"] for s in spans), b - a], strict=True))
        values = {"n_words": int(b - a), "n_removed": int(own.sum()), "removed": spans, "kept_text": text,
                  "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()}
        for name in names:
            columns[name].append(values[name])
    kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.binary(), "kept_sha256": pa.string(),
             "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
    arrays = [pa.array(columns[name], kinds[name]) for name in names]
    arrays = [a.cast(pa.string()) if a.type == pa.binary() else a for a in arrays]
    return pa.RecordBatch.from_arrays([*(batch.column(source) for source in keep.values()), *arrays], names=[*keep, *names])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
                   columns: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Remove every passage of ``min_words`` words or more that also starts earlier.

    Earlier means in a document with a smaller ``id_col`` (null after all
    others), or further to the front of the same document.  All occurrences are
    judged on the input.  Rows that repeat an id and its text are one document
    and keep the same words; any other rows are documents of their own.

    Returns ``columns`` of the input (``id_col`` alone by default), n_words,
    n_removed, removed (spans of removed words), kept_text (if ``with_text``:
    the text without them, otherwise as it was) and kept_sha256 (of the kept
    words joined by single spaces).  A null text has no words.
    """
    keep = [id_col] if columns is None else columns
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"),
                         *(F.col(c).alias(f"keep_{c}") for c in keep if c != id_col))
    place = F.struct(F.col("id").isNull().alias("last"), "id")

    # whole copies: all their passages start earlier, so only the first of them is searched
    texts = source.select("row", F.md5("text").alias("digest"), place.alias("place"))
    copies = stored(texts.join(texts.groupBy("digest").agg(F.min("place").alias("earliest")), "digest")
                    .filter("place > earliest").select("row").distinct(), "copies")
    single = join_small(source.select("row", "text"), copies, ["row"], "left_anti")

    seeds = single.mapInArrow(_seeds(min_words), "seed long, row long, at int")
    spot = F.xxhash64("row", "at")
    repeated = seeds.groupBy("seed").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a < b").select("seed")
    marked = stored(seeds.join(repeated, "seed", "left_semi").groupBy("row").agg(F.collect_set("at").alias("seeds")), "seeds")

    kind = docs.schema[id_col].dataType.simpleString()
    earliest = (source.select("id", "row", "text").join(marked, "row")
                .mapInArrow(_extended(min_words), f"run long, id {kind}, row long, at int")
                .groupBy("run").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "at", "row")).alias("first"))
                .groupBy("first.row").agg(F.collect_list("first.at").alias("earliest")))
    names = ["n_words", "n_removed", "removed", *["kept_text"] * with_text, "kept_sha256"]
    kinds = {"removed": "array<struct<start: long, end: long>>", "kept_text": "string", "kept_sha256": "string"}
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep),
                        *(f"{name} {kinds.get(name, 'long')}" for name in names)])
    return (source.join(marked, "row", "left").join(earliest, "row", "left")
            .join(copies.withColumn("copy", F.lit(True)), "row", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
            .mapInArrow(_cut(min_words, {c: "id" if c == id_col else f"keep_{c}" for c in keep}, names), schema))
