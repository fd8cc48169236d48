"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  A document is taken for toxic when at
least one of its sentences is, so the sentence probabilities are joined by a
noisy-or and the sentence model is trained through it.  The trained model
scores documents and points to the sentences at fault.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import Alphabet, blocks, buffers, mix, words

BUCKETS = 1 << 20
#: Bytes of a word's beginning that are features beside the word itself.
STEMS = (4, 6, 8)
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 10_000
#: ASCII letters and digits, and all bytes of other scripts, make up words.
LETTERS = Alphabet(~np.array([chr(b).isalnum() or b >= 128 for b in range(256)]), lower=True)
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


#: Bias, slope and shift of a model without labels.
UNTAUGHT = -10.0, 0.0, -5.0


class Sentences(NamedTuple):
    """Sentences of a block of texts: features of their words, and their places."""

    features: np.ndarray  # a row per distinct word of a sentence: the word and its stems
    starts: np.ndarray    # first word of each sentence
    text: np.ndarray      # the text of each sentence
    spans: np.ndarray     # byte range of each sentence within its text


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Sentences end at full stops, question and exclamation marks and line ends."""
    found = words(data, offsets, LETTERS)
    if not len(found.starts):
        return Sentences(np.zeros((0, 1 + len(STEMS)), np.int32), *[np.zeros(0, np.int64)] * 2, np.zeros((0, 2), np.int64))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    part = np.cumsum(_STOPS[data], dtype=np.int64)[found.starts]
    new = np.ones(len(text), bool)
    new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(text)) - 1
    spans = np.stack([found.starts[starts], found.ends[last]], 1) - offsets[text[starts], None]
    # a word that a sentence repeats counts once
    once = np.sort(np.unique(mix(found.hashes + np.cumsum(new).astype(np.uint64)), return_index=True)[1])
    text, starts, at, ends = text[starts], np.searchsorted(once, starts), found.starts[once], found.ends[once]
    features, stem = [found.hashes[once]], np.zeros(len(once), np.uint64)
    for k in range(max(STEMS)):
        byte = LETTERS.codes[data[np.minimum(at + k, len(data) - 1)]]
        stem = (stem + np.where(at + k < ends, byte, np.uint64(0))) * np.uint64(0xD6E8FEB86659FD93)
        if k + 1 in STEMS:
            features.append(mix(stem + np.uint64(k)))
    return Sentences(np.stack([(f % np.uint64(BUCKETS)).astype(np.int32) for f in features], 1), starts, text, spans)


def read_sentences(texts: pa.Array) -> Sentences:
    """Sentences of many texts, split a block at a time to save memory."""
    parts, word, text = [], 0, 0
    for batch in blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), limit=1 << 20):
        found = split_sentences(*buffers(batch.column("text")))
        parts.append(found._replace(starts=found.starts + word, text=found.text + text))
        word, text = word + len(found.features), text + batch.num_rows
    return Sentences(*map(np.concatenate, zip(*parts, strict=True)))


class Model(NamedTuple):
    """Weights of hashed features, the log-odds of a sentence without any, and the document scores' calibration."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def sentence_odds(self, found: Sentences) -> np.ndarray:
        """Log-odds of each sentence."""
        if not len(found.starts):
            return np.zeros(0)
        return np.add.reduceat(self.weights[found.features].sum(1), found.starts) + self.bias

    def text_odds(self, odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Noisy-or: log-odds for each text that one of its sentences at least is toxic."""
        clean = np.minimum(-np.bincount(text, np.logaddexp(0, odds), texts), -1e-9)
        return np.log(-np.expm1(clean)) - clean

    def score(self, odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Calibrated probability that each text is toxic."""
        return np.exp(-np.logaddexp(0, -self.slope * self.text_odds(odds, text, texts) - self.shift))


def fit(found: Sentences, toxic: np.ndarray, epochs: int = 20, rate: float = 0.6,
        batch: int = 512, min_texts: int = 3, seed: int = 7) -> Model:
    """Maximise the likelihood of the document labels through the noisy-or (AdaGrad).

    Features found in fewer than ``min_texts`` documents keep no weight.
    """
    texts = len(toxic)
    rare = _rare(found, min_texts)
    weights, seen, bias, bias_seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3), -6.0, 1e-3
    ends = np.append(found.starts[1:], len(found.features))
    first = np.searchsorted(found.text, np.arange(texts + 1))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(texts), -(-texts // batch)):
            mine = np.concatenate([np.arange(first[r], first[r + 1]) for r in rows]) if len(rows) else rows
            if not len(mine):
                continue
            lengths = ends[mine] - found.starts[mine]
            begins = np.cumsum(lengths) - lengths
            at = np.repeat(found.starts[mine] - begins, lengths) + np.arange(lengths.sum())
            features = found.features[at]
            odds = np.add.reduceat(weights[features].sum(1), begins) + bias
            clean = np.zeros(texts)
            np.add.at(clean, found.text[mine], -np.logaddexp(0, odds))
            none = np.exp(np.minimum(clean[found.text[mine]], -1e-9))
            p = np.exp(-np.logaddexp(0, -odds))
            slope = np.where(toxic[found.text[mine]] > 0, -p * none / (1 - none), p) / len(rows)
            step = np.bincount(features.ravel(), np.repeat(slope, lengths * features.shape[1]), BUCKETS)
            step[rare] = 0
            seen += step ** 2
            weights -= rate * step / np.sqrt(seen)
            bias_seen += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_seen)
    return Model(weights.astype(np.float32), float(bias))


def calibrate(model: Model, found: Sentences, toxic: np.ndarray) -> Model:
    """Fit slope and shift of the document scores on documents the weights have not seen."""
    odds = model.text_odds(model.sentence_odds(found), found.text, len(toxic))
    x, prior = np.stack([odds, np.ones(len(odds))], 1), np.array([1.0, 0.0])
    at = prior.copy()
    for _ in range(30):  # Newton steps, held near the prior where the labels say little
        p = np.exp(-np.logaddexp(0, -x @ at))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, x.T @ (p - toxic) + (at - prior)), -1, 1)
    return model._replace(slope=float(max(at[0], 0.1)), shift=float(at[1]))


def _rare(found: Sentences, least: int) -> np.ndarray:
    """Which buckets occur in fewer than ``least`` texts."""
    lengths = np.diff(np.append(found.starts, len(found.features)))
    text, counts = np.repeat(found.text, lengths), np.zeros(BUCKETS, np.int64)
    for feature in found.features.T:
        pairs = np.sort(text * BUCKETS + feature)
        counts += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])] % BUCKETS, minlength=BUCKETS)
    return counts < least


def train(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> Model:
    """Fit the model on up to ``sample`` labelled documents for which ``usable`` holds.

    ``labels`` has ``id_col`` and toxic (0 or 1).  The documents are chosen by a
    hash of their id, so the same tables give the same model.  Without any, every
    text scores near 0, so that nothing is taken for toxic.
    """
    chosen = (labels.filter(usable & F.col("toxic").isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
            .select("text", "toxic", F.xxhash64(id_col, "text").alias("order")).toArrow().sort_by("order"))
    if not rows.num_rows:
        return Model(np.zeros(BUCKETS, np.float32), *UNTAUGHT)
    kept_back = rows.num_rows // 5
    texts, toxic = rows.column("text").combine_chunks(), rows.column("toxic").to_numpy()
    model = fit(read_sentences(texts[kept_back:]), toxic[kept_back:])
    return calibrate(model, read_sentences(texts[:kept_back]), toxic[:kept_back]) if kept_back else model


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", columns: list[str] | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Score every whole text.

    Returns ``columns`` of the input (all by default; those named like a result
    are left out), score (0 to 1), predicted (1 from ``threshold`` on) and
    sentences: byte start, byte end and score of each sentence that is itself
    more likely toxic than not.  A null or empty text scores like a text without
    toxic sentences: near 0.  One pass without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: a weight a bucket
    names = ["score", "predicted", "sentences"]
    keep = [c for c in (docs.columns if columns is None else columns) if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches, text_col, 2 << 20):
            found = split_sentences(*buffers(batch.column(text_col)))
            odds = model.sentence_odds(found)
            score = model.score(odds, found.text, batch.num_rows).astype(np.float64)
            guilty = np.flatnonzero(odds >= 0)
            counts = np.bincount(found.text[guilty], minlength=batch.num_rows)
            spans = pa.StructArray.from_arrays(
                [pa.array(found.spans[guilty, 0]), pa.array(found.spans[guilty, 1]), pa.array(1 / (1 + np.exp(-odds[guilty].astype(np.float64))))],
                names=["start", "end", "score"])
            sentences = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(score),
                                              pa.array((score >= threshold).astype(np.int32)), sentences], names=[*keep, *names])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*{*keep, text_col}).mapInArrow(
        run, fields + "score double, predicted int, sentences array<struct<start: long, end: long, score: double>>")
