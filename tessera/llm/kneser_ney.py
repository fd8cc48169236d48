"""Interpolated modified Kneser-Ney model of a corpus, of any order from word pairs on.

Spark first counts the words and numbers them, frequent ones first, so that
n-grams of numbers take few bytes.  These are counted in shards by their last two
words, so that a shard alone tells the counts of all shorter n-grams down to pairs.  It becomes sorted arrays
(hash and count) in the shared folder, and scoring tasks map these files into
memory, so the model grows with the corpus without passing through the driver
or having to fit into a task's memory.

Hashes of n-grams are in buckets by their first bits, which are then not stored;
32 more bits tell the few n-grams of a bucket apart.  Single words keep all bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import new_folder
from tessera.llm.text import LOWER, blocks, buffers, mix, words

#: Hash of the token that ends a text; no word has it but by chance.
END = np.uint64(2)
#: Numbers for what lies before a text's begin, for the begin, for words unknown to the model, and for its first word.
NOTHING, BEGIN, UNKNOWN, FIRST = (np.uint64(x) for x in range(4))
#: Bytes of training text for each shard of n-grams, and tokens that a counting task sorts at once.
SHARD_BYTES, TASK_TOKENS = 16 << 20, 6 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Instead of a shard: marks the rows that carry totals.
TOTALS = -1
#: Stored counts take one byte; those from here on are kept beside them.
LARGE = 255
#: Keys in a bucket of a sorted array, on average, at most.
BUCKET_KEYS = 8


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token, and where each text begins; every text has an end token."""
    found = words(data, offsets, LOWER)
    first = found.first + np.arange(len(found.first))
    out = np.full(first[-1], END)
    out[np.delete(np.arange(first[-1]), first[1:] - 1)] = found.hashes
    return out, first


def with_history(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-gram that ends in each token, as one array for each of its words; ``starts`` are the texts' first tokens."""
    grams = [tokens]
    for edge in (BEGIN, *[NOTHING] * (order - 2)):
        before = np.empty_like(tokens)
        before[1:] = grams[0][:-1]
        before[starts] = edge
        grams.insert(0, before)
    return grams


def gram_hashes(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams without their last word, and of the whole n-grams."""
    context = whole = mix(grams[0])
    for word in grams[1:]:
        context, whole = whole, mix(whole * _PAIR + word)
    return context, whole


def spread(shards: int) -> int:
    """Over how many shards the n-grams with one word before the last are dealt, as some words are very frequent."""
    return min(8, 1 + shards // 32)


def shard_of(before: np.ndarray, part: np.ndarray, shards: int) -> np.ndarray:
    """Shard of n-grams by the word before the last, and by the part that their last word belongs to."""
    return ((mix(before) % np.uint64(shards) + part) % np.uint64(shards)).astype(np.int64)


def part_of(after: np.ndarray, shards: int) -> np.ndarray:
    return (mix(after) >> np.uint64(32)) % np.uint64(spread(shards))


def by_shard(shard: np.ndarray, shards: int) -> np.ndarray:
    """Stable order by shard."""
    return np.argsort(shard.astype(np.uint16 if shards <= 1 << 16 else np.uint32), kind="stable")


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(values[order], new) if len(new) else values[:0]


def _pack(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per shard with each column's values as bytes; ``shards`` is in order."""
    bounds = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])[:len(shards)])
    ends = np.append(bounds[1:], len(shards))
    arrays = [pa.array([c[a:b].tobytes() for a, b in zip(bounds, ends, strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(shards[bounds], pa.int64()), *arrays],
                                      names=["shard", *(f"c{i}" for i in range(len(columns)))])


def _unpack(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)


def shrink(values: np.ndarray) -> bytes:
    """Compress whole numbers by the planes of their bytes, as the high bytes and those of sorted numbers are much alike."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unshrink(data: bytes, n: int, width: int) -> np.ndarray:
    """``n`` whole numbers of ``width`` bytes."""
    planes = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(f"u{width}").ravel()


def bucket_bits(keys: int) -> int:
    """How many first bits of a hash name its bucket in an array of so many keys."""
    return max(1, (keys // BUCKET_KEYS).bit_length())


def split_keys(keys: np.ndarray, bits: int, kept: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each key, and the bits after those that name it."""
    rest = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * kept.itemsize)
    return (keys >> np.uint64(64 - bits)).astype(np.int64), rest.astype(kept)


def find_keys(rest: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys are in a stored array, and their places there."""
    bucket, want = split_keys(keys, (len(starts) - 1).bit_length() - 1, rest.dtype)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high, last = end, len(rest) - 1
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        after = (rest[np.minimum(middle, last)] < want) & (low < high)
        low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
    hit = np.flatnonzero((low < end) & (rest[np.minimum(low, last)] == want))
    return hit, low[hit]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task replaces it whole."""
    temporary = f"{folder}/{name}.{os.getpid()}.tmp"
    with open(temporary, "wb") as file:
        np.save(file, values)
    os.replace(temporary, f"{folder}/{name}.npy")


def save_keys(folder: str, kind: str, shard: int, keys: np.ndarray, kept: type = np.uint32) -> None:
    """Write sorted keys, of which the type ``kept`` holds the bits after the bucket's."""
    bits = bucket_bits(len(keys))
    bucket, rest = split_keys(keys, bits, np.dtype(kept))
    _save(folder, f"{kind}-starts-{shard}", np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32))
    _save(folder, f"{kind}-{shard}", rest)


def save_figures(folder: str, kind: str, shard: int, keys: np.ndarray, figures: np.ndarray) -> None:
    """Write sorted keys and their rows of figures; a shard without keys has no files."""
    if not len(keys):
        return
    large = np.flatnonzero(figures.ravel() >= LARGE)
    if len(large):
        _save(folder, f"{kind}-large-{shard}", np.stack([large, figures.ravel()[large]]))
    _save(folder, f"{kind}-figures-{shard}", np.minimum(figures, LARGE).astype(np.uint8))
    save_keys(folder, kind, shard, keys)


@lru_cache(maxsize=1 << 16)
def _load(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def places(folder: str, files: frozenset[str], kind: str, shards: int, shard: np.ndarray,
           keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: which of the keys are in its arrays, and where; fastest if the keys are in order."""
    order = by_shard(shard, shards)
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        if f"{kind}-{number}.npy" in files:
            mine = order[bounds[number]:bounds[number + 1]]
            hit, at = find_keys(_load(f"{folder}/{kind}-{number}.npy"), _load(f"{folder}/{kind}-starts-{number}.npy"), keys[mine])
            yield number, mine[hit], at


def number_words(folder: str, files: frozenset[str], shards: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each word in the model, and how often it occurs in training; hashes are distinct and in order."""
    numbers, counts = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes), np.int64)
    for shard, mine, at in places(folder, files, "words", shards, (hashes % np.uint64(shards)).astype(np.int64), hashes):
        numbers[mine] = _load(f"{folder}/words-ranks-{shard}.npy")[at] * np.uint64(shards) + np.uint64(shard) + FIRST
        counts[mine] = _load(f"{folder}/words-counts-{shard}.npy")[at]
    return numbers, counts


def count_words(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of each few blocks of texts with their counts, packed by shard."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        word, count = add_up(*(np.concatenate(x) for x in zip(*held, strict=True)))
        part = (word % np.uint64(shards)).astype(np.int64)
        at = by_shard(part, shards)
        return _pack(part[at], word[at], count[at])

    for batch in blocks(batches):
        held.append(np.unique(tokens(*buffers(batch.column("text")))[0], return_counts=True))
        if sum(len(word) for word, _ in held) >= TASK_TOKENS:
            yield flush()
            held = []
    if held:
        yield flush()


def merge_words(table: pa.Table, folder: str) -> pa.Table:
    """Save one shard of the vocabulary, ranked by count, and return its totals."""
    shard = table.column("shard")[0].as_py()
    word, count = add_up(_unpack(table, "c0", np.uint64), _unpack(table, "c1", np.int64))
    rank = np.empty(len(word), np.uint64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(word), dtype=np.uint64)
    _save(folder, f"words-ranks-{shard}", rank)
    _save(folder, f"words-counts-{shard}", count)
    save_keys(folder, "words", shard, word, np.uint64)
    return pa.table({"tokens": [int(count.sum())], "types": [len(word)]})


def count_grams(batches: Iterator[pa.RecordBatch], folder: str, files: frozenset[str], shards: int, order: int) -> Iterator[pa.RecordBatch]:
    """N-grams of a task's texts with their counts, packed by shard.

    ``n`` n-grams are written as ``words``, the numbers of all first words, then
    of all second ones and so on, and ``counts``, both compressed, with the bytes
    that each entry takes as ``width`` and ``count_width``.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def flush() -> Iterator[pa.RecordBatch]:
        starts = np.concatenate([first + begin for (_, first), begin in zip(held, np.cumsum([0, *(len(t) for t, _ in held[:-1])]), strict=True)])
        vocabulary, codes = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        numbers = number_words(folder, files, shards, vocabulary)[0]
        # codes follow the order of the words' numbers, after those of the two marks
        at = np.argsort(numbers)
        code = np.empty(len(at), np.uint32)
        code[at] = np.arange(2, len(at) + 2, dtype=np.uint32)
        numbers = np.concatenate([[NOTHING, BEGIN], numbers[at]])
        grams = with_history(code[codes], starts, order)
        shard = shard_of(numbers, np.uint64(0), shards)[grams[-2]] + part_of(numbers, shards)[grams[-1]].astype(np.int64)
        shard %= shards
        alike = gram_hashes([g.astype(np.uint64) for g in grams])[1] >> np.uint64(24)
        at = np.argsort(grams[-2].astype(np.uint64) << np.uint64(40) | alike)
        at = at[by_shard(shard[at], shards)]
        shard, grams = shard[at], [g[at] for g in grams]
        new = np.append(True, shard[1:] != shard[:-1])
        for g in grams:
            new[1:] |= g[1:] != g[:-1]
        new = np.flatnonzero(new)
        counts = np.diff(np.append(new, len(at)))
        shard, grams = shard[new], [g[new] for g in grams]
        numbers = numbers.astype(np.min_scalar_type(numbers[-1]))
        bounds = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(shard)], strict=True):
            count = counts[a:b].astype(np.min_scalar_type(counts[a:b].max()))
            yield pa.RecordBatch.from_pydict({
                "shard": [int(shard[a])], "n": [b - a], "words": [shrink(numbers[np.concatenate([g[a:b] for g in grams])])],
                "width": [numbers.itemsize], "counts": [shrink(count)], "count_width": [count.itemsize]})

    for batch in blocks(batches):
        found, first = tokens(*buffers(batch.column("text")))
        held.append((found, first[:-1]))
        waiting += len(found)
        if waiting >= TASK_TOKENS:
            yield from flush()
            held, waiting = [], 0
    if waiting:
        yield from flush()


def read_grams(table: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """What ``count_grams`` has packed for one shard: an array for each word of the n-grams, and their counts."""
    parts, counts = [], []
    for n, numbers, width, count, count_width in zip(*(table.column(c).to_pylist() for c in ("n", "words", "width", "counts", "count_width")), strict=True):
        parts.append(unshrink(numbers, n * order, width).reshape(order, n).astype(np.uint64))
        counts.append(unshrink(count, n, count_width).astype(np.int64))
    return list(np.concatenate(parts, axis=1)), np.concatenate(counts)


def merge_grams(table: pa.Table, folder: str, shards: int, order: int) -> pa.Table:
    """Save one shard's n-grams of all orders, and return how many words come before each word, packed by its shard.

    Shorter n-grams count the different words before them; at a text's begin,
    where there are none, they count how often they occur.
    """
    shard = table.column("shard")[0].as_py()
    grams, counts = read_grams(table, order)
    sizes = []
    for size in range(order, 1, -1):
        context, keys = gram_hashes(grams)
        at = np.argsort(keys)
        keys = keys[at]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts, at = keys[new], np.add.reduceat(counts[at], new), at[new]
        grams, context = [g[at] for g in grams], context[at]
        whole = grams[0] != NOTHING
        own = counts[whole]
        save_figures(folder, f"grams{size}", shard, keys[whole], own)
        one, two = own == 1, own == 2
        save_figures(folder, f"contexts{size}", shard, *add_up(context[whole], np.stack([own, one, two, ~(one | two)], 1)))
        sizes.insert(0, count_sizes(own))
        grams, counts = grams[1:], np.where(whole, 1, counts)
    word, before = add_up(grams[0], counts)
    part = ((word - FIRST) % np.uint64(shards)).astype(np.int64)
    at = by_shard(part, shards)
    totals = pa.RecordBatch.from_pydict({"shard": [TOTALS], "c0": [np.concatenate(sizes).tobytes()], "c1": [b""]})
    return pa.Table.from_batches([_pack(part[at], word[at], before[at]), totals])


def merge_before(table: pa.Table, folder: str, order: int) -> pa.Table:
    """Save how many different words come before each word of a shard, by the word's rank, and return their totals."""
    shard = table.column("shard")[0].as_py()
    if shard == TOTALS:
        sizes = _unpack(table, "c0", np.int64).reshape(-1, 4 * (order - 1)).sum(0)
        return pa.table({"pairs": [0], "sizes": [[0] * 4 + sizes.tolist()]})
    # each word of the training texts ends an n-gram, so that numbers in order are ranks in order
    _, before = add_up(_unpack(table, "c0", np.uint64), _unpack(table, "c1", np.int64))
    _save(folder, f"before-{shard}", before)
    return pa.table({"pairs": [int(before.sum())], "sizes": [count_sizes(before).tolist() + [0] * 4 * (order - 1)]})


def count_sizes(counts: np.ndarray) -> np.ndarray:
    """How many of the counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(sizes: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    n1, n2, n3, n4 = (float(x) for x in sizes)
    if not (n1 and n2 and n3):  # too few n-grams for the estimate
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.95, 2.95])


class Model(NamedTuple):
    """Where the arrays are, and the totals that scoring needs."""

    folder: str
    shards: int
    order: int
    tokens: int
    types: int
    pairs: int
    discounts: list[np.ndarray]  # of words, pairs and so on
    word_sizes: np.ndarray  # words with one, two and more different words before them
    files: frozenset[str]  # all arrays; one that is missing later is an error, not an unknown n-gram

    def look_up(self, kind: str, width: int, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Stored figures of the keys, ``width`` for each, zeros where they are unknown."""
        out = np.zeros((len(keys), width), np.int64)
        for number, mine, at in places(self.folder, self.files, kind, self.shards, shard, keys):
            figures = _load(f"{self.folder}/{kind}-figures-{number}.npy")[at].reshape(-1, width).astype(np.int64)
            row, column = np.nonzero(figures == LARGE)
            if len(row):
                large, values = _load(f"{self.folder}/{kind}-large-{number}.npy")
                figures[row, column] = values[np.searchsorted(large, at[row] * width + column)]
            out[mine] = figures
        return out

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, and how often it occurs in training."""
        hashes, inverse = np.unique(hashes, return_inverse=True)
        numbers, counts = number_words(self.folder, self.files, self.shards, hashes)
        return numbers[inverse], counts[inverse]

    def before(self, numbers: np.ndarray) -> np.ndarray:
        """How many different words come before each word."""
        out = np.zeros(len(numbers), np.int64)
        known = np.flatnonzero(numbers >= FIRST)
        rank, shard = (x.astype(np.int64) for x in np.divmod(numbers[known] - FIRST, np.uint64(self.shards)))
        for number in np.unique(shard).tolist():
            mine = np.flatnonzero(shard == number)
            out[known[mine]] = _load(f"{self.folder}/before-{number}.npy")[rank[mine]]
        return out

    def contexts(self, size: int, before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each context of n-grams of a size: their counts' sum, and how many have counts of 1, 2 and more."""
        hashes, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        return sum(self.look_up(f"contexts{size}", 4, shard_of(before[first], np.uint64(part), self.shards), hashes)
                   for part in range(spread(self.shards)))[inverse]

    def probabilities(self, grams: list[np.ndarray]) -> np.ndarray:
        """Probability of the last word of each n-gram after the others."""
        size, discount = len(grams), self.discounts[len(grams) - 1]
        if size == 1:
            numbers, inverse = np.unique(grams[0], return_inverse=True)
            seen = self.before(numbers)
            spare = self.word_sizes @ discount[1:] / self.pairs if self.pairs else 1.0
            return ((seen - discount[np.minimum(seen, 3)]) / max(1, self.pairs) + spare / (self.types + 1))[inverse]
        context, keys = gram_hashes(grams)
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        grams, context = [g[first] for g in grams], context[first]
        counts = self.look_up(f"grams{size}", 1, shard_of(grams[-2], part_of(grams[-1], self.shards), self.shards), keys)[:, 0]
        figures = self.contexts(size, grams[-2], context)
        total = np.maximum(figures[:, 0], 1)
        back = np.where(figures[:, 0] > 0, figures[:, 1:] @ discount[1:] / total, 1.0)
        return ((counts - discount[np.minimum(counts, 3)]) / total + back * self.probabilities(grams[1:]))[inverse]


def shared_path(folder: str) -> str:
    """A shared folder as a path that tasks can map into memory."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's arrays are memory-mapped and need a mounted shared folder, not {folder}")
    return url.path


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None, order: int = 2) -> Model:
    """Count all texts of ``docs`` and store the model below the shared work folder.

    Each word is predicted from the ``order - 1`` words before it.
    """
    if order < 2:
        raise ValueError(f"the model needs an order of 2 or more, not {order}")
    folder = shared_path(folder or new_folder(docs, "ngrams"))
    os.makedirs(folder, exist_ok=True)
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 8 + size // SHARD_BYTES
    tokens, types = (texts.mapInArrow(lambda batches: count_words(batches, shards), "shard long, c0 binary, c1 binary")
                     .groupBy("shard").applyInArrow(lambda table: merge_words(table, folder), "tokens long, types long")
                     .agg(F.sum("tokens"), F.sum("types")).first())
    files = frozenset(os.listdir(folder))
    rows = (texts.mapInArrow(lambda batches: count_grams(batches, folder, files, shards, order),
                             "shard long, n long, words binary, width long, counts binary, count_width long")
            .groupBy("shard").applyInArrow(lambda table: merge_grams(table, folder, shards, order), "shard long, c0 binary, c1 binary")
            .groupBy("shard").applyInArrow(lambda table: merge_before(table, folder, order), "pairs long, sizes array<long>")
            .agg(F.sum("pairs"), *(F.sum(F.col("sizes")[i]) for i in range(4 * order))).first())
    types, pairs, *sizes = (x or 0 for x in (types, *rows))
    return Model(folder, int(shards), order, tokens or 0, types, pairs, [discounts(sizes[i:i + 4]) for i in range(0, 4 * order, 4)],
                 np.array([sizes[0], sizes[1], types - sizes[0] - sizes[1]], float), frozenset(os.listdir(folder)))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Score every whole text with the model and with smoothed word frequencies.

    Returns ``columns`` of the input (all by default; those named like a result
    are left out), n_tokens (words and one end), n_known (tokens seen in
    training), base_score (add-one word frequencies), score (the model's log10
    probability) and perplexity.  A null or empty text is its end token alone.
    """
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    names = [part.split()[0] for part in schema.split(", ")]
    keep = [c for c in (docs.columns if columns is None else columns) if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text_col):
            found, first = tokens(*buffers(batch.column(text_col)))
            numbers, counts = model.words(found)
            logs = np.log10(model.probabilities(with_history(numbers, first[:-1], model.order)))
            base = np.log10((counts + 1) / (model.tokens + model.types + 1))
            length = np.diff(first)
            score = np.add.reduceat(logs, first[:-1])
            results = [length, np.add.reduceat((counts > 0).astype(np.int64), first[:-1]),
                       np.add.reduceat(base, first[:-1]), score, 10 ** (-score / length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, results)], names=[*keep, *names])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*{*keep, text_col}).mapInArrow(run, fields + schema)
