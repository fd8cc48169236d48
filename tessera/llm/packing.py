"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.store import stored
from tessera.llm.text import blocks, buffers, words

CAPACITY = 4096
#: Pieces are packed in groups of about so many tokens; a group leaves one poorly filled sequence at most.
GROUP_TOKENS = 4096 * CAPACITY
_CACHED_WORDS = 1_500_000


class OpenBins:
    """Open bins by remaining capacity: a segment tree finds the tightest that still fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        node = room + self.size
        while node and not self.tree[node]:
            self.tree[node] = True
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of ``need`` or more, and that room."""
        tree, node = self.tree, need + self.size
        while not tree[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.size
        number = self.bins[room].pop()
        if not self.bins[room]:
            tree[node] = False
            while node > 1 and not (tree[node] or tree[node ^ 1]):
                node >>= 1
                tree[node] = False
        return number, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each length (1 to ``capacity``), longest first into the tightest open bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        found = open_bins.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        number, room = found
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            open_bins.add(number, room - length)
    return bins, offsets


class WordTokenizer:
    """A tokenizer whose words never reach across white space, with the ids of known words kept.

    Known words are a sorted array of hashes beside the place of their ids, about 30 bytes a word.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new words; ``hashes`` are in order."""
        found = [encoded.ids for low in range(0, len(texts), 4096)  # an encoding takes much more memory than its ids
                 for encoded in self.tokenizer.encode_batch_fast(texts[low:low + 4096], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        begins = len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins there."""
        found = words(data, offsets)
        hashes, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new[at == len(self.hashes)] = True
        if new.any():
            raw, places = data.tobytes(), first[new]
            self.learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in
                                     zip(found.starts[places].tolist(), found.ends[places].tolist(), strict=True)])
            at = np.searchsorted(self.hashes, hashes)
        at = at[inverse]
        lengths = self.sizes[at].astype(np.int64)
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[at] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        return ids, np.append(0, ends)[found.first]


@lru_cache(maxsize=1)
def load_tokenizer(content: str, job: str) -> WordTokenizer:
    """The tokenizer of one packing job; its known words do not outlive the job's place in the worker."""
    return WordTokenizer(content)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str,
                     text_col: str, with_ids: bool) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut what is longer than ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary: fixed size, sent with the tasks
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(content.value, job)
        for batch in blocks(batches):
            ids, begins = tokenizer.encode(*buffers(batch.column("text")))
            rows: tuple[list, ...] = ([], [], [], [], [], [])
            for row in range(batch.num_rows):
                own = np.append(ids[begins[row]:begins[row + 1]], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    for column, value in zip(rows, (row, piece, start, len(part), zlib.crc32(part.tobytes()),
                                                    part.astype(np.int32) if with_ids else None), strict=True):
                        column.append(value)
            columns = [batch.column("id").take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()),
                       *(pa.array(column, pa.int64()) for column in rows[2:5])]
            if with_ids:
                columns.append(pa.array(rows[5], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' * with_ids}"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY,
         group_tokens: int = GROUP_TOKENS, id_col: str = "doc_id", text_col: str = "text",
         with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``id_col``, piece, start, length, ids_crc32 (of
    the little-endian ids), ids (if ``with_ids``), sequence_id and offset.  A
    null or empty text is one piece that holds ``end_id`` alone.  Repeated rows
    are packed as separate documents; other input columns are not read.

    Full pieces are sequences of their own.  The rest is dealt evenly into
    groups of about ``group_tokens`` tokens, each packed by one task, so the
    number of groups follows the corpus and their size does not.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col, with_ids)
                    .withColumn("number", F.monotonically_increasing_id()), "pieces")
    open_tokens = pieces.filter(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-open_tokens // group_tokens))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")  # one group: bounded by group_tokens
        bins, offsets = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        ids = bins * groups + table.column("group").to_numpy()
        return pa.table({"number": table.column("number"), "sequence_id": ids, "offset": offsets})

    placed = (pieces.filter(F.col("length") < capacity)
              .select("number", "length", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInArrow(run, "number long, sequence_id long, offset long"))
    return (pieces.join(placed, "number", "left")
            .withColumn("sequence_id", F.coalesce("sequence_id", -1 - F.col("number")))
            .withColumn("offset", F.coalesce("offset", F.lit(0).cast("long"))).drop("number"))
