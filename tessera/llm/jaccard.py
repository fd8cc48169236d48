"""Exact Jaccard join of shingle sets with set-relation skipping.

Two sets that are similar enough share a shingle among the first few of each,
when the shingles are ordered from rare to frequent.  An inverted index of
those prefixes therefore finds every link.  The entries of a list are joined pair
by pair, so a frequent shingle's list of unlike sets costs the square of its
length.  Relations between sets spare most pairs any further work:

* a pair is dropped if the shared shingle lies too deep in either set to leave
  room for the needed overlap, or if the sizes differ too much;
* each entry carries the parities of its set, which prove most pairs that share
  only a frequent shingle to differ too much;
* each list first compares its front set with all others.  Sets found similar
  to it share its answers, so later only pairs are compared that these answers
  have not yet brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.llm.store import join_small, stored
from tessera.llm.text import LOWER, blocks, buffers, mix, ngrams, words

#: Frequencies are kept for so many buckets of shingles; they only decide the order, never the result.
BUCKETS = 1 << 22
#: Occurrences from which a task reports a bucket.
REPORTED = 8
#: Each set has the parity of its shingles in so many classes.
PARITIES = 256


class Similarity(NamedTuple):
    """Sets of ``words``-word shingles are linked from ``percent`` of overlap in their union on."""

    words: int = 5
    percent: int = 80


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, one text after the other, and where each begins.

    A text of fewer than ``n`` words has its whole sequence as the one shingle.
    """
    found = words(data, offsets, LOWER)
    grams, parts = ngrams(found.hashes, n), []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= n:
            own = np.sort(grams[a:b - n + 1])
            parts.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            parts.append(mix(ngrams(found.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else grams[:0])
    return np.concatenate([*parts, grams[:0]]), np.cumsum([0, *map(len, parts)])


def digest(sets: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """A number for each set that does not depend on the order of its shingles."""
    total = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets + np.uint64(salt)), out=total[1:])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def parities(own: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each class, as bits.

    Two sets differ in at least as many shingles as in parities.
    """
    odd = np.bincount((own % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequency_classes(texts: DataFrame, n: int) -> np.ndarray:
    """For each bucket of shingles, the binary logarithm of its occurrences if they are many, else 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in blocks(batches):
            grams = ngrams(words(*buffers(batch.column("text")), LOWER).hashes, n)
            counts += np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        often = np.flatnonzero(counts >= REPORTED)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], names=["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS rows at most
    classes = np.zeros(BUCKETS, np.uint8)
    classes[rows.column("bucket").to_numpy()] = np.log2(np.maximum(rows.column("n").to_numpy(), 1)).astype(np.uint8)
    return classes


def prefixes(texts: DataFrame, like: Similarity) -> DataFrame:
    """For each row: id, n_shingles, a 128-bit digest of the set (low, high), its parities and its prefix.

    A prefix token is a shingle's hash whose last byte is its frequency class.
    """
    classes = texts.sparkSession.sparkContext.broadcast(frequency_classes(texts, like.words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets, first = shingle_sets(*buffers(batch.column("text")), like.words)
            kind = classes.value[(sets % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
            order = (kind << np.uint64(56)) | (sets >> np.uint64(8))
            sizes = np.diff(first)
            parts, odd = [], []
            for a, b, size in zip(first[:-1].tolist(), first[1:].tolist(), sizes.tolist(), strict=True):
                want = size + (-like.percent * size) // 100 + 1 if size else 0
                own = order[a:b]
                odd.append(parities(sets[a:b]))
                parts.append(np.sort(np.partition(own, want - 1)[:want] if want < size else own))
            tokens = np.concatenate([*parts, order[:0]])
            tokens = (tokens << np.uint64(8)) | (tokens >> np.uint64(56))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(tokens.view(np.int64)))
            digests = [pa.array(digest(sets, first, k)) for k in (1, 2)]
            odd = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * (PARITIES // 64), pa.int32()),
                                           pa.array(np.concatenate([*odd, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes.astype(np.int32)), *digests, odd, lists],
                                             names=["id", "n_shingles", "low", "high", "odd", "prefix"])

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), *(T.StructField(*x) for x in (
        ("n_shingles", T.IntegerType()), ("low", T.LongType()), ("high", T.LongType()),
        ("odd", T.ArrayType(T.LongType())), ("prefix", T.ArrayType(T.LongType()))))])
    return texts.mapInArrow(run, schema)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, parities and positions in a shared list leave room for the needed overlap."""
    need = f"ceil({percent} * ({a}.size + {b}.size) / (100D + {percent}))"
    differ = " + ".join(f"bit_count({a}.odd[{i}] ^ {b}.odd[{i}])" for i in range(PARITIES // 64))
    return F.expr(f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) "
                  f"AND least({a}.size - {a}.at, {b}.size - {b}.at) >= {need} "
                  f"AND {differ} <= {a}.size + {b}.size - 2 * {need}")


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes must share."""
    return -(-percent * (a + b) // (100 + percent))


def plausible(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Those of the pairs (a, b) whose prefixes leave room for the needed overlap.

    Up to the smaller of their last tokens, two prefixes tell exactly what the
    sets share; of the rest no more can be shared than the smaller set has left.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in "xy":
                tokens = batch.column(side)
                values = tokens.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                sides.append(((values >> np.uint64(8)) | (values << np.uint64(56)),
                              np.cumsum(np.append(0, tokens.value_lengths().to_numpy(zero_copy_only=False))).tolist(),
                              batch.column(f"{side}_size").to_pylist()))
            (x, x_at, x_sizes), (y, y_at, y_sizes) = sides
            keep = []
            for i, (m, n) in enumerate(zip(x_sizes, y_sizes, strict=True)):
                a, b = x[x_at[i]:x_at[i + 1]], y[y_at[i]:y_at[i + 1]]
                last = min(a[-1], b[-1])
                a, b = a[:np.searchsorted(a, last, "right")], b[:np.searchsorted(b, last, "right")]
                both = np.sort(np.concatenate([a, b]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(shared + min(m - len(a), n - len(b)) >= needed_overlap(m, n, like.percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    known = join_small(sets.select("node", "n_shingles", "prefix"), nodes, ["node"], "left_semi")
    return stored(pairs.join(known.toDF("a", "x_size", "x"), "a").join(known.toDF("b", "y_size", "y"), "b").mapInArrow(run, "a long, b long"), "plausible")


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    pairs = plausible(pairs, sets, like)
    needed = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
                    .select("node", "id", "low"), "compared")
    # an id may stand for several texts: the digest tells which one is meant
    found = join_small(texts.withColumn("known", F.col("id").isNotNull()).withColumn("id", F.coalesce("id", F.lit(0))),
                       needed.withColumn("known", F.col("id").isNotNull()).withColumn("id", F.coalesce("id", F.lit(0))),
                       ["id", "known"], "inner").select("node", "low", "text")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets_, first = shingle_sets(*buffers(batch.column("text")), like.words)
            right = np.flatnonzero(digest(sets_, first, 1) == batch.column("low").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(right)),
                                              pa.array([sets_[first[i]:first[i + 1]].tobytes() for i in right], pa.binary())],
                                             names=["node", "shingles"])

    contents = stored(found.mapInArrow(check, "node long, shingles binary").dropDuplicates(["node"]), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, left = [], None, None
            for row, (a, x, y) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "x", "y")), strict=True)):
                if a != last:
                    last, left = a, np.frombuffer(x, np.uint64)
                right = np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([left, right]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= like.percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(contents.withColumnsRenamed({"node": "b", "shingles": "y"}), "b")
                  .join(contents.withColumnsRenamed({"node": "a", "shingles": "x"}), "a")
                  .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"), "similar")


def similar_groups(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that similar shingle sets link, directly or through others.

    Returns ``id_col``, n_shingles and component_id, the smallest id of the
    group.  Words are lower-cased in A-Z.  Documents without words are linked
    with nothing and stand for themselves.  Rows that repeat an id are separate
    documents; rows without an id take part, and their component_id is null only
    if the whole group has none.  Other columns of the input are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(prefixes(texts, like), "prefixes")
    # equal sets are one node: copies add nothing to the index
    key = ["low", "high", "n_shingles"]
    sets = stored(rows.filter("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("id"), F.any_value("odd").alias("odd"),
                                                                  F.any_value("prefix").alias("prefix"))
                  .withColumn("node", F.monotonically_increasing_id()), "sets")

    entries = sets.select("node", F.col("n_shingles").alias("size"), F.inline(F.transform("prefix", lambda token, at: F.struct(
        at.alias("at"), token.alias("token"), F.when(at > 0, F.element_at("prefix", at)).alias("previous")))))
    lists = stored(entries.join(entries.groupBy("token").count().filter("count > 1").select("token"), "token", "left_semi")
                   .join(sets.select("node", "odd"), "node"), "lists")
    front = lists.groupBy("token").agg(F.min(F.struct("at", "size", "node", "odd")).alias("x"))
    first = verified(_pairs(front, lists.select("token", F.struct("node", "size", "at", "odd").alias("y")), like, F.lit(True)), sets, texts, like)

    # what the first answers have brought together needs no more comparisons
    groups = connected_components(first)
    known = stored(lists.join(groups, "node", "left").select("token", F.struct(
        "node", "size", "at", "odd", "previous", F.coalesce("component", "node").alias("component")).alias("y")), "known")
    front = known.groupBy("token").agg(F.min(F.struct("y.at", "y.size", "y.node", "y.component")).alias("front"))
    still_open = (known.join(front, "token").filter("y.component != front.component")
                  .select("token", F.col("y").alias("x"), F.col("front.node").alias("front")))
    # two sets that also share the token before this one have met in that token's list
    rest = _pairs(still_open, known, like, F.expr(
        "x.component != y.component AND y.node != front AND NOT coalesce(x.previous = y.previous, false)"))
    links = first.union(verified(rest, sets, texts, like))

    labels = connected_components(links)
    groups = sets.join(labels, "node", "left").select(*key, "id", F.coalesce("component", "node").alias("component"))
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    nodes = groups.join(names, "component").select(*key, "component_id")
    return (rows.select("id", *key).join(nodes, key, "left")
            .select(F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _pairs(left: DataFrame, right: DataFrame, like: Similarity, wanted: Column) -> DataFrame:
    """Distinct pairs of nodes from entries ``x`` and ``y`` of one list that may be similar enough."""
    return stored(left.join(right, "token").filter("x.node != y.node").filter(wanted).filter(may_link("x", "y", like.percent))
                  .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "pairs")
