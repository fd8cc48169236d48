"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard becomes a
hierarchical graph whose layers are flat arrays of neighbour numbers, stored as
a row of a table.  Queries walk all graphs in blocks, and the shards' best
answers are merged and scored anew on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored

SHARD_VECTORS = 8192
#: Neighbours kept per vector (twice as many in the lowest layer), and the width of a search.
LINKS, WIDTH = 16, 96
QUERY_BLOCK = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in single precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)  # keeps squares of extreme values finite
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def layer_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of every vector, -1 where there are fewer.

    Of the nearest candidates those stay that are nearer to the vector than to
    a neighbour already kept, so links lead in all directions; then links are
    made mutual where there is room.
    """
    n = len(vectors)
    wide, half = min(n - 1, 3 * links), links // 2
    out = np.full((n, links), -1, np.int32)
    if wide < 1:
        return out
    for low in range(0, n, 1024):
        mine = np.arange(low, min(n, low + 1024))
        near = vectors[mine] @ vectors.T
        near[np.arange(len(mine)), mine] = -np.inf
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        score = np.take_along_axis(near, found, 1)
        order = np.argsort(-score, axis=1, kind="stable")
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("qid,qjd->qij", vectors[found], vectors[found], optimize=True)
        kept = np.zeros(found.shape, bool)
        for i in range(wide):
            kept[:, i] = (kept.sum(1) < half) & ~((between[:, i] > score[:, i, None]) & kept).any(1)
        rank = np.argsort(~kept, axis=1, kind="stable")[:, :half]
        out[mine, :rank.shape[1]] = np.where(np.take_along_axis(kept, rank, 1), np.take_along_axis(found, rank, 1), -1)
    source, place = np.nonzero(out[:, :half] >= 0)
    target = out[source, place]
    one_way = ~(out[target, :half] == source[:, None]).any(1)
    source, target = source[one_way], target[one_way]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nth = np.arange(len(target)) - np.searchsorted(target, target)
    room = nth < links - half
    out[target[room], half + nth[room]] = source[room]
    return out


def build_graph(vectors: np.ndarray, seed: int = 11) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the vectors from the highest layer down, and each layer's flat neighbour array.

    A layer holds the first vectors of the order, about ``LINKS`` times more than the one above.
    """
    order = np.random.default_rng(seed).permutation(len(vectors))
    sizes = [len(vectors)]
    while sizes[-1] > 2 * LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    ordered = vectors[order]
    return order, [layer_graph(ordered[:size], 2 * LINKS if size == len(vectors) else LINKS) for size in reversed(sizes)]


def search_layer(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once: numbers and scores, nearest first."""
    q = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # where -1 points to
    found = np.full((len(queries), width), -1)
    score = np.full((len(queries), width), -np.inf, np.float32)
    done = np.ones((len(queries), width), bool)
    count = min(start.shape[1], width)
    found[:, :count] = start[:, :count]
    score[:, :count] = np.where(found[:, :count] >= 0, np.einsum("qd,qkd->qk", queries, vectors[found[:, :count]]), -np.inf)
    done[:, :count] = found[:, :count] < 0
    np.put_along_axis(seen, found[:, :count], True, 1)
    while len(active := q[~done.all(1)]):
        best = np.argmax(np.where(done[active], -np.inf, score[active]), axis=1)
        done[active, best] = True
        new = graph[found[active, best]]
        fresh = ~np.take_along_axis(seen[active], new, 1)
        seen[active[:, None], new] = True
        value = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], vectors[new]), -np.inf)
        both = np.concatenate([score[active], value], 1)
        top = np.argpartition(-both, width - 1, axis=1)[:, :width]
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, new, -1)], 1), top, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], 1), top, 1)
        score[active] = np.take_along_axis(both, top, 1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Descend through the layers; ``vectors`` are in the graph's order."""
    at = np.zeros((len(queries), 1), np.int64)
    for graph in layers[:-1]:
        at = search_layer(vectors[:len(graph)], graph, queries, at, LINKS)[0]
    return search_layer(vectors, layers[-1], queries, at, width)


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(values), -1)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Vectors that have a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))


def build_index(vectors: DataFrame, ids_kept: int, id_col: str = "vec_id", vector_col: str = "embedding",
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index all vectors: a row per shard with ids, vectors and neighbour arrays.

    Equal vectors are one point of the graph, which keeps their ``ids_kept``
    smallest ids: more of them can never be among as many nearest neighbours.
    """
    points = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def smallest(table: pa.Table) -> pa.Table:
        """One row per vector with its smallest ids."""
        rows: dict[bytes, list] = {}
        matrix = _matrix(table.column("vector"))
        for key, ids in zip(map(np.ndarray.tobytes, matrix), table.column("ids").to_pylist(), strict=True):
            rows[key] = sorted({*rows.get(key, ()), *ids})[:ids_kept]
        return pa.table({"vector": pa.array([np.frombuffer(key) for key in rows], pa.list_(pa.float64())),
                         "ids": pa.array(list(rows.values()), table.schema.field("ids").type)})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # before the shuffle, so that no vector is too frequent
            if batch.num_rows:
                yield from smallest(pa.Table.from_batches([batch])).to_batches()

    kind = f"vector array<double>, ids array<{vectors.schema[id_col].dataType.simpleString()}>"
    distinct = stored(points.select("vector", F.array("id").alias("ids")).mapInArrow(combine, kind), "vectors")
    shards = max(1, -(-distinct.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        table = smallest(table)
        order, layers = build_graph(unit(_matrix(table.column("vector"))))
        table = table.take(pa.array(order))
        return pa.table({"vectors": [_matrix(table.column("vector")).tobytes()], "count": pa.array([table.num_rows], pa.int32()),
                         "ids": pa.array([table.column("ids").to_pylist()], pa.list_(table.schema.field("ids").type)),
                         "layers": pa.array([[x.tobytes() for x in layers]], pa.list_(pa.binary()))})

    ids = f"array<array<{vectors.schema[id_col].dataType.simpleString()}>>"
    return stored(distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("shard")
                  .applyInArrow(build, f"vectors binary, count int, ids {ids}, layers array<binary>"), "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            width: int = WIDTH) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine.

    Returns query_id, rank (from 1), ``id_col`` and score, the cosine of the
    original vectors in double precision; ties go to the smaller id.  Vectors
    that are null or zero, or hold null or non-finite components, take no part.
    All vectors need the same number of components.
    """
    index = build_index(usable(vectors, vector_col).filter(F.col(id_col).isNotNull()), k + 1, id_col, vector_col)
    asked = usable(queries, vector_col).filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("query_id"), F.col(vector_col).cast("array<double>").alias("query"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(low, QUERY_BLOCK)
                yield pa.RecordBatch.from_pydict({"query_ids": pa.array([part.column("query_id").to_pylist()], pa.list_(part.schema.field("query_id").type)),
                                                  "queries": [_matrix(part.column("query")).tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield answers(*(batch.column(c)[row].as_py() for c in ("query_ids", "queries", "vectors", "count", "ids", "layers")))

    def answers(query_ids: list, block: bytes, stored_vectors: bytes, count: int, ids: list, layers: list) -> pa.RecordBatch:
        points = np.frombuffer(stored_vectors).reshape(count, -1)
        asked_ = np.frombuffer(block).reshape(len(query_ids), -1)
        graphs = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS if i == len(layers) - 1 else LINKS) for i, x in enumerate(layers)]
        found = search_graph(unit(points), graphs, unit(asked_), max(width, 2 * k))[0][:, :2 * (k + 1)]
        rows: list[tuple] = []
        for number, (query, own) in enumerate(zip(query_ids, found, strict=True)):
            own = own[own >= 0]
            cosine = points[own] @ asked_[number] / (np.linalg.norm(points[own], axis=1) * np.linalg.norm(asked_[number]))
            near = sorted((-c, i) for c, at in zip(cosine.tolist(), own.tolist(), strict=True) for i in ids[at] if i != query)[:k]
            rows += [(query, i, -c) for c, i in near]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], kind), pa.array(columns[2], pa.float64())],
                                          names=["query_id", id_col, "score"])

    id_type = vectors.schema[id_col].dataType
    kind = pa.int64() if id_type.simpleString() == "bigint" else pa.int32() if id_type.simpleString() == "int" else pa.string()
    name = id_type.simpleString()
    blocks = stored(asked.mapInArrow(pack, f"query_ids array<{name}>, queries binary"), "queries")
    found = index.crossJoin(blocks).repartition(index.sparkSession.sparkContext.defaultParallelism * 2).mapInArrow(
        search, f"query_id {name}, `{id_col}` {name}, score double")
    # every shard sends k answers at most, and the best k of them are kept
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), F.col(id_col).alias("id")))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.far")).alias("score")))
