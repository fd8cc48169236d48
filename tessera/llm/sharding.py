"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change.  Only the small map
from slots to shards is decided, from the bytes in each slot, and edited when
shards are added or grow apart; every edit is stored as a new version.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 16384


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record's key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """Bytes in each slot, from columns ``virtual_slot`` and ``size``: at most ``slots`` rows reach the driver."""
    total = np.zeros(slots, np.int64)
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        total[slot] = size
    return total


def assign_slots(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Give each slot a shard: largest slot first, always to the lightest shard."""
    out = np.empty(len(sizes), np.int32)
    heap = [(0, 0, shard) for shard in range(shards)]
    for slot in np.argsort(-sizes, kind="stable"):
        load, held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + int(sizes[slot]), held + 1, shard))
    return out


def rebalance(slot_map: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float = 0.01) -> np.ndarray:
    """Edit a map for new sizes or more shards, moving few slots.

    Slots leave the heaviest shard for the lightest, the largest that narrows
    their gap first, until all shards lie within ``tolerance`` of the mean or
    no single move helps.
    """
    out = slot_map.copy()
    loads = np.bincount(out, weights=sizes, minlength=shards).astype(np.int64)
    slack = tolerance * sizes.sum() / shards
    while True:
        heavy, light = int(loads.argmax()), int(loads.argmin())
        gap = loads[heavy] - loads[light]
        mine = np.flatnonzero((out == heavy) & (sizes > 0) & (sizes < gap))
        if gap <= slack or not len(mine):
            return out
        slot = mine[np.abs(sizes[mine] - gap / 2).argmin()]
        out[slot] = light
        loads[heavy] -= sizes[slot]
        loads[light] += sizes[slot]


def save_map(spark: SparkSession, slot_map: np.ndarray, path: str, version: int) -> None:
    """Store one version of the map below ``path``; an existing version is an error."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(slot_map)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the map, the latest by default: columns virtual_slot, shard, version."""
    every = spark.read.parquet(path)
    if version is None:
        version = every.agg(F.max("version")).first()[0]
    return every.filter(F.col("version") == version)


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add each record's ``shard`` and its gapless ``position`` there.

    ``records`` has ``virtual_slot``.  Rows are numbered within their slot, and
    the slots of a shard lie one after the other, so no shard is gathered in
    one task.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.select("virtual_slot", "shard").join(counts, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("begin")))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("within", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")  # a row a slot: the number of slots is fixed
            .withColumn("position", F.col("begin") + F.col("within") - 1).drop("begin", "within"))


def shard_records(docs: DataFrame, shards: int, path: str, version: int = 1, id_col: str = "doc_id",
                  text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Shard documents so that the shards' bytes are nearly equal.

    Returns ``id_col``, size (UTF-8 bytes of the text, none for null, plus 16),
    text_crc32, virtual_slot, shard and position; the map goes to ``path`` as
    ``version``.  Rows with one id share a slot and so a shard; an empty table
    gives an empty result.  Other columns of the input are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = docs.select(F.col(id_col), (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), slot_of(F.col(id_col), slots).alias("virtual_slot"))
    slot_map = assign_slots(slot_bytes(records, slots), shards)
    save_map(docs.sparkSession, slot_map, path, version)
    return place(records, load_map(docs.sparkSession, path, version), [id_col, "text_crc32", "size"])
