"""Ranking helpers that never pull a whole table or group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.workspace import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partition_by: list[str] | None = None) -> DataFrame:
    """Append 1..n in the given total order (within each ``partition_by``
    group) without a single-task window.

    Rows are range-partitioned and sorted by Spark, so a large group spans
    many partitions; the sorted result is checkpointed so both passes see the
    same partitions; counts per (partition, group) give each run's offset
    (a table with one row per partition and group), and the rank is that
    offset plus the position inside the partition.
    """
    groups = list(partition_by or [])
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*[F.col(g) for g in groups], *order)
                 .withColumn("__pid", F.spark_partition_id())
                 .withColumn("__mono", F.monotonically_increasing_id())
                 .checkpoint())
    counts = sorted_df.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__n"),
                                                     F.min("__mono").alias("__first"))
    # one row per (partition, group): small by construction
    w = Window.partitionBy(*groups).orderBy("__pid") if groups else Window.orderBy("__pid")
    offsets = counts.select("__pid", *groups, "__first",
                            (F.sum("__n").over(w) - F.col("__n")).alias("__off"))
    keys = ["__pid", *groups]
    joined = sorted_df.alias("s").join(
        F.broadcast(offsets).alias("o"),
        [F.col(f"s.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys])
    # rows of one group inside one partition are contiguous after the sort,
    # so position = mono - first mono of that run
    out = joined.select("s.*", F.col("o.__off"), F.col("o.__first"))
    return (out.withColumn(name, (F.col("__off") + F.col("__mono") - F.col("__first") + 1).cast("long"))
            .drop("__pid", "__mono", "__first", "__off"))
