"""Keyed merge of late-arriving outcome rows into a label table.

The table keeps every distinct outcome row seen (so a re-sent batch is a
no-op and the number of versions per request is known) and the label view
keeps, per request, the row with the greatest observed_at.  Each merge
writes a new numbered version folder and never overwrites what it reads,
so a failed merge leaves the previous version intact.  The merge result
does not depend on batch order or on how rows are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OUTCOME_COLUMNS = ["request_id", "observed_at", "survived", "source"]


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def merge_outcomes(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Merge one batch of outcome rows; returns the new version number."""
    versions = _versions(spark, table)
    rows = batch.select(*OUTCOME_COLUMNS)
    if versions:
        seen = spark.read.parquet(f"{table}/v={versions[-1]}").select(*OUTCOME_COLUMNS)
        rows = seen.unionByName(rows)
    new = (versions[-1] + 1) if versions else 1
    # hash-partitioned by request so each request's rows sit together for the label view
    (rows.dropDuplicates().repartition("request_id")
     .write.mode("overwrite").parquet(f"{table}/v={new}"))
    return new


def read_labels(spark: SparkSession, table: str) -> DataFrame:
    """The label view of the latest version: one row per request with the
    latest outcome and the count of distinct outcome rows seen."""
    versions = _versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no merged label version under {table}")
    seen = spark.read.parquet(f"{table}/v={versions[-1]}")
    w = Window.partitionBy("request_id").orderBy(F.col("observed_at").desc(),
                                                 F.col("survived").desc(), F.col("source"))
    return (seen.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("request_id")))
            .withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select(*OUTCOME_COLUMNS, F.col("versions").cast("long")))
