"""Session construction with the settings the jobs assume."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "tessera",
                  shuffle_partitions: int = 8, driver_memory: str = "8g", **extra: str) -> SparkSession:
    """Create (or reuse) a session: AQE on, UTC session time, no web UI.

    On a cluster, leave ``master`` to spark-submit and size
    ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
