"""The shared folder where jobs write tables, models and checkpoints.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (or
``tessera.work.dir`` when set), which every executor can reach; a cluster
session without one is an error.  Only a local-mode session, whose tasks
all share one disk, gets a fresh temporary folder when none is set.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "tessera.work.dir"


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs, read from the session settings."""
    conf = spark.conf
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # a single-machine session: every task sees the same local disk
        folder = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set(WORK_DIR_KEY, folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir (or tessera.work.dir) to a shared folder; "
        "jobs write their tables, models and checkpoints there")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` point into the work folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{work_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for an output derived from the tables under ``data_dir``.

    Outputs of different inputs never collide: the input folder is part of
    the key.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), tag, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the session's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
