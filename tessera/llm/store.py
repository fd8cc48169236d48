"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.workspace import work_dir


def new_folder(df: DataFrame, name: str) -> str:
    """Path of a folder of its own below the shared work folder."""
    return f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back: later steps
    neither repeat its work nor depend on the executors that did it."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of two or three short columns that fit into every task's memory.
BROADCAST_ROWS = 2_000_000


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join with a stored table of narrow rows that is mostly, but not surely,
    small: it is broadcast if it has at most ``BROADCAST_ROWS`` rows, so that
    ``left`` is not shuffled, and joined by a shuffle otherwise."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)
