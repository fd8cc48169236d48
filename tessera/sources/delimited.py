"""Delimited text files: reading with the delimiter found, and writing."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import nan_to_null

DELIMITERS = ",;\t|"


def find_delimiter(header: str) -> str:
    """The delimiter that a header line has most often outside quotes; a comma if it has none."""
    bare = "".join(header.split('"')[::2])
    return max(DELIMITERS, key=bare.count)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   delimiter: str | None = None, encoding: str = "UTF-8", multiline: bool = False) -> DataFrame:
    """Read a text file, or a folder of them, whose first line names the columns.

    Without ``schema`` the types are found in a pass over the data; large inputs
    should declare it.  ``multiline`` allows line breaks within quotes, but each
    file is then read by one task.  An input without any line is an error.
    """
    options = {"header": True, "encoding": encoding, "escape": '"', "multiLine": multiline}
    if delimiter is None:
        # a delimiter that no text holds leaves the line whole
        first = spark.read.csv(path, sep="\x01", quote="", encoding=encoding).select("_c0").first() \
            if spark.read.text(path).head(1) else None
        if first is None:
            raise ValueError(f"{path} holds no header line")
        delimiter = find_delimiter(first[0])
    reader = spark.read.options(**options, sep=delimiter)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path, inferSchema=True)


def upload_formats(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``path``, ``delimiter`` and ``encoding`` of each file below ``path``, found from its own content.

    The first line decides on the delimiter; a file whose bytes are not all UTF-8
    is Latin-1.  An empty file has no row."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("line"), "value")
    found = lines.groupBy("path").agg(F.min_by("value", F.struct("block", "line")).alias("header"), F.bool_and(F.is_valid_utf8("value")).alias("utf8"))
    bare = F.regexp_replace("header", '"[^"]*"', "")
    votes = F.array(*[F.struct(F.length(F.regexp_replace(bare, f"[^{d}]", "")).alias("n"), F.lit(-i).alias("i"), F.lit(d).alias("delimiter"))
                      for i, d in enumerate(DELIMITERS)])
    return found.select("path", F.array_max(votes)["delimiter"].alias("delimiter"), F.when(F.col("utf8"), "UTF-8").otherwise("ISO-8859-1").alias("encoding"))


def read_uploads(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Load text files that differ in delimiter and encoding into one table of known columns.

    Every file has a header line.  Values may hold delimiters, quotes and line
    breaks; text keeps its blanks.  Missing values, NaN and empty text are null.  A
    value that does not fit its column's type is an error, not a null, and so is
    an empty file.  Files of
    one kind are read together; a file is read by one task, in a stream."""
    kinds: dict[tuple[str, str], list[str]] = {}
    found = upload_formats(spark, path).collect()  # one row a file
    empty = {_plain(p) for p in spark.read.text(path).inputFiles()} - {_plain(r["path"]) for r in found}
    if empty:
        raise ValueError(f"empty upload: {', '.join(sorted(empty))}")
    for r in found:
        kinds.setdefault((r["delimiter"], r["encoding"]), []).append(r["path"])
    parts = [spark.read.schema(schema).csv([_plain(p) for p in paths], sep=delimiter, encoding=encoding, header=True, escape='"', multiLine=True,
                                           mode="FAILFAST") for (delimiter, encoding), paths in sorted(kinds.items())]
    return nan_to_null(reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema))


def _plain(path: str) -> str:
    """A file's path as readers take it: without escapes, and with none of its characters read as a pattern."""
    path = re.sub("^file:/+", "file:///", unquote(path))
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def write_delimited(df: DataFrame, path: str, delimiter: str = ",", mode: str = "error") -> None:
    """Write a table as a folder of text files that :func:`read_delimited` and :func:`read_uploads` read back.

    Every value is quoted, so that blanks, delimiters and line breaks in it last."""
    df.write.mode(mode).csv(path, header=True, sep=delimiter, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                            ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
