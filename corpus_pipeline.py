"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) whose result is written and
read again as the next one's documents.  ``run`` applies them to the documents
below ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jaccard, packing, repetition, substring, toxicity
from tessera.llm.store import join_small, stored
from tessera.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones finds not toxic."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs, model, columns=COLUMNS).filter("predicted = 0").select(COLUMNS)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the repetition rules."""
    return repetition.repetition_rules(docs, columns=COLUMNS).filter("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, one without an id only if no other has one.

    Rows are told apart by id and text, as an id may be missing, repeated or
    stand for several texts.  Of rows that repeat both, one stays.
    """
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    known = rows.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = stored(jaccard.similar_groups(rows, id_col="row").select("row", "component_id").distinct().join(known, "row"), "members")
    first = (members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"))
             .select("first.row"))
    gone = stored(members.join(first, "row", "left_anti").select("row"), "near-copies")
    repeated = stored(members.filter("copies > 1").select("row"), "repeated-rows")
    left = join_small(rows, gone, ["row"], "left_anti")
    return (join_small(left, repeated, ["row"], "left_anti").select("row", *COLUMNS)
            .union(join_small(left, repeated, ["row"], "left_semi").select("row", *COLUMNS).dropDuplicates(["row"])).select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents without any other words go."""
    cut = substring.remove_repeats(docs, columns=["doc_id", "lang", "source"], with_text=True)
    return (cut.filter("n_words > n_removed").withColumn("text", F.col("kept_text"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, each to what its predecessor wrote."""
    docs = read_table(spark, data_dir, "documents").select(COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
