"""Jobs over the text tables: each reads whole tables below ``data_dir`` and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, hnsw, jaccard, kneser_ney, packing, repetition, sharding, substring, toxicity
from tessera.llm.store import new_folder
from tessera.sources.tables import read_table


def _part(parts: int) -> Column:
    """A stable share of the documents: the checksum of the id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 40 shards of nearly equal bytes by virtual slots.

    ``slot`` is the document's gapless position in its shard."""
    docs = read_table(spark, data_dir, "documents")
    placed = sharding.shard_records(docs, 40, new_folder(docs, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles overlap by 85 percent of their union."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"), jaccard.Similarity(4, 85))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return hnsw.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of at most 4096."""
    return packing.pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on four fifths of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), _part(5) != 0)
    return (toxicity.score_toxicity(docs, model, columns=["doc_id"])
            .select("doc_id", (_part(5) == 0).alias("held_out"), "score", "predicted", "sentences"))


def check_document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, and whether it stays."""
    return repetition.repetition_rules(read_table(spark, data_dir, "documents"), columns=["doc_id"])


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 20 words that start earlier."""
    return substring.remove_repeats(read_table(spark, data_dir, "documents"))


def score_document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _part(7) == 2
    model = kneser_ney.train(docs.filter(~F.coalesce(held_out, F.lit(False))), order=3)
    return (kneser_ney.score_texts(docs, model, columns=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score", "perplexity"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a multilingual byte-level vocabulary."""
    return bpe.tokenize(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), with_ids=False)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in ten-word passages of the benchmark, and of which items."""
    found = decontaminate.benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                            columns=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
