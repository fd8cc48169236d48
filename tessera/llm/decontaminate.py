"""Removal of benchmark passages from training documents.

The benchmark's n-grams of normalised words are a hash set that every task
holds.  Each document's windows are looked up in it while the document is read;
only windows that hit, and one row a document, go on to the next step.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored

WORDS = 10
#: Bytes of benchmark n-grams that one pass over the documents holds in memory.
BYTES_A_PASS = 64 << 20
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def normalised_words(text: Column) -> Column:
    """Words without ASCII punctuation; A-Z count as a-z."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS + "+"), ""), F.array().cast("array<string>"))


def _key(words: str, place: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, place + i) for i in range(width)))


def _passage(words: str, place: Column, width: int) -> Column:
    return F.array_join(F.slice(words, place + 1, F.lit(width)), " ")


def benchmark_windows(benchmark: DataFrame, words: int = WORDS, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: width, key, passage and the items that hold it.

    An item with fewer than ``words`` words is one window of its own width."""
    items = (benchmark.select(F.col(id_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
             .filter(F.size("words") > 0).withColumn("width", F.least(F.lit(words), F.size("words"))))
    return (items.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))))
            .select("width", "item", F.array_join(F.slice("words", F.col("place") + 1, F.col("width")), " ").alias("passage"),
                    F.xxhash64(F.slice("words", F.col("place") + 1, F.col("width"))).alias("key"))
            .groupBy("width", "key", "passage").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _hits(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """One row for each document's first word, and one for each window that is in the benchmark."""
    rows = docs.withColumn("place", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))))
    for width in widths:
        own = windows.filter(F.col("width") == width).select(
            F.col("key").alias(f"key_{width}"), F.col("passage").alias(f"passage_{width}"), F.col("items").alias(f"items_{width}"))
        rows = (rows.withColumn("key", _key("words", F.col("place"), width))
                .join(F.broadcast(own), F.col("key") == F.col(f"key_{width}"), "left").drop("key", f"key_{width}"))
    found = F.array(*(F.when(F.col(f"passage_{width}") == _passage("words", F.col("place"), width),
                             F.struct(F.col("place").alias("start"), (F.col("place") + width).alias("end")))
                      for width in widths))
    items = F.array_compact(F.array(*(F.when(found[i].isNotNull(), F.col(f"items_{width}")) for i, width in enumerate(widths))))
    some = F.coalesce(*(F.col(f"passage_{width}") for width in widths)).isNotNull() if widths else F.lit(False)
    first = F.col("place") == 0
    if not widths:
        found, items = F.array().cast("array<struct<start: int, end: int>>"), F.array().cast("array<array<string>>")
    return rows.filter(first | some).select("row", F.when(first, F.col("own")).alias("own"),
                                            F.when(first, F.size("words")).alias("n_words"), found.alias("hits"), items.alias("items"))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch joined."""
    last = lambda done: F.element_at(done, -1)
    joins = lambda done, span: F.coalesce(F.get(done, F.size(done) - 1)["end"] >= span["start"], F.lit(False))
    return F.aggregate(spans, F.array().cast("array<struct<start: int, end: int>>"), lambda done, span: F.when(
        joins(done, span),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1),
                 F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, text_col: str = "text",
                      columns: list[str] | None = None, bytes_a_pass: int = BYTES_A_PASS) -> DataFrame:
    """Which words of every whole document lie in passages of the benchmark.

    ``benchmark`` has item_id and text.  Words are compared without ASCII
    punctuation and case.  A passage is ``words`` words in a row of one item, or
    a whole item that is shorter.

    Returns ``columns`` of the input (all by default; those named like a result
    are left out), n_words, spans (start and end of each stretch of hit words),
    n_hit (words in them) and items (ids, as sorted text, of items with a passage
    in the document; an item without an id marks words but is not listed).  A
    null or blank text has no words; an empty benchmark hits nothing; repeated
    rows give repeated results.

    The benchmark's windows are broadcast, about ``bytes_a_pass`` at a time: a larger benchmark takes several passes over the documents.
    """
    names = ["n_words", "spans", "n_hit", "items"]
    keep = [c for c in (docs.columns if columns is None else columns) if c not in names]
    windows = stored(benchmark_windows(benchmark, words), "benchmark-windows")
    weight = 64 + F.octet_length("passage") + F.octet_length(F.array_join("items", " ")) + 8 * F.size("items")
    sizes = {r["width"]: r["size"] for r in windows.groupBy("width").agg(F.sum(weight).alias("size")).collect()}  # one row a width
    passes = max(1, math.ceil(sum(sizes.values()) / bytes_a_pass))
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("own"),
                         normalised_words(F.col(text_col)).alias("words"))
    if passes > 1:
        source = stored(source, "documents")  # all passes must see the same row numbers
    hits = None
    for number in range(passes):
        part = _hits(source, windows.filter(F.pmod("key", F.lit(passes)) == number), sorted(sizes))
        hits = part if hits is None else hits.unionByName(part)
    merged = (hits.groupBy("row").agg(
        F.first("own", ignorenulls=True).alias("own"), F.max("n_words").cast("long").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
        .withColumn("spans", _merged(F.array_sort(F.array_compact("hits")))))
    return merged.select(*(F.col("own")[c].alias(c) for c in keep), "n_words", "spans",
                         F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
                         F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, text_col: str = "text",
                     whole_documents: bool = False) -> DataFrame:
    """The documents without the benchmark's passages, in their own columns.

    Hit words go together with what separates them from the word before; with
    ``whole_documents`` every document that holds a passage goes instead."""
    marked = benchmark_overlap(docs.select(F.struct(*docs.columns).alias("document"), F.col(text_col).alias("text")), benchmark, words)
    text = F.col("text")
    if whole_documents:
        return marked.filter("n_hit = 0").select("document.*")
    pieces = F.regexp_extract_all("text", F.lit(f"{SEPARATORS}*[^{SEPARATORS[1:]}+|{SEPARATORS}+$"), F.lit(0))
    clean = F.array_join(F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"]))), "")
    return (marked.withColumn("clean", F.when(F.col("n_hit") > 0, clean).otherwise(text))
            .select(*(F.col("clean").alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns)))
