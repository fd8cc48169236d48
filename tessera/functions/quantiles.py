"""Exact quantiles whose work is spread over all tasks.

Spark's ``percentile`` keeps every distinct value of a group in one task.  Here
a sketch of fixed size brackets each quantile first; a second pass counts what
lies below the bracket and ranks only the values inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import value

#: The sketch is off by at most one row in so many.
ACCURACY = 100_000


def exact_quantiles(rows: DataFrame, x: str, probs: list[float], by: str | None = None,
                    few_groups: bool = False) -> DataFrame:
    """Quantiles (linear interpolation) of ``x`` for each value of ``by``.

    Returns ``by`` (if given) and ``quants``, an array in the order of ``probs``.
    Null and NaN are left out; a group without any other value has no row.  A
    null in ``by`` is a group of its own.  ``few_groups`` promises that the
    groups are as few as a table's columns, so that their brackets are broadcast.
    """
    key = F.col(by) if by else F.lit(0)
    rows = rows.select(key.alias("g"), F.col(x).cast("double").alias("x")).where("x IS NOT NULL AND NOT isnan(x)")
    margin = 4 / ACCURACY
    edges = [edge for p in probs for edge in (max(0.0, p - margin), min(1.0, p + margin))]
    spans = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("least"), F.max("x").alias("most"),
                                  F.percentile_approx("x", edges, ACCURACY).alias("edges"))
    # with fewer rows the margin is less than the step between two of them
    narrow = F.col("n") >= ACCURACY
    spans = spans.select(F.col("g").alias("of"), F.array(*[F.struct(
        F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("at"),
        F.when(narrow, F.col("edges")[2 * i]).otherwise(F.col("least")).alias("low"),
        F.when(narrow, F.col("edges")[2 * i + 1]).otherwise(F.col("most")).alias("high"))
        for i, p in enumerate(probs)]).alias("targets"))

    # what lies below a bracket is counted under a null value
    near = F.transform(F.filter("targets", lambda t: F.col("x") <= t["high"]), lambda t: F.struct(
        t["i"].alias("i"), t["at"].alias("at"), F.when(F.col("x") >= t["low"], F.col("x")).alias("v")))
    counts = (rows.join(F.broadcast(spans) if few_groups or not by else spans, F.col("g").eqNullSafe(F.col("of")))
              .select("g", F.inline(near)).groupBy("g", "i", "at", "v").agg(F.count(F.lit(1)).alias("n")))
    upward = Window.partitionBy("g", "i", "at").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("seen", F.sum("n").over(upward)).groupBy("g", "i", "at").agg(
        F.coalesce(F.max(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("below"),
        F.min(F.when(F.col("seen") > F.floor("at"), F.col("v"))).alias("a"),
        F.min(F.when(F.col("seen") > F.ceil("at"), F.col("v"))).alias("b"))
    at, a, b = F.col("at"), F.col("a"), F.col("b")
    between = F.when(a == b, a).otherwise((F.ceil(at) - at) * a + (at - F.floor(at)) * b)
    found = F.when((F.col("below") <= F.floor(at)) & b.isNotNull(), between).otherwise(
        F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    out = ranked.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("i", found.alias("q")))).alias("found"))
    quants = F.transform("found", lambda f: f["q"]).alias("quants")
    return out.select(F.col("g").alias(by), quants) if by else out.select(quants)


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """``column_name`` and ``quants`` for each numeric column that has values."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(df, c).cast("double").alias("x")) for c in columns])))
    return exact_quantiles(cells, "x", probs, "column_name", few_groups=True)


def fitted_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float] | None]:
    """The quantiles of each column, or None for a column without values."""
    if not columns:
        return {}
    found = {r["column_name"]: r["quants"] for r in column_quantiles(df, columns, probs).collect()}
    return {c: found.get(c) for c in columns}
