"""Profiling and data-quality reports.

All statistics of a table come from one wide aggregation (one scan), then
are turned into one row per column.  Only these per-column figures are
small enough to reach the Spark driver; rows never do.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import (
    col, field_type, is_floating, is_numeric, missing, numeric_columns,
    string_columns, value)
from tessera.functions.quantiles import column_quantiles, exact_quantiles, fitted_quantiles
from tessera.functions.stats import adjusted_kurtosis, adjusted_skew

SUMMARY_FIELDS = ("column_name", "dtype", "position", "rows", "missing", "present",
                  "unique", "mean", "std", "min", "max", "g1", "g2", "quants")


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``at`` (place in ``columns``) and ``unique``, the number of different
    non-missing values, for each column that has any.

    Every value is a row of its own, so a task keeps a value and nothing else of
    its row.  Columns of one type are counted together.
    """
    alike: dict[T.DataType, list[tuple[int, str]]] = {}
    for i, name in enumerate(columns):
        alike.setdefault(field_type(df, name), []).append((i, name))
    parts = []
    for own in alike.values():
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("at"), value(df, c).alias("v")) for i, c in own])))
        parts.append(cells.where("v IS NOT NULL").distinct().groupBy("at").agg(F.count(F.lit(1)).alias("unique")))
    return reduce(DataFrame.unionByName, parts)


def column_summary(df: DataFrame, columns: list[str] | None = None, *,
                   distinct: bool = True, moments: bool = True,
                   probs: list[float] | None = None) -> DataFrame:
    """One row per column with counts, moments and optional exact quantiles.

    Missing means null, or NaN in floating columns; all statistics are over
    the non-missing values.  ``g1``/``g2`` are population skewness and excess
    kurtosis (adjust them with :mod:`tessera.functions.stats`).
    """
    names = list(columns) if columns is not None else list(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        v = value(df, name)
        aggs.append(F.sum(missing(df, name).cast("long")).alias(f"m{i}"))
        if is_numeric(field_type(df, name)):
            d = v.cast("double")
            if moments:
                aggs += [F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"),
                         F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}"),
                         F.skewness(d).alias(f"g{i}"), F.kurtosis(d).alias(f"k{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_q = F.lit(None).cast("array<double>")
    structs = []
    for i, name in enumerate(names):
        numeric = is_numeric(field_type(df, name))
        structs.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(field_type(df, name).simpleString()).alias("dtype"),
            F.lit(i).alias("position"),
            F.col("rows").alias("rows"),
            F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("missing"),
            (F.col("rows") - F.coalesce(F.col(f"m{i}"), F.lit(0))).cast("long").alias("present"),
            F.lit(None).cast("long").alias("unique"),
            *[(F.col(f"{p}{i}") if numeric and moments else null_d).cast("double").alias(a)
              for p, a in (("a", "mean"), ("s", "std"), ("lo", "min"), ("hi", "max"),
                           ("g", "g1"), ("k", "g2"))],
            null_q.alias("quants"),
        ))
    summary = wide.select(F.inline(F.array(*structs)))
    if distinct:
        unique = distinct_counts(df, names).withColumnRenamed("at", "position")  # one row per column
        summary = (summary.drop("unique").join(F.broadcast(unique), "position", "left")
                   .withColumn("unique", F.coalesce("unique", F.lit(0).cast("long"))).select(*SUMMARY_FIELDS))
    numeric_names = [c for c in names if is_numeric(field_type(df, c))]
    if not probs or not numeric_names:
        return summary
    quants = column_quantiles(df, numeric_names, probs)  # one row per column
    return summary.drop("quants").join(F.broadcast(quants), "column_name", "left").select(*SUMMARY_FIELDS)


def _round(c, digits=4):
    return F.round(c, digits)


def column_statistics(df: DataFrame) -> DataFrame:
    """Type, missing count and percent, distinct count, mean, sample std, min,
    max and bias-adjusted skewness per column (numbers rounded to 4 places)."""
    s = column_summary(df)
    n = F.col("present")
    return s.select(
        "column_name", "dtype", "missing",
        F.when(F.col("rows") > 0, F.round(100.0 * F.col("missing") / F.col("rows"), 1))
        .otherwise(0.0).alias("missing_pct"),
        "unique",
        _round(F.col("mean")).alias("mean"),
        _round(F.when(n >= 2, F.col("std"))).alias("std"),
        _round(F.col("min")).alias("min"),
        _round(F.col("max")).alias("max"),
        _round(F.when((F.col("std") > 0), adjusted_skew(n, F.col("g1")))).alias("skew"),
    )


def dataset_metadata(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and percent, duplicate rows,
    numeric and other column counts."""
    n_cols = len(df.columns)
    n_numeric = len(numeric_columns(df))
    cells = reduce(lambda a, b: a + b,
                   [missing(df, c).cast("long") for c in df.columns], F.lit(0).cast("long"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(cells).alias("missing_cells"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return totals.crossJoin(distinct_rows).select(
        F.col("rows").cast("long").alias("rows"),
        F.lit(n_cols).cast("int").alias("columns"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
        F.when(F.col("rows") * n_cols > 0,
               F.round(100.0 * F.col("missing_cells") / (F.col("rows") * n_cols), 2))
        .otherwise(0.0).alias("missing_pct"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        F.lit(n_numeric).cast("int").alias("numeric_columns"),
        F.lit(n_cols - n_numeric).cast("int").alias("other_columns"),
    )


def extended_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, median, quartiles, sample std, min, max, adjusted skewness
    and excess kurtosis for each numeric column."""
    names = columns if columns is not None else numeric_columns(df)
    s = column_summary(df, names, distinct=False, probs=[0.25, 0.5, 0.75])
    n = F.col("present")
    spread = F.col("std") > 0
    return s.select(
        "column_name", F.col("present").alias("count"), "mean",
        F.col("quants")[1].alias("median"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("std")).alias("std"),
        "min", "max",
        F.when(spread & (n > 2), adjusted_skew(n, F.col("g1"))).alias("skew"),
        F.when(spread & (n > 3), adjusted_kurtosis(n, F.col("g2"))).alias("kurtosis"),
        F.col("quants")[0].alias("q1"), F.col("quants")[2].alias("q3"),
    )


def missing_profile(df: DataFrame, flag_pct: float = 40.0) -> DataFrame:
    """Columns with missing values: count, percent, flag above ``flag_pct``,
    rank 1 for the most missing (ties by name)."""
    s = column_summary(df, distinct=False, moments=False).where(F.col("missing") > 0)
    pct = F.round(100.0 * F.col("missing") / F.col("rows"), 2)
    # one row per column: the window sees at most as many rows as the table has columns
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name"))
    return s.select(
        "column_name", "missing", pct.alias("missing_pct"),
        (pct > flag_pct).alias("flagged"),
        F.row_number().over(w).alias("rank"))


def quality_issues(df: DataFrame, mostly_missing_pct: float = 40.0,
                   high_cardinality: int = 50) -> DataFrame:
    """Issue list: missing cells, duplicate rows, mostly-empty columns and
    high-cardinality text columns; one row per issue found."""
    text = set(string_columns(df))
    s = column_summary(df, moments=False)
    meta = dataset_metadata(df)
    table_issues = meta.select(F.inline(F.array(
        F.struct(F.lit("missing_values").alias("issue"),
                 F.lit(None).cast("string").alias("column_name"),
                 F.col("missing_cells").alias("value")),
        F.struct(F.lit("duplicate_rows").alias("issue"),
                 F.lit(None).cast("string").alias("column_name"),
                 F.col("duplicate_rows").alias("value")),
    ))).where(F.col("value") > 0)
    mostly = s.where(F.try_divide(100.0 * F.col("missing"), F.col("rows")) > mostly_missing_pct).select(
        F.lit("mostly_missing").alias("issue"), "column_name", F.col("missing").alias("value"))
    wide = s.where(F.col("column_name").isin(list(text) or [""])
                   & (F.col("unique") > high_cardinality)).select(
        F.lit("high_cardinality").alias("issue"), "column_name", F.col("unique").alias("value"))
    return table_issues.unionByName(mostly).unionByName(wide)


def null_pattern_counts(df: DataFrame) -> DataFrame:
    """Rows grouped by the comma-joined list of their missing columns (in table
    order); the scalable form of a missing-value map."""
    names = df.columns
    pattern = F.concat_ws(",", *[F.when(missing(df, c), F.lit(c)) for c in names])
    count = reduce(lambda a, b: a + b, [missing(df, c).cast("int") for c in names])
    grouped = (df.select(pattern.alias("pattern"), count.alias("null_columns"))
               .groupBy("pattern", "null_columns").agg(F.count(F.lit(1)).alias("rows")))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (grouped.crossJoin(F.broadcast(total))
            .select("pattern", F.col("null_columns").cast("int"), "rows",
                    (F.col("rows") / F.col("__total")).alias("share")))


ID_NAMES = ("id", "index", "uuid")


def id_like_by_name(name: str) -> bool:
    low = name.lower()
    return low in ID_NAMES or low.endswith("_id") or low.startswith("id_")


def detect_id_like(df: DataFrame, target: str | None = None,
                   ratio: float = 0.985, min_unique: int = 20) -> DataFrame:
    """Columns that look like identifiers: by name, or by a near-unique ratio
    of distinct non-missing values to rows."""
    names = [c for c in df.columns if c != target]
    s = column_summary(df, names, moments=False)
    by_name = [c for c in names if id_like_by_name(c)]
    uratio = F.try_divide(F.col("unique"), F.col("rows"))
    reason = (F.when(F.col("column_name").isin(by_name or [""]), F.lit("name"))
              .when((F.col("unique") > min_unique) & (uratio > ratio), F.lit("unique_ratio")))
    return (s.select("column_name", reason.alias("reason"), uratio.alias("unique_ratio"))
            .where(F.col("reason").isNotNull()))


def data_health_score(df: DataFrame, target: str | None = None) -> DataFrame:
    """0-100 health score from missing cells, duplicate rows, constant,
    high-cardinality and id-like columns, with the figures behind it."""
    s = column_summary(df, moments=False)
    rows = F.col("rows")
    others = [c for c in df.columns if c != target]
    by_name = [c for c in others if id_like_by_name(c)]
    is_other = F.col("column_name").isin(others or [""])
    per_col = s.agg(
        F.first("rows").alias("rows"),
        F.sum("missing").alias("missing_cells"),
        F.sum(F.when(F.col("unique") <= 1, 1).otherwise(0)).alias("constant_columns"),
        F.sum(F.when(is_other & (F.col("unique") >= 50) & (F.try_divide(F.col("unique"), rows) > 0.5), 1)
              .otherwise(0)).alias("high_card_columns"),
        F.sum(F.when(is_other & (F.col("column_name").isin(by_name or [""])
                                 | ((F.try_divide(F.col("unique"), rows) > 0.985) & (F.col("unique") > 20))), 1)
              .otherwise(0)).alias("id_like_columns"),
        F.sum(F.when(F.col("column_name") == F.lit(target), F.col("missing")).otherwise(0))
        .alias("target_missing"),
    )
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    n_cols = len(df.columns)
    j = per_col.crossJoin(distinct_rows)
    missing_pct = F.when(rows > 0, 100.0 * F.col("missing_cells") / (rows * n_cols)).otherwise(0.0)
    dup_pct = F.when(rows > 0, 100.0 * (rows - F.col("distinct_rows")) / rows).otherwise(0.0)
    score = (F.lit(100.0)
             - F.least(F.lit(30.0), 0.8 * F.col("missing_pct"))
             - F.least(F.lit(15.0), 1.2 * F.col("duplicate_pct"))
             - F.least(F.lit(15.0), 4.0 * F.col("constant_columns"))
             - F.least(F.lit(15.0), 2.5 * F.col("high_card_columns"))
             - F.least(F.lit(10.0), 1.5 * F.col("id_like_columns")))
    return (j.select(missing_pct.alias("missing_pct"), dup_pct.alias("duplicate_pct"),
                     F.col("constant_columns").cast("int").alias("constant_columns"),
                     F.col("high_card_columns").cast("int").alias("high_card_columns"),
                     F.col("id_like_columns").cast("int").alias("id_like_columns"),
                     F.when(rows > 0, 100.0 * F.col("target_missing") / rows).otherwise(0.0)
                     .alias("target_missing_pct"))
            .select(F.greatest(F.lit(0.0), F.round(score, 1)).alias("score"),
                    "missing_pct", "duplicate_pct", "constant_columns", "high_card_columns",
                    "id_like_columns", "target_missing_pct"))


def infer_task_row(df: DataFrame, column: str, max_classes: int = 15,
                   ratio: float = 0.10) -> DataFrame:
    """Classification or regression for one candidate target column."""
    v = value(df, column)
    text_like = isinstance(field_type(df, column), (T.StringType, T.BooleanType))
    a = df.agg(F.count(v).alias("non_null"), F.count_distinct(v).alias("distinct_values"))
    n, u = F.col("non_null"), F.col("distinct_values")
    cls = (n == 0) | F.lit(text_like) | (
        (u <= F.greatest(F.lit(max_classes), F.floor(F.sqrt(n.cast("double")))))
        & (u / n <= ratio))
    return a.select(F.lit(column).alias("column_name"), n.cast("long").alias("non_null"),
                    u.cast("long").alias("distinct_values"),
                    F.when(cls, "classification").otherwise("regression").alias("task"))


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """Rows and percent per target value as text; null is its own class."""
    counts = df.groupBy(col(target).cast("string").alias("class_value")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "class_value", "rows", F.round(100.0 * F.col("rows") / F.col("__total"), 2).alias("pct"))


def class_counts_metric(df: DataFrame, target: str) -> DataFrame:
    """Primary metric for a classification target from its class counts."""
    counts = (df.where(~missing(df, target)).groupBy(col(target))
              .agg(F.count(F.lit(1)).alias("n")))
    a = counts.agg(F.count(F.lit(1)).alias("classes"), F.max("n").alias("hi"),
                   F.min("n").alias("lo"))
    ratio_ = F.col("hi") / F.col("lo")
    return a.select(
        F.lit("classification").alias("task"),
        ratio_.cast("double").alias("imbalance_ratio"),
        F.when(F.col("classes") <= 1, "f1_weighted")
        .when(ratio_ >= 2, "f1_macro").otherwise("f1_weighted").alias("metric"))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Pairs of columns (in table order) with the same type and equal values
    in every row, null equal to null.

    A first pass sums a 64-bit hash per column; only pairs with equal sums
    (a necessary condition) are compared row by row in a second pass.
    """
    names = df.columns
    sums = df.agg(*[F.sum(F.xxhash64(col(c)).cast("decimal(38,0)")).alias(f"h{i}")
                    for i, c in enumerate(names)]).first()
    pairs = []
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            b = names[j]
            if field_type(df, a) == field_type(df, b) and sums[i] == sums[j]:
                pairs.append((a, b))
    spark = df.sparkSession
    schema = "col_a string, col_b string"
    if not pairs:
        return spark.createDataFrame([], schema)
    check = df.agg(*[F.sum(F.when(col(a).eqNullSafe(col(b)), 0).otherwise(1)).alias(f"d{k}")
                     for k, (a, b) in enumerate(pairs)])
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.coalesce(F.col(f"d{k}"), F.lit(0)).alias("diff"))
               for k, (a, b) in enumerate(pairs)]
    return check.select(F.inline(F.array(*structs))).where(F.col("diff") == 0).select(
        "col_a", "col_b")


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Groups of identical rows (null equals null, NaN equals NaN) occurring
    more than once, named by ``key`` with their number of copies."""
    return (df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1).select(col(key), "occurrences"))


def _normalise_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


LEAK_TOKENS = ("target", "label", "outcome", "prediction", "predicted", "result")


def leakage_scan(df: DataFrame, target: str, task: str = "classification",
                 identical_share: float = 0.999, corr_critical: float = 0.995,
                 corr_medium: float = 0.95, deterministic_share: float = 0.995) -> DataFrame:
    """Columns that may leak the target.

    (a) text copies of the target, (b) suspicious names, (c) near-perfect
    correlation with a numeric target, (d) values that map to one target
    class only.  One pass computes (a) and (c) for every column; (d) runs as
    one grouped aggregation over all columns unpivoted to (column, value).
    """
    others = [c for c in df.columns if c != target]
    tv = F.coalesce(col(target).cast("string"), F.lit("__NA__"))
    target_numeric = is_numeric(field_type(df, target))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(others):
        xv = F.coalesce(col(c).cast("string"), F.lit("__NA__"))
        aggs.append(F.avg((xv == tv).cast("double")).alias(f"eq{i}"))
        if target_numeric and is_numeric(field_type(df, c)):
            x, y = value(df, c).cast("double"), value(df, target).cast("double")
            both = x.isNotNull() & y.isNotNull()
            aggs.append(F.corr(F.when(both, x), F.when(both, y)).alias(f"r{i}"))
            aggs.append(F.count(F.when(both, 1)).alias(f"n{i}"))
    first = df.agg(*aggs).first()
    spark = df.sparkSession
    rows: list[tuple] = []
    tname = _normalise_name(target)
    checked_groups = []
    for i, c in enumerate(others):
        share = first[f"eq{i}"]
        if share is not None and share >= identical_share:
            rows.append((c, "identical", "Critical", float(share)))
            continue
        nname = _normalise_name(c)
        if (tname and tname in nname) or (len(nname) > 3 and nname in tname) or any(
                t in nname for t in LEAK_TOKENS):
            rows.append((c, "name", "High", None))
        if target_numeric and f"r{i}" in first and first[f"r{i}"] is not None \
                and first[f"n{i}"] >= 10:
            r = abs(first[f"r{i}"])
            if r == r and r >= corr_critical:
                rows.append((c, "correlation", "Critical", r))
            elif r == r and r >= corr_medium:
                rows.append((c, "correlation", "Medium", r))
        if task == "classification":
            checked_groups.append(c)
    schema = "column_name string, reason string, risk string, evidence double"
    found = spark.createDataFrame(rows, schema)
    if not checked_groups:
        return found
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), value(df, c).cast("string").alias("v"))
        for c in checked_groups])).alias("p")
    long = (df.where(~missing(df, target))
            .select(pairs, col(target).cast("string").alias("t"))
            .select("p.name", "p.v", "t").where(F.col("v").isNotNull()))
    per_value = long.groupBy("name", "v").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("t").alias("nt"))
    per_col = per_value.groupBy("name").agg(
        F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("nunique"),
        F.avg((F.col("nt") == 1).cast("double")).alias("share"))
    limit = F.least(F.lit(500), F.greatest(F.lit(2), F.floor(F.col("rows") / 2)))
    det = per_col.where((F.col("rows") >= 20) & (F.col("nunique") >= 2)
                        & (F.col("nunique") <= limit) & (F.col("share") >= deterministic_share))
    det = det.select(F.col("name").alias("column_name"), F.lit("deterministic").alias("reason"),
                     F.lit("High").alias("risk"), F.col("share").alias("evidence"))
    return found.unionByName(det)


def cleaning_report(df: DataFrame, target: str, numeric_forced: list[str]) -> DataFrame:
    """What preparation will remove: duplicates, rows without target, values
    lost to numeric coercion, and the estimated output rows."""
    lost = reduce(lambda a, b: a + b, [
        (col(c).isNotNull() & (F.trim(col(c).cast("string")).try_cast("double").isNull()
                               | F.isnan(F.trim(col(c).cast("string")).try_cast("double"))))
        .cast("long") for c in numeric_forced], F.lit(0).cast("long"))
    a = df.agg(F.count(F.lit(1)).alias("input_rows"),
               F.sum(missing(df, target).cast("long")).alias("missing_target_rows"),
               F.sum(lost).alias("coercion_lost"))
    d = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    dups = F.col("input_rows") - F.col("distinct_rows")
    return a.crossJoin(d).select(
        F.col("input_rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("input_columns"),
        dups.cast("long").alias("duplicate_rows"),
        F.coalesce(F.col("missing_target_rows"), F.lit(0)).cast("long").alias("missing_target_rows"),
        F.coalesce(F.col("coercion_lost"), F.lit(0)).cast("long").alias("coercion_lost"),
        F.greatest(F.lit(0), F.col("input_rows") - dups
                   - F.coalesce(F.col("missing_target_rows"), F.lit(0))).cast("long")
        .alias("estimated_output_rows"))


def iqr_fences(df: DataFrame, columns: list[str], factor: float = 1.5) -> DataFrame:
    """One row per column: q1, q3, iqr and the fences q1 - f*iqr, q3 + f*iqr."""
    s = column_summary(df, columns, distinct=False, moments=False, probs=[0.25, 0.75])
    q1, q3 = F.col("quants")[0], F.col("quants")[1]
    return s.select("column_name", "position", "present", q1.alias("q1"), q3.alias("q3"),
                    (q3 - q1).alias("iqr"), (q1 - factor * (q3 - q1)).alias("lower"),
                    (q3 + factor * (q3 - q1)).alias("upper"))


def _outside_counts(df: DataFrame, fences: list, columns: list[str]) -> DataFrame:
    """Counts of values strictly outside the fitted fences, one pass."""
    aggs = []
    for i, c in enumerate(columns):
        lo, hi = fences[i]["lower"], fences[i]["upper"]
        x = value(df, c).cast("double")
        if lo is None:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
        else:
            aggs.append(F.count(F.when((x < F.lit(lo)) | (x > F.lit(hi)), 1)).alias(f"o{i}"))
    return df.agg(*aggs) if aggs else None


def outlier_summary(df: DataFrame, columns: list[str] | None = None,
                    factor: float = 1.5) -> DataFrame:
    """Per numeric column: quartiles, IQR, fences and the count and percent of
    values outside them (zeros for a column without values)."""
    names = columns if columns is not None else numeric_columns(df)
    fences = sorted(iqr_fences(df, names, factor).collect(), key=lambda r: r["position"])
    counts = _outside_counts(df, fences, names).first()
    spark = df.sparkSession
    out = []
    for i, c in enumerate(names):
        f = fences[i]
        if f["q1"] is None:
            out.append((c, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0))
            continue
        o = int(counts[f"o{i}"])
        out.append((c, round(f["q1"], 4), round(f["q3"], 4), round(f["iqr"], 4),
                    round(f["lower"], 4), round(f["upper"], 4), o,
                    round(100.0 * o / f["present"], 2)))
    schema = ("column_name string, q1 double, q3 double, iqr double, lower double, "
              "upper double, outliers bigint, outlier_pct double")
    return spark.createDataFrame(out, schema)


def value_counts(df: DataFrame, column: str, top_n: int = 20) -> DataFrame:
    """Most frequent non-null values: count, rank (ties by value) and share."""
    counts = (df.where(col(column).isNotNull()).groupBy(col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.col("rows").desc(), F.col("value")).limit(top_n)
    total = df.agg(F.count(col(column)).alias("__total"))
    w = Window.orderBy(F.col("rows").desc(), F.col("value"))  # at most top_n rows
    return top.crossJoin(F.broadcast(total)).select(
        F.col("value").cast("string").alias("value"), "rows",
        F.row_number().over(w).alias("rank"), (F.col("rows") / F.col("__total")).alias("share"))


def histogram_bins(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """Equal-width bins over the non-null range, empty bins included; the
    maximum falls in the last bin."""
    x = value(df, column).cast("double")
    r = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("rows"))
    lo, hi = float(r["lo"]), float(r["hi"])
    w = (hi - lo) / bins
    b = (F.lit(0) if w == 0 else
         F.least(F.lit(bins - 1), F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")))
    counts = df.where(x.isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def box_stats_by(df: DataFrame, column: str, by: str, factor: float = 1.5) -> DataFrame:
    """Box-plot figures per group (null is its own group): n, min, quartiles,
    max, whiskers and outlier count."""
    x = value(df, column).cast("double")
    rows = df.where(x.isNotNull()).select(col(by).alias("g"), x.alias("x"))
    q = rows.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"))
    quants = exact_quantiles(rows, "x", [0.25, 0.5, 0.75], "g").select(F.col("g").alias("of"), F.col("quants").alias("qs"))
    q = q.join(quants, F.col("g").eqNullSafe(F.col("of")))
    q = q.select("g", "n", "min", "max", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    lo = F.col("q1") - factor * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + factor * (F.col("q3") - F.col("q1"))
    r_, q_ = rows.alias("r"), q.alias("q")
    joined = r_.join(q_, F.col("r.g").eqNullSafe(F.col("q.g"))).select(
        F.col("q.g").alias("g"), F.col("r.x").alias("x"), lo.alias("lo"), hi.alias("hi"))
    w = joined.groupBy("g").agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.count(F.when((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi")), 1)).alias("outliers"))
    return q.alias("q").join(w.alias("w"), F.col("q.g").eqNullSafe(F.col("w.g"))).select(
        F.col("q.g").cast("string").alias(by), "n", "min", "q1", "median", "q3", "max",
        "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def _pair_r(n: str, r: str):
    """Pearson r guarded to [-1, 1]; null below 2 pairs or with a constant
    side (Spark's corr gives NaN there)."""
    return F.when(F.col(n) >= 2, F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.nanvl(F.col(r), F.lit(None).cast("double")))))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair of numeric columns,
    each pair over the rows where both are present (one pass)."""
    names = columns if columns is not None else numeric_columns(df)
    aggs = []
    pairs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            b = names[j]
            x, y = value(df, a).cast("double"), value(df, b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            k = len(pairs)
            pairs.append((a, b))
            aggs += [F.count(F.when(both, 1)).alias(f"n{k}"), F.corr(x, y).alias(f"r{k}")]
    wide = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        r = _pair_r(f"n{k}", f"r{k}")
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"n{k}").cast("long").alias("n"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    F.col(f"n{k}").cast("long").alias("n"), r.alias("r")))
    return wide.select(F.inline(F.array(*structs)))


def target_correlation(df: DataFrame, target: str) -> DataFrame:
    """Pearson r of each numeric column with the target, ranked by |r|."""
    names = [c for c in numeric_columns(df) if c != target]
    y = value(df, target).cast("double")
    aggs = []
    for i, c in enumerate(names):
        x = value(df, c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.corr(x, y).alias(f"r{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), _pair_r(f"n{i}", f"r{i}").alias("r"))
               for i, c in enumerate(names)]
    long = wide.select(F.inline(F.array(*structs)))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column_name"))  # one row per column
    return long.select(
        "column_name", "r", F.abs("r").alias("abs_r"), F.row_number().over(w).alias("rank"),
        F.when(F.abs("r") > 0.7, "strong").when(F.abs("r") > 0.4, "moderate")
        .otherwise("weak").alias("strength"))


def ols_trendline(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Least-squares line y = intercept + slope*x per group (null its own group)."""
    xv, yv = value(df, x).cast("double"), value(df, y).cast("double")
    rows = df.where(xv.isNotNull() & yv.isNotNull())
    g = rows.groupBy(col(by).alias(by)).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"), F.corr(xv, yv).alias("r"),
        F.var_pop(xv).alias("vx"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return g.select(col(by).cast("string").alias(by), "n",
                    F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"),
                    F.when(ok, F.nanvl(F.col("r") * F.col("r"), F.lit(None))).alias("r2"))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts over the full grid of a-values times b-values seen together."""
    rows = df.where(col(a).isNotNull() & col(b).isNotNull()).select(col(a).alias(a), col(b).alias(b))
    counts = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("rows"))
    # the output is the grid itself: |distinct a| x |distinct b| rows
    grid = rows.select(a).distinct().crossJoin(rows.select(b).distinct())
    return grid.join(counts, [a, b], "left").select(
        a, b, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def encoding_advice(df: DataFrame) -> DataFrame:
    """Suggested encoding per text column from its number of distinct values."""
    names = string_columns(df)
    s = column_summary(df, names, moments=False)
    u = F.col("unique")
    return s.select("column_name", u.alias("distinct_values"),
                    F.when(u == 2, "label").when(u <= 15, "onehot").otherwise("label").alias("advice"))


def scaler_advice(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Suggested scaler per numeric column from outlier share and skewness."""
    names = columns if columns is not None else numeric_columns(df)
    s = sorted(column_summary(df, names, distinct=False, probs=[0.25, 0.75]).collect(),
               key=lambda r: r["position"])
    fences = [{"lower": None if r["quants"] is None else r["quants"][0] - 1.5 * (r["quants"][1] - r["quants"][0]),
               "upper": None if r["quants"] is None else r["quants"][1] + 1.5 * (r["quants"][1] - r["quants"][0])}
              for r in s]
    counts = _outside_counts(df, fences, names).first()
    out = []
    for i, r in enumerate(s):
        n = r["present"]
        pct = 100.0 * counts[f"o{i}"] / n if n else 0.0
        skew = None
        if n >= 3 and r["std"] and r["std"] > 0 and r["g1"] is not None:
            skew = r["g1"] * (n * (n - 1)) ** 0.5 / (n - 2)
        advice = ("robust" if pct > 5 else
                  "log_then_standard" if skew is not None and abs(skew) > 1 else "standard")
        out.append((r["column_name"], float(pct), skew, advice))
    return df.sparkSession.createDataFrame(
        out, "column_name string, outlier_pct double, skew double, advice string")


def imputation_advice(df: DataFrame) -> DataFrame:
    """How to treat missing values of each incomplete column."""
    s = column_summary(df, distinct=False)
    pct = 100.0 * F.col("missing") / F.col("rows")
    n = F.col("present")
    skew = F.when(F.col("std") > 0, adjusted_skew(n, F.col("g1")))
    numeric = F.col("dtype").isin("tinyint", "smallint", "int", "bigint", "float", "double") \
        | F.col("dtype").startswith("decimal")
    advice = (F.when(pct > 60, "drop_column").when(pct < 1, "drop_rows")
              .when(~numeric, "mode")
              .when(skew.isNotNull() & (F.abs(skew) < 0.5), "mean").otherwise("median"))
    return s.where(F.col("missing") > 0).select(
        "column_name", pct.alias("missing_pct"), advice.alias("advice"), (pct > 40).alias("flagged"))


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive content fingerprint: the sum modulo 2^64 of a 64-bit
    hash of every row, as 16 hex digits, with row and distinct-row counts."""
    h = F.xxhash64(*[col(c) for c in df.columns]).cast("decimal(38,0)")
    a = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("s"))
    d = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    mod = F.pmod(F.coalesce(F.col("s"), F.lit(0).cast("decimal(38,0)")),
                 F.lit(str(2 ** 64)).cast("decimal(38,0)"))
    fp = F.lower(F.lpad(F.conv(mod.cast("decimal(38,0)").cast("string"), 10, 16), 16, "0"))
    return a.crossJoin(d).select(F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                                 fp.alias("fingerprint"))


def preview_sample(df: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """A deterministic sample of ``n`` distinct rows chosen by a seeded hash of
    the row content: stable across runs, file order and partitioning."""
    cols = [col(c) for c in df.columns]
    distinct = df.distinct()
    key = F.xxhash64(F.lit(seed), *cols)
    return (distinct.withColumn("__k", key).orderBy("__k", *cols).limit(n).drop("__k"))


def preview_ends(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first and last ``n`` distinct rows by ``key``: part (head or tail), position and all columns.

    Rows of one key follow their other columns, so the result does not depend on
    the order of the input."""
    rows, names = df.dropDuplicates(), [key, *[c for c in df.columns if c != key]]
    parts = []
    for part, order in (("head", [col(c).asc() for c in names]), ("tail", [col(c).desc() for c in names])):
        few = rows.orderBy(*order).limit(n)  # a top-n of every partition, then of those
        position = F.row_number().over(Window.orderBy(*[col(c).asc() for c in names]))
        parts.append(few.select(F.lit(part).alias("part"), position.alias("position"), *[col(c) for c in df.columns]))
    return parts[0].unionByName(parts[1])


def approx_profile(df: DataFrame, columns: list[str], quantile_columns: list[str],
                   rsd: float = 0.02, accuracy: int = 10_000) -> DataFrame:
    """Single-pass approximate profile: exact row and null counts, HyperLogLog
    distinct counts (relative error ``rsd``) and approximate quartiles (rank
    error about 1/``accuracy``) for large tables."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        aggs += [F.sum(missing(df, c).cast("long")).alias(f"m{i}"),
                 F.approx_count_distinct(value(df, c), rsd).alias(f"d{i}")]
        if c in quantile_columns:
            aggs.append(F.percentile_approx(value(df, c).cast("double"),
                                            [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        q = F.col(f"q{i}") if c in quantile_columns else F.lit(None).cast("array<double>")
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.col("rows").cast("long").alias("rows"),
            F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("nulls"),
            F.col(f"d{i}").cast("long").alias("approx_distinct"),
            q[0].cast("double").alias("q25"), q[1].cast("double").alias("median"),
            q[2].cast("double").alias("q75")))
    return wide.select(F.inline(F.array(*structs)))


def most_frequent(df: DataFrame, column: str):
    """Most frequent non-missing value, ties to the smallest; None if none.

    A grouped count plus a top-1 ordering: scales with distinct values,
    unlike a single-task mode aggregate.
    """
    v = value(df, column)
    top = (df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("v")).limit(1).collect())
    return top[0]["v"] if top else None


def medians(df: DataFrame, columns: list[str]) -> dict:
    """Exact medians (linear interpolation) of several columns."""
    return {c: q[0] if q else None for c, q in fitted_quantiles(df, columns, [0.5]).items()}
