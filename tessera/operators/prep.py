"""Leakage-safe preparation: row/column shaping, fitted fills, encoders,
feature selectors, class balancing and reproducible splits.

Every fitted step learns from training rows only and is applied as a column
expression; splits and folds are decided by seeded hashes of a stable key,
so they never depend on file order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import col, field_type, is_numeric, missing, value
from tessera.functions.ranking import global_row_number
from tessera.operators.features import recipe_date_columns
from tessera.operators.knn import knn_join
from tessera.operators.profile import iqr_fences, medians, most_frequent
from tessera.sources.workspace import ensure_checkpoint_dir


def prepare_rows(df: DataFrame, target: str | None, excluded: list[str], date_columns: list[str],
                 numeric_forced: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                 drop_rows: bool = True) -> DataFrame:
    """Model-ready rows: (training) drop exact repeats before excluding
    columns and drop unlabelled rows; replace dates by year, month, day,
    weekday (Monday 0) and day of year; drop excluded columns; coerce forced
    numeric columns; NaN becomes null.  With ``drop_rows=False`` no row is
    ever removed (scoring)."""
    rows = df
    if drop_rows:
        rows = rows.dropDuplicates()
        if target is not None:
            rows = rows.where(~missing(rows, target))
    out = []
    for c in rows.columns:
        if c in keep:
            out.append(col(c))
        elif c in date_columns:
            out += recipe_date_columns(c, weekend=False)
        elif c in excluded:
            continue
        elif c in numeric_forced:
            out.append(F.trim(col(c).cast("string")).try_cast("double").alias(c))
        else:
            out.append(value(rows, c).alias(c))
    return rows.select(out)


def fit_imputers(train: DataFrame, numeric: list[str], text: list[str]) -> list[tuple]:
    """Median per numeric feature and most frequent value per text feature,
    learned on the given (training) rows."""
    med = medians(train, numeric) if numeric else {}
    out = [(c, "median", med[c], None) for c in numeric]
    out += [(c, "most_frequent", None, most_frequent(train, c)) for c in text]
    return out


def fit_clip(train: DataFrame, name: str, factor: float = 1.5) -> tuple[float | None, float | None]:
    f = iqr_fences(train, [name], factor).first()
    return f["lower"], f["upper"]


def clip(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip into [lo, hi]; null stays null."""
    if lo is None:
        return x
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def fit_capped_categories(train: DataFrame, name: str, max_categories: int) -> tuple[list, list, object]:
    """(kept values, infrequent values, fill for null) learned on training rows:
    the ``max_categories - 1`` most frequent values (ties to the smaller) get
    their own slot, every other training value shares one."""
    fill = most_frequent(train, name)
    filled = F.coalesce(col(name), F.lit(fill))
    counts = (train.groupBy(filled.alias("v")).agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.orderBy(F.col("n").desc(), F.col("v")).collect()
    values = [r["v"] for r in ranked]
    return values[:max_categories - 1], values[max_categories - 1:], fill


def capped_category(name: str, kept: list, infrequent: list, fill) -> Column:
    """Slot a value maps to: itself, 'infrequent', or null when never seen."""
    v = F.coalesce(col(name), F.lit(fill))
    return (F.when(v.isin(*kept) if kept else F.lit(False), v.cast("string"))
            .when(v.isin(*infrequent) if infrequent else F.lit(False), F.lit("infrequent")))


def zero_variance(df: DataFrame, features: list[str]) -> DataFrame:
    """Population variance per feature; keep variance > 0, or all when every
    feature is constant."""
    r = df.agg(*[F.var_pop(value(df, c).cast("double")).alias(f"v{i}")
                 for i, c in enumerate(features)]).first()
    rows = [(c, r[f"v{i}"]) for i, c in enumerate(features)]
    any_kept = any(v is not None and v > 0 for _, v in rows)
    return df.sparkSession.createDataFrame(
        [(c, v, (v is not None and v > 0) or not any_kept) for c, v in rows],
        "feature string, variance double, kept boolean")


def _ranked_scores(spark, rows: list[tuple[str, float | None]], k: int) -> DataFrame:
    def key(t):
        f = t[1]
        if f is None or (isinstance(f, float) and math.isnan(f)):
            return (1, 0.0, t[0])
        return (0, -f, t[0])
    ordered = sorted(rows, key=key)
    k = min(k, len(ordered))
    return spark.createDataFrame(
        [(name, f, i + 1, i < k) for i, (name, f) in enumerate(ordered)],
        "feature string, f_score double, rank int, selected boolean")


def anova_f(df: DataFrame, target: str, features: list[str], k: int = 10) -> DataFrame:
    """One-way ANOVA F of each feature against the classes of ``target``
    (per feature only rows where it is present); top ``k`` selected.  One
    grouped pass gives count, mean and variance per class and feature."""
    aggs = []
    for i, c in enumerate(features):
        x = value(df, c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    groups = df.groupBy(col(target)).agg(*aggs).collect()
    rows = []
    for i, c in enumerate(features):
        stats = [(g[f"n{i}"], g[f"m{i}"], g[f"v{i}"]) for g in groups if g[f"n{i}"]]
        n = sum(s[0] for s in stats)
        gk = len(stats)
        if gk < 2 or n <= gk:
            rows.append((c, None))
            continue
        grand = sum(s[0] * s[1] for s in stats) / n
        ssb = sum(s[0] * (s[1] - grand) ** 2 for s in stats)
        ssw = sum(s[0] * s[2] for s in stats)
        rows.append((c, None if ssw <= 0 else (ssb / (gk - 1)) / (ssw / (n - gk))))
    return _ranked_scores(df.sparkSession, rows, k)


def f_regression(df: DataFrame, target: str, features: list[str], k: int = 10) -> DataFrame:
    """Univariate regression F = r^2 / (1 - r^2) * (n - 2) of each feature
    against a numeric target; top ``k`` selected (infinite F ranks first)."""
    y = value(df, target).cast("double")
    aggs = []
    for i, c in enumerate(features):
        x = value(df, c).cast("double")
        aggs += [F.count(F.when(x.isNotNull() & y.isNotNull(), 1)).alias(f"n{i}"),
                 F.corr(x, y).alias(f"r{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(features):
        n, rr = r[f"n{i}"], r[f"r{i}"]
        if rr is None or math.isnan(rr) or n < 3:
            rows.append((c, None))
        elif abs(rr) >= 1.0:
            rows.append((c, float("inf")))
        else:
            rows.append((c, rr * rr / (1 - rr * rr) * (n - 2)))
    return _ranked_scores(df.sparkSession, rows, k)


def seeded_hash(seed: int, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def stratified_holdout(df: DataFrame, key: str, label: str, test_size: float = 0.2,
                       seed: int = 42) -> DataFrame:
    """``key, split``: per class the rows with the smallest seeded hashes go to
    test; class quotas are floor(test_size * n_c) plus the remainder of
    ceil(test_size * n) given to the largest fractional parts, so each class
    is within 1 of its share and the total is exact."""
    counts = sorted(df.groupBy(col(label).alias("c")).agg(F.count(F.lit(1)).alias("n")).collect(),
                    key=lambda r: str(r["c"]))
    n = sum(r["n"] for r in counts)
    total = math.ceil(test_size * n - 1e-9)
    base = {r["c"]: math.floor(test_size * r["n"]) for r in counts}
    frac = sorted(counts, key=lambda r: (-(test_size * r["n"] - base[r["c"]]), str(r["c"])))
    for r in frac[: total - sum(base.values())]:
        base[r["c"]] += 1
    quota = df.sparkSession.createDataFrame([(str(c), int(q)) for c, q in base.items()],
                                            "c string, quota long")
    ranked = global_row_number(
        df.select(col(key).alias(key), col(label).cast("string").alias("c"),
                  seeded_hash(seed, col(key)).alias("h")),
        [F.col("h"), F.col(key)], "r", partition_by=["c"])
    return (ranked.join(F.broadcast(quota), "c")
            .select(key, F.when(F.col("r") <= F.col("quota"), "test").otherwise("train").alias("split")))


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5, repeats: int = 1,
                     seed: int = 42) -> DataFrame:
    """``key, repeat_no, fold_no``: within each class rows are ordered by a
    seeded hash (a different seed per repeat) and dealt round-robin, so fold
    sizes per class differ by at most one."""
    parts = []
    for rep in range(repeats):
        ranked = global_row_number(
            df.select(col(key).alias(key), col(label).cast("string").alias("c"),
                      seeded_hash(seed + 7919 * rep, col(key)).alias("h")),
            [F.col("h"), F.col(key)], "r", partition_by=["c"])
        parts.append(ranked.select(key, F.lit(rep).alias("repeat_no"),
                                   ((F.col("r") - 1) % folds).cast("int").alias("fold_no")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oversample_random(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Duplicate rows of every smaller class up to the largest class count:
    each row floor(M / n_c) times, plus one more for the M mod n_c rows with
    the smallest seeded hashes.  Returns the rows with ``copy_no`` (1 =
    original)."""
    counts = df.groupBy(col(label).alias("c")).agg(F.count(F.lit(1)).alias("n_c"))
    m = counts.agg(F.max("n_c")).first()[0]
    ranked = global_row_number(
        df.withColumn("c", col(label)).withColumn("h", seeded_hash(seed, col(key))),
        [F.col("h"), F.col(key)], "r", partition_by=["c"])
    reps = (F.floor(F.lit(m) / F.col("n_c"))
            + F.when(F.col("r") <= F.lit(m) % F.col("n_c"), 1).otherwise(0)).cast("int")
    return (ranked.join(F.broadcast(counts), "c")
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), reps)))
            .drop("c", "h", "r", "n_c"))


def smote(df: DataFrame, key: str, label: str, features: list[str], k: int = 5,
          seed: int = 42) -> DataFrame:
    """Synthetic rows for every smaller class until all classes reach the
    largest count: x + u * (y - x) with y one of x's ``k`` nearest same-class
    rows (exact grid search) and u in [0, 1], both drawn from seeded hashes.
    Returns label, features and ``synthetic``."""
    for c in features:
        if not is_numeric(field_type(df, c)):
            raise TypeError(f"SMOTE needs numeric features; {c} is text")
    rows = df.select(col(key).alias(key), col(label).alias(label),
                     *[value(df, c).cast("double").alias(c) for c in features])
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    m = max(counts.values())
    out = rows.select(label, *features, F.lit(False).alias("synthetic"))
    ensure_checkpoint_dir(df.sparkSession)
    for cls, n_c in sorted(counts.items(), key=lambda t: str(t[0])):
        need = m - n_c
        if need <= 0:
            continue
        if n_c < 2:
            raise ValueError(f"class {cls} has one row, which has no neighbour to interpolate with")
        members = rows.where(col(label) == F.lit(cls)).checkpoint()
        kk = min(k, n_c - 1)
        nbrs = knn_join(members, members.withColumnRenamed(key, "__nb"), key, "__nb", features, kk,
                        exclude_self=True)
        ranked = global_row_number(members.withColumn("h", seeded_hash(seed, col(key))),
                                   [F.col("h"), F.col(key)], "r")
        per = (F.lit(need // n_c) + F.when(F.col("r") <= need % n_c, 1).otherwise(0)).cast("int")
        draws = (ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), per)))
                 .where(per > 0)
                 .withColumn("pick", (F.pmod(seeded_hash(seed + 1, col(key), F.col("copy")), F.lit(kk)) + 1))
                 .withColumn("u", F.pmod(seeded_hash(seed + 2, col(key), F.col("copy")), F.lit(1_000_003))
                             / F.lit(1_000_002.0)))
        nb = nbrs.select(F.col(key).alias("__x"), F.col("rank").alias("pick"), F.col("__nb"))
        mates = members.select(F.col(key).alias("__nb"), *[F.col(c).alias(f"y_{c}") for c in features])
        syn = (draws.join(nb, (draws[key] == nb["__x"]) & (draws["pick"] == nb["pick"]))
               .join(mates, "__nb")
               .select(F.lit(cls).alias(label),
                       *[(F.col(c) + F.col("u") * (F.col(f"y_{c}") - F.col(c))).alias(c) for c in features],
                       F.lit(True).alias("synthetic")))
        out = out.unionByName(syn)
    return out
