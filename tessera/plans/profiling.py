"""Profiling jobs over the workbench tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the operators behind them live in :mod:`tessera.operators.profile`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import missing, value
from tessera.operators import profile as P
from tessera.sources.tables import read_table
from tessera.sources.workspace import output_path


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column statistics of the employee table."""
    return P.column_statistics(read_table(spark, data_dir, "staff"))


def profile_dataset(spark: SparkSession, data_dir: str, table: str = "passengers") -> DataFrame:
    """Profile a raw table: statistics per column, and write the metadata row,
    the missing-value profile and the quality issue list beside it."""
    df = read_table(spark, data_dir, table)
    base = output_path(spark, data_dir, "profile", table)
    P.dataset_metadata(df).write.mode("overwrite").parquet(f"{base}/metadata")
    P.missing_profile(df).write.mode("overwrite").parquet(f"{base}/missing_profile")
    P.quality_issues(df).write.mode("overwrite").parquet(f"{base}/quality_issues")
    return P.column_statistics(df)


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_metadata(read_table(spark, data_dir, "staff"))


def extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.extended_stats(read_table(spark, data_dir, "homes"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_profile(read_table(spark, data_dir, "passengers"))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_issues(read_table(spark, data_dir, "passengers"))


def null_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_pattern_counts(read_table(spark, data_dir, "homes"))


def data_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.data_health_score(read_table(spark, data_dir, "staff"), target="attrition")


def detect_id_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.detect_id_like(read_table(spark, data_dir, "passengers"), target="survived")


TASK_CANDIDATES = [("passengers", "survived"), ("passengers", "pclass"), ("passengers", "fare"),
                   ("staff", "attrition"), ("staff", "job_satisfaction"),
                   ("homes", "sale_price"), ("homes", "overall_quality")]


def infer_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification or regression for each candidate target column."""
    parts = [P.infer_task_row(read_table(spark, data_dir, t), c)
             .select(F.lit(t).alias("table_name"), "*") for t, c in TASK_CANDIDATES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_balance(read_table(spark, data_dir, "staff"), "attrition")


MODEL_TARGETS = [("passengers", "survived", "classification"),
                 ("staff", "attrition", "classification"),
                 ("homes", "sale_price", "regression")]


def recommend_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary model-selection metric per modelling target."""
    parts = []
    for t, c, task in MODEL_TARGETS:
        if task == "regression":
            parts.append(spark.range(1).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("target"),
                F.lit("regression").alias("task"), F.lit(None).cast("double").alias("imbalance_ratio"),
                F.lit("rmse").alias("metric")))
        else:
            parts.append(P.class_counts_metric(read_table(spark, data_dir, t), c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("target"), "task",
                "imbalance_ratio", "metric"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cv_fold_count(spark: SparkSession, data_dir: str, requested: int = 5) -> DataFrame:
    """Safe number of cross-validation folds per modelling target."""
    rows = []
    for t, c, task in MODEL_TARGETS:
        df = read_table(spark, data_dir, t)
        labelled = df.distinct().where(~missing(df, c))
        if task == "classification":
            counts = labelled.groupBy(c).agg(F.count(F.lit(1)).alias("k"))
            r = counts.agg(F.sum("k").alias("n"), F.min("k").alias("m")).first()
            n, m = int(r["n"] or 0), r["m"]
        else:
            n, m = labelled.count(), None
        if n < 4:
            raise ValueError(f"{t}.{c}: fewer than 4 labelled rows")
        if task == "classification":
            if m < 2:
                raise ValueError(f"{t}.{c}: a class has fewer than 2 rows")
            folds = max(2, min(requested, m, n))
        else:
            folds = max(2, min(requested, n))
        rows.append((t, c, n, m, folds))
    return spark.createDataFrame(
        rows, "table_name string, target string, n bigint, smallest_class bigint, folds int")


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_columns(read_table(spark, data_dir, "staff"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_rows(read_table(spark, data_dir, "passengers"), "passenger_id")


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.leakage_scan(read_table(spark, data_dir, "staff"), "attrition")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cleaning_report(read_table(spark, data_dir, "homes"), "sale_price", ["lot_frontage"])


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.outlier_summary(read_table(spark, data_dir, "passengers"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(read_table(spark, data_dir, "homes"), "neighborhood", 20)


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram_bins(read_table(spark, data_dir, "homes"), "sale_price", 40)


def box_stats_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats_by(read_table(spark, data_dir, "homes"), "sale_price", "neighborhood")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(read_table(spark, data_dir, "homes"))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.target_correlation(read_table(spark, data_dir, "homes"), "sale_price")


def ols_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ols_trendline(read_table(spark, data_dir, "shoppers"),
                           "annual_income_k", "spending_score", "gender")


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crosstab(read_table(spark, data_dir, "staff"), "department", "attrition")


def encoding_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.encoding_advice(read_table(spark, data_dir, "passengers"))


def scaler_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.scaler_advice(read_table(spark, data_dir, "homes"))


def imputation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.imputation_advice(read_table(spark, data_dir, "passengers"))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_fingerprint(read_table(spark, data_dir, "passengers"))


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.preview_sample(read_table(spark, data_dir, "passengers"), 500, 42)


def preview_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last ten passengers by id."""
    return P.preview_ends(read_table(spark, data_dir, "passengers"), "passenger_id")


def approx_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast one-pass profile of the largest table (approximate distincts and
    price quartiles within stated errors)."""
    df = read_table(spark, data_dir, "basket_lines")
    return P.approx_profile(df, ["txn_id", "shopper_id", "product_id", "store_code", "unit_price"],
                            ["unit_price"])


PASSENGER_FEATURES_NUM = ["pclass", "age", "sibsp", "parch", "fare"]
PASSENGER_FEATURES_TEXT = ["sex", "embarked"]


def default_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default input record for single-passenger scoring: numeric medians
    (0 when a column is empty) and most frequent texts."""
    df = read_table(spark, data_dir, "passengers").distinct()
    med = P.medians(df, PASSENGER_FEATURES_NUM)
    modes = {c: P.most_frequent(df, c) for c in PASSENGER_FEATURES_TEXT}
    row = (float(med["pclass"] if med["pclass"] is not None else 0.0), modes["sex"],
           *[float(med[c]) if med[c] is not None else 0.0 for c in ["age", "sibsp", "parch", "fare"]],
           modes["embarked"])
    return spark.createDataFrame(
        [row], "pclass double, sex string, age double, sibsp double, parch double, "
               "fare double, embarked string")


def pca_variance(spark: SparkSession, data_dir: str,
                 columns: tuple[str, ...] = ("age", "annual_income_k", "spending_score")) -> DataFrame:
    """Explained variance of the principal components of median-filled,
    standardised columns (all-null and constant columns dropped)."""
    df = read_table(spark, data_dir, "shoppers")
    finite = {c: F.when(~F.isnan(value(df, c).cast("double"))
                        & (F.abs(value(df, c).cast("double")) != float("inf")),
                        value(df, c).cast("double")) for c in columns}
    clean = df.select([finite[c].alias(c) for c in columns])
    med = P.medians(clean, list(columns))
    kept = [c for c in columns if med[c] is not None]
    filled = clean.select([F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in kept])
    st = filled.agg(*[F.stddev_pop(c).alias(c) for c in kept]).first()
    kept = [c for c in kept if st[c] and st[c] > 0]
    d = len(kept)
    if d == 0:
        return spark.createDataFrame([], "component int, explained_pct double, cumulative_pct double")
    # the covariance of z-scores is the correlation matrix: d*(d+1)/2 aggregates, one pass
    aggs = [F.corr(kept[i], kept[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i + 1, d)]
    r = filled.agg(*aggs).first() if aggs else {}
    m = np.eye(d)
    for i in range(d):
        for j in range(i + 1, d):
            m[i, j] = m[j, i] = r[f"c{i}_{j}"]
    eig = np.sort(np.linalg.eigvalsh(m))[::-1]
    eig = np.clip(eig, 0.0, None)
    pct = 100.0 * eig / eig.sum()
    cum = np.cumsum(pct)
    cum[-1] = 100.0
    return spark.createDataFrame(
        [(i + 1, float(pct[i]), float(cum[i])) for i in range(d)],
        "component int, explained_pct double, cumulative_pct double")
