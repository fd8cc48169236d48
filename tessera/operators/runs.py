"""Model-selection reports over recorded runs and fold scores.

Windows here are partitioned by (experiment, metric), so each holds one
row per algorithm of that experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import value
from tessera.functions.ranking import global_row_number

# metrics where a smaller value is better; every other metric is higher-better
LOWER_IS_BETTER = ("rmse", "mae", "davies_bouldin")
# metrics named in wide leaderboards, in column order
WIDE_METRICS = ("f1_weighted", "accuracy", "roc_auc", "f1_macro", "rmse", "mae", "r2")


def lower_better(metric: Column) -> Column:
    return metric.isin(*LOWER_IS_BETTER)


def cv_summary(runs: DataFrame) -> DataFrame:
    """Fold count, mean, population std, min and max of the score per
    (experiment, algorithm, metric) over successful fold-level rows."""
    score = value(runs, "score")
    ok = runs.where((F.col("status") == "ok") & F.col("fold_no").isNotNull() & score.isNotNull())
    return ok.groupBy("experiment", "algorithm", "metric").agg(
        F.count(F.lit(1)).alias("folds"), F.avg(score).alias("mean"),
        F.stddev_pop(score).alias("std"), F.min(score).alias("min"), F.max(score).alias("max"))


def stability_rank(summary: DataFrame, penalty: float = 0.10) -> DataFrame:
    """Stability = mean - penalty*std (higher-better) or -(mean + penalty*std);
    rank 1 = most stable within (experiment, metric), ties by algorithm."""
    stab = F.when(lower_better(F.col("metric")), -(F.col("mean") + penalty * F.col("std"))) \
        .otherwise(F.col("mean") - penalty * F.col("std"))
    w = Window.partitionBy("experiment", "metric").orderBy(F.col("stability").desc(), "algorithm")
    return (summary.withColumn("stability", stab)
            .select("experiment", "algorithm", "metric", "mean", "std", "stability",
                    F.row_number().over(w).alias("rank")))


def _direction_order() -> list[Column]:
    signed = F.when(lower_better(F.col("metric")), F.col("mean")).otherwise(-F.col("mean"))
    return [signed.asc_nulls_last(), F.col("algorithm")]


def select_best_model(summary: DataFrame) -> DataFrame:
    """Best algorithm per (experiment, metric) and its gap to the runner-up."""
    w = Window.partitionBy("experiment", "metric").orderBy(*_direction_order())
    ranked = summary.withColumn("r", F.row_number().over(w))
    second = ranked.where(F.col("r") == 2).select("experiment", "metric",
                                                   F.col("mean").alias("second"))
    return (ranked.where(F.col("r") == 1).join(second, ["experiment", "metric"], "left")
            .select("experiment", "metric", "algorithm", "mean",
                    F.abs(F.col("mean") - F.col("second")).alias("runner_up_gap")))


def leaderboard(runs: DataFrame, summary: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Ranked algorithms per (experiment, metric), failed ones last with a
    null mean; best flag and difference to the baseline algorithm."""
    per_algo = runs.groupBy("experiment", "metric", "algorithm").agg(
        F.bool_and(F.col("status") == "failed").alias("all_failed"))
    failed = (per_algo.where("all_failed").join(
        summary.select("experiment", "metric", "algorithm"),
        ["experiment", "metric", "algorithm"], "left_anti")
        .select("experiment", "metric", "algorithm", F.lit("failed").alias("status"),
                F.lit(None).cast("double").alias("mean")))
    rows = summary.select("experiment", "metric", "algorithm", F.lit("ok").alias("status"),
                          "mean").unionByName(failed)
    w = Window.partitionBy("experiment", "metric").orderBy(
        (F.col("status") == "failed").asc(), *_direction_order())
    base = summary.where(F.col("algorithm") == baseline).select(
        "experiment", "metric", F.col("mean").alias("base_mean"))
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return (ranked.join(base, ["experiment", "metric"], "left")
            .select("experiment", "metric", "algorithm", "status", "mean", "rank",
                    (F.col("rank") == 1).alias("is_best"),
                    (F.col("mean") - F.col("base_mean")).alias("baseline_delta")))


def leaderboard_wide(summary: DataFrame) -> DataFrame:
    """Mean score per (experiment, algorithm) with one column per metric."""
    return (summary.groupBy("experiment", "algorithm").pivot("metric", list(WIDE_METRICS))
            .agg(F.first("mean")))


def run_comparison(runs: DataFrame) -> DataFrame:
    """Latest saved clustering run per name (ties by larger run id), ranked
    by silhouette with missing scores last."""
    rows = runs.where((F.col("task") == "clustering") & (F.col("metric") == "silhouette"))
    w = Window.partitionBy("run_name").orderBy(F.col("saved_at").desc(), F.col("run_id").desc())
    latest = rows.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    return global_row_number(
        latest.select("run_name", "algorithm", value(rows, "score").alias("score"), "status",
                      "saved_at"),
        [F.col("score").desc_nulls_last(), F.col("run_name")], "rank").withColumn(
        "rank", F.col("rank").cast("int"))


def vote_members(stability: DataFrame, top: int = 3) -> DataFrame:
    """Up to ``top`` members per (experiment, metric) by stability rank, with
    soft-voting weights and shares."""
    chosen = stability.where(F.col("rank") <= top)
    g = Window.partitionBy("experiment", "metric")
    w = F.when(lower_better(F.col("metric")), 1.0 / F.greatest(F.col("mean"), F.lit(1e-9))) \
        .otherwise(F.col("mean") - F.min("mean").over(g) + 0.02)
    weighted = chosen.withColumn("weight", w)
    return weighted.select("experiment", "metric", "algorithm", "rank", "weight",
                           (F.col("weight") / F.sum("weight").over(g)).alias("share"))
