"""Jobs over the log of recorded model runs and fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import runs as R
from tessera.sources.tables import read_table
from tessera.sources.workspace import output_path


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-score summary per experiment, algorithm and metric."""
    return R.cv_summary(_runs(spark, data_dir))


def stability_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stability_rank(R.cv_summary(_runs(spark, data_dir)))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best algorithm per experiment and metric; the choice is written so a
    refit job can pick it up."""
    best = R.select_best_model(R.cv_summary(_runs(spark, data_dir)))
    path = output_path(spark, data_dir, "selection", "best_models")
    best.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir)
    return R.leaderboard(runs, R.cv_summary(runs))


def leaderboard_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir).where(F.col("task").isin("classification", "regression"))
    return R.leaderboard_wide(R.cv_summary(runs))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_comparison(_runs(spark, data_dir))


def vote_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vote_members(R.stability_rank(R.cv_summary(_runs(spark, data_dir))))
