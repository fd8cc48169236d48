"""Market-basket jobs: frequent product sets, rules and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rules as RU
from tessera.sources.tables import read_table
from tessera.sources.workspace import ensure_checkpoint_dir, output_path

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines")
    return RU.baskets(lines, "txn_id", "product_id")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together in at least one percent of transactions."""
    return RU.frequent_itemsets(_baskets(spark, data_dir), MIN_SUPPORT)


def mine_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product sets and derive association rules; both tables
    are written so recommendation jobs can read them."""
    base = output_path(spark, data_dir, "baskets")
    itemsets = RU.frequent_itemsets(_baskets(spark, data_dir), MIN_SUPPORT)
    itemsets.write.mode("overwrite").parquet(f"{base}/itemsets")
    itemsets = spark.read.parquet(f"{base}/itemsets")
    RU.association_rules(itemsets, MIN_CONFIDENCE).write.mode("overwrite").parquet(f"{base}/rules")
    return spark.read.parquet(f"{base}/rules")


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the mined rules."""
    rules = mine_basket_rules(spark, data_dir)
    txns = read_table(spark, data_dir, "basket_lines").agg(
        F.count_distinct("txn_id").alias("transactions"))
    return rules.agg(F.count(F.lit(1)).alias("rules"), F.avg("confidence").alias("mean_confidence"),
                     F.max("lift").alias("max_lift")).crossJoin(txns)


def recommend_for_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, the best 50 applicable rules by lift."""
    rules = mine_basket_rules(spark, data_dir)
    itemsets = spark.read.parquet(f"{output_path(spark, data_dir, 'baskets')}/itemsets")
    ensure_checkpoint_dir(spark)
    return RU.recommend(_baskets(spark, data_dir).checkpoint(), rules, itemsets, 50)
