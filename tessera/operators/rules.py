"""Frequent itemsets, association rules and basket recommendations.

Itemsets come from Spark's parallel FP-growth.  Rules with any number of
consequent items are derived by enumerating the subsets of each frequent
itemset with array functions (JVM-side) and joining the antecedent and
consequent back to their supports; recommendations are an equi-join on
each rule's rarest antecedent item followed by an exact containment check.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(lines: DataFrame, txn: str, item: str) -> DataFrame:
    """One row per transaction with its sorted set of distinct items."""
    return (lines.where(F.col(item).isNotNull())
            .groupBy(F.col(txn).alias("txn_id"))
            .agg(F.array_sort(F.collect_set(F.col(item))).alias("items")))


def frequent_itemsets(basket_df: DataFrame, min_support: float) -> DataFrame:
    """Every item set contained in at least ``min_support`` of the baskets:
    itemset (sorted), size, support and transaction count."""
    n = basket_df.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(
        F.array_sort("items").alias("itemset"), F.size("items").cast("int").alias("size"),
        (F.col("freq") / F.lit(n)).alias("support"), F.col("freq").cast("long").alias("transactions"))


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """All rules A -> C with A, C non-empty, disjoint and A u C frequent,
    confidence >= ``min_confidence``; support, confidence, lift, leverage and
    conviction (null at confidence 1)."""
    multi = itemsets.where(F.col("size") >= 2)
    # every non-empty proper subset of an itemset, as a bit mask over its positions
    masks = multi.select(
        "itemset", F.col("support").alias("s_all"), F.col("transactions").alias("n_all"),
        F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)).alias("mask"))
    split = masks.select(
        "s_all", "n_all",
        F.expr("filter(itemset, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(itemset, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"))
    ant = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("s_a"),
                          F.col("transactions").alias("n_a"))
    con = itemsets.select(F.col("itemset").alias("consequent"), F.col("support").alias("s_c"))
    rules = split.join(ant, "antecedent").join(con, "consequent")
    conf = F.col("n_all") / F.col("n_a")
    return (rules.withColumn("confidence", conf).where(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", F.col("s_all").alias("support"), "confidence",
                    (F.col("confidence") / F.col("s_c")).alias("lift"),
                    (F.col("s_all") - F.col("s_a") * F.col("s_c")).alias("leverage"),
                    F.when(F.col("confidence") < 1,
                           (1 - F.col("s_c")) / (1 - F.col("confidence"))).alias("conviction")))


def recommend(basket_df: DataFrame, rules: DataFrame, itemsets: DataFrame, top: int = 50) -> DataFrame:
    """Rules that apply to each basket (antecedent inside, some consequent
    item missing), best ``top`` by lift, confidence, antecedent, consequent."""
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("itemset")[0].alias("item"), F.col("transactions").alias("n_item"))
    # join key: the antecedent item bought least often, the most selective one
    rare = (rules.select("antecedent", "consequent", F.explode("antecedent").alias("item"))
            .join(singles, "item")
            .groupBy("antecedent", "consequent")
            .agg(F.min_by("item", F.struct("n_item", "item")).alias("key_item")))
    keyed = rules.join(rare, ["antecedent", "consequent"])
    items = basket_df.select("txn_id", F.explode("items").alias("key_item"))
    cand = items.join(keyed, "key_item").join(basket_df, "txn_id")
    fits = cand.where((F.size(F.array_except("antecedent", "items")) == 0)
                      & (F.size(F.array_except("consequent", "items")) > 0))
    w = Window.partitionBy("txn_id").orderBy(F.col("lift").desc(), F.col("confidence").desc(),
                                             "antecedent", "consequent")
    return (fits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("txn_id", F.col("rank").cast("int"), "antecedent", "consequent", "lift",
                    "confidence"))
