"""Evaluation metrics computed as Spark aggregations.

Multiclass metrics all derive from the confusion counts (one grouped pass).
Binary ranking metrics first reduce rows to one row per distinct score with
its positive and negative counts, then take cumulative sums over scores in
range-partitioned order, so no step holds every row in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.quantiles import exact_quantiles
from tessera.functions.ranking import global_row_number
from tessera.functions.stats import ratio


def confusion_matrix(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Counts for every (actual, predicted) pair over the union of classes."""
    pairs = scored.select(F.col(label).cast("string").alias("actual"),
                          F.col(pred).cast("string").alias("predicted"))
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    classes = (counts.select(F.col("actual").alias("c"))
               .union(counts.select(F.col("predicted").alias("c"))).distinct())
    # the grid is the output: |classes|^2 rows
    grid = classes.select(F.col("c").alias("actual")).crossJoin(
        classes.select(F.col("c").alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def per_class(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Per class: tp, support (true count), predicted count, precision,
    recall and F1 (0 on zero denominators)."""
    pairs = scored.select(F.col(label).cast("string").alias("a"), F.col(pred).cast("string").alias("p"))
    counts = pairs.groupBy("a", "p").agg(F.count(F.lit(1)).alias("n"))
    # a count goes to its actual and to its predicted class, so the rows are read once; missing values of the two stay apart
    none, hit = F.lit(0).cast("long"), F.when(F.col("a") == F.col("p"), F.col("n")).otherwise(0)
    sides = F.array(*[F.struct(c.alias("c"), F.lit(true).alias("true"), tp.alias("tp"), support.alias("support"), predicted.alias("predicted"))
                      for c, true, tp, support, predicted in ((F.col("a"), True, hit, F.col("n"), none), (F.col("p"), False, none, none, F.col("n")))])
    t = (counts.select(F.inline(sides)).groupBy("c", F.when(F.col("c").isNull(), F.col("true")).alias("side"))
         .agg(*[F.sum(x).alias(x) for x in ("tp", "support", "predicted")]))
    p = ratio(F.col("tp"), F.col("predicted"))
    r = ratio(F.col("tp"), F.col("support"))
    return t.select("c", "tp", "support", "predicted", p.alias("precision"), r.alias("recall"),
                    F.when(p + r == 0, 0.0).otherwise(2 * p * r / (p + r)).alias("f1"))


def classification_metrics(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Accuracy, balanced accuracy, weighted precision/recall/F1, macro F1
    and multiclass Matthews correlation, one row."""
    pc = per_class(scored, label, pred)
    a = pc.agg(F.sum("tp").alias("c"), F.sum("support").alias("s"),
               F.count(F.lit(1)).alias("k"),
               F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("bal"),
               F.sum(F.col("precision") * F.col("support")).alias("wp"),
               F.sum(F.col("recall") * F.col("support")).alias("wr"),
               F.sum(F.col("f1") * F.col("support")).alias("wf"),
               F.avg("f1").alias("f1_macro"),
               F.sum(F.col("predicted").cast("double") * F.col("support")).alias("pt"),
               F.sum(F.col("predicted").cast("double") ** 2).alias("pp"),
               F.sum(F.col("support").cast("double") ** 2).alias("tt"))
    s = F.col("s").cast("double")
    den = F.sqrt((s * s - F.col("pp")) * (s * s - F.col("tt")))
    mcc = F.when(den > 0, (F.col("c") * s - F.col("pt")) / den).otherwise(0.0)
    return a.select(ratio(F.col("c"), F.col("s")).alias("accuracy"),
                    F.coalesce("bal", F.lit(0.0)).alias("balanced_accuracy"),
                    ratio(F.col("wp"), F.col("s")).alias("precision_weighted"),
                    ratio(F.col("wr"), F.col("s")).alias("recall_weighted"),
                    ratio(F.col("wf"), F.col("s")).alias("f1_weighted"),
                    F.col("f1_macro"), mcc.alias("mcc"))


def classification_report(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support plus macro and weighted
    averages (support of the averages = all rows)."""
    pc = per_class(scored, label, pred)
    rows = pc.select(F.col("c").alias("class_value"), "precision", "recall", "f1", "support")
    avg = pc.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    macro = avg.select(F.lit("macro avg").alias("class_value"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                       F.col("s").cast("long").alias("support"))
    weighted = avg.select(F.lit("weighted avg").alias("class_value"),
                          ratio(F.col("wp"), F.col("s")).alias("precision"),
                          ratio(F.col("wr"), F.col("s")).alias("recall"),
                          ratio(F.col("wf"), F.col("s")).alias("f1"),
                          F.col("s").cast("long").alias("support"))
    return rows.unionByName(macro).unionByName(weighted)


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))


def cumulative_from_top(counts: DataFrame) -> DataFrame:
    """Per distinct score (highest first): cumulative positives ``tp`` and
    negatives ``fp`` at score >= t, plus ``below_neg`` (negatives scoring
    strictly lower).  Uses a range-partitioned ranking, then running sums
    per partition offset, never a single-task window."""
    ranked = global_row_number(counts, [F.col("score").desc()], "r")
    # running sums: rank order is total, so tp(r) = sum of pos over ranks <= r
    ranked = ranked.withColumn("__bucket", F.floor((F.col("r") - 1) / F.lit(1 << 16)))
    bucket_tot = ranked.groupBy("__bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    # one row per 65 536 distinct scores: a small table
    off = bucket_tot.select(
        "__bucket",
        (F.sum("bp").over(Window.orderBy("__bucket")) - F.col("bp")).alias("op"),
        (F.sum("bn").over(Window.orderBy("__bucket")) - F.col("bn")).alias("on"))
    w = Window.partitionBy("__bucket").orderBy("r")
    out = (ranked.join(F.broadcast(off), "__bucket")
           .withColumn("tp", F.col("op") + F.sum("pos").over(w))
           .withColumn("fp", F.col("on") + F.sum("neg").over(w)))
    totals = counts.agg(F.sum("neg").alias("N"))
    return (out.crossJoin(F.broadcast(totals))
            .withColumn("below_neg", F.col("N") - F.col("fp"))
            .drop("__bucket", "op", "on", "N"))


def _totals(counts: DataFrame) -> DataFrame:
    return counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_auc(counts: DataFrame) -> Column:
    """Aggregate over :func:`cumulative_from_top` rows giving the tie-aware
    AUC: P(score of a positive > score of a negative) + half the ties."""
    return F.sum(F.col("pos").cast("double") * (F.col("below_neg") + 0.5 * F.col("neg")))


def binary_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 of class 1 at ``threshold`` and the
    tie-aware ROC AUC, one row."""
    counts = score_counts(scored)
    cum = cumulative_from_top(counts)
    at = counts.agg(
        F.sum(F.when(F.col("score") >= threshold, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("score") >= threshold, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = cum.agg(roc_auc(cum).alias("auc_num"))
    j = at.crossJoin(auc)
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("P"))
    return j.select(ratio(F.col("tp") + (F.col("N") - F.col("fp")), F.col("P") + F.col("N")).alias("accuracy"),
                    p.alias("precision"), r.alias("recall"),
                    F.when(p + r == 0, 0.0).otherwise(2 * p * r / (p + r)).alias("f1"),
                    ratio(F.col("auc_num"), F.col("P").cast("double") * F.col("N")).alias("roc_auc"))


def roc_auc_by_class(scored: DataFrame, scores: dict[str, str], label: str = "label") -> DataFrame:
    """Tie-aware ROC AUC of each class against all others, and their mean weighted by rows.

    ``scores`` names the score column of each class.  Returns class, rows and
    auc; a class without rows, or without any other rows, has none.  The last row,
    ``weighted``, counts all rows."""
    parts = []
    for name, score in scores.items():
        counts = score_counts(scored.select((F.col(label).cast("string") == name).cast("int").alias("label"), F.col(score).alias("score")))
        sums = cumulative_from_top(counts).agg(roc_auc(counts).alias("won"), F.coalesce(F.sum("pos"), F.lit(0)).alias("rows"), F.sum("neg").alias("rest"))
        parts.append(sums.select(F.lit(name).alias("class"), "rows", (F.col("won") / F.nullif(F.col("rows").cast("double") * F.col("rest"), F.lit(0.0))).alias("auc")))
    each = reduce(DataFrame.unionByName, parts)
    known = F.when(F.col("auc").isNotNull(), F.col("rows"))
    total = each.agg(F.sum("rows").alias("rows"), (F.sum(F.col("auc") * F.col("rows")) / F.sum(known)).alias("auc"))
    return each.unionByName(total.select(F.lit("weighted").alias("class"), "rows", "auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision: sum over distinct thresholds (high to
    low) of the recall increase times the precision there."""
    cum = cumulative_from_top(score_counts(scored))
    a = cum.agg(F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("s"),
                F.sum("pos").alias("P"), F.sum(F.col("pos") + F.col("neg")).alias("rows"))
    return a.select(ratio(F.col("s"), F.col("P")).alias("average_precision"),
                    F.col("P").cast("long").alias("positives"), F.col("rows").cast("long").alias("rows"))


def brier_log_loss(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean squared error of the probability and clipped cross-entropy."""
    p = F.col("score").cast("double")
    y = F.col("label").cast("double")
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return scored.agg(F.avg((p - y) ** 2).alias("brier"),
                      (-F.avg(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score plus the (null, 0, 0) start."""
    counts = score_counts(scored)
    cum = cumulative_from_top(counts).crossJoin(F.broadcast(_totals(counts)))
    pts = cum.select(F.col("score").alias("threshold"), ratio(F.col("fp"), F.col("N")).alias("fpr"),
                     ratio(F.col("tp"), F.col("P")).alias("tpr"))
    start = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)],
                                                "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """(threshold, precision, recall) at every distinct score."""
    counts = score_counts(scored)
    cum = cumulative_from_top(counts).crossJoin(F.broadcast(_totals(counts)))
    return cum.select(F.col("score").alias("threshold"),
                      ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      ratio(F.col("tp"), F.col("P")).alias("recall"))


def _at_thresholds(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """tp, fp, P, N for predicting positive at score >= t, for each listed t.
    Each distinct score is bucketed by how many thresholds it reaches, so the
    work is one pass plus a table of len(thresholds) rows."""
    counts = score_counts(scored)
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    reached = F.size(F.filter(arr, lambda t: t <= F.col("score")))
    b = counts.groupBy(reached.alias("b")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    grid = scored.sparkSession.createDataFrame(
        [(i + 1, float(t)) for i, t in enumerate(thresholds)], "i int, threshold double")
    # positives at t_i: scores reaching at least i thresholds; |grid| rows per side
    tp = grid.join(b, F.col("b") >= F.col("i"), "left").groupBy("i", "threshold").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    return tp.crossJoin(F.broadcast(_totals(counts)))


def threshold_table(scored: DataFrame, steps: int = 99) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 at thresholds
    0.01 .. 0.99."""
    t = _at_thresholds(scored, [i / 100 for i in range(1, steps + 1)])
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("P"))
    tnr = ratio(F.col("N") - F.col("fp"), F.col("N"))
    return t.select("threshold",
                    ratio(F.col("tp") + F.col("N") - F.col("fp"), F.col("P") + F.col("N")).alias("accuracy"),
                    ((r + tnr) / 2).alias("balanced_accuracy"), p.alias("precision"),
                    r.alias("recall"), F.when(p + r == 0, 0.0).otherwise(2 * p * r / (p + r)).alias("f1"))


def weighted_f1_at() -> Column:
    """Support-weighted F1 over both classes from tp, fp, P, N columns."""
    tp, fp, P, N = (F.col(c) for c in ("tp", "fp", "P", "N"))
    tn, fn = N - fp, P - tp
    p1, r1 = ratio(tp, tp + fp), ratio(tp, P)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, N)
    f1 = F.when(p1 + r1 == 0, 0.0).otherwise(2 * p1 * r1 / (p1 + r1))
    f0 = F.when(p0 + r0 == 0, 0.0).otherwise(2 * p0 * r0 / (p0 + r0))
    return ratio(P * f1 + N * f0, P + N)


# candidate decision thresholds 0.20, 0.205, ..., 0.80
THRESHOLD_GRID = [(200 + 5 * i) / 1000 for i in range(121)]


def optimize_threshold(scored: DataFrame, min_gain: float = 0.001) -> tuple[float, float, float]:
    """(threshold, score, default_score): the grid threshold with the best
    weighted F1 (ties to the smallest), kept at 0.5 unless it gains at least
    ``min_gain`` over the score at 0.5."""
    table = _at_thresholds(scored, THRESHOLD_GRID + [0.5])
    rows = table.select("i", "threshold", weighted_f1_at().alias("f")).collect()
    default = next(r["f"] for r in rows if r["i"] == len(THRESHOLD_GRID) + 1)
    grid = [r for r in rows if r["i"] <= len(THRESHOLD_GRID)]
    best = min(grid, key=lambda r: (-r["f"], r["threshold"]))
    if best["f"] < default + min_gain:
        return 0.5, default, default
    return best["threshold"], best["f"], default


def regression_metrics(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows, MAE, median absolute error, RMSE and R2, one row."""
    e = F.col(actual) - F.col(predicted)
    a = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(e * e).alias("mse"),
                   F.sum(e * e).alias("sse"), F.var_pop(actual).alias("vy"))
    middle = exact_quantiles(scored.select(F.abs(e).alias("x")), "x", [0.5])
    a = a.join(F.broadcast(middle), F.lit(True), "left").withColumn("medae", F.col("quants")[0])  # one row each
    return a.select("rows", "mae", "medae", F.sqrt("mse").alias("rmse"),
                    F.when(F.col("vy") > 0, 1 - F.col("sse") / (F.col("vy") * F.col("rows")))
                    .alias("r2"))
