"""Small hand-built frames pinning the semantics where a naive Spark
equivalent differs: exact quantiles, adjusted moments, population scaling,
constant columns, NaN as missing, Monday-first weekdays, right-closed bins,
sorted encoders, null handling in outlier steps and tie rules."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.operators import clean as C
from tessera.operators import metrics as M
from tessera.operators import profile as P


def test_quantiles_and_adjusted_moments(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, 7.5]], "x double")
    r = P.extended_stats(df).first()
    assert r["q1"] == pytest.approx(2.0)
    assert r["median"] == pytest.approx(3.0)
    assert r["std"] == pytest.approx(3.866523, abs=1e-6)
    assert r["skew"] == pytest.approx(0.688960, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(-1.851154, abs=1e-6)


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,), (float("nan"),)], "x double")
    r = P.column_summary(df).first()
    assert r["missing"] == 3 and r["present"] == 1 and r["unique"] == 1


def test_distinct_values_are_counted_apart_from_the_moments(spark):
    df = spark.createDataFrame([(0.0, 1, "a", None), (-0.0, 2, "A", None), (float("nan"), 2, "a ", None), (2.5, None, None, None)],
                               "x double, n int, s string, nothing string")
    summary = P.column_summary(df)
    assert [(r["column_name"], r["unique"]) for r in summary.collect()] == [("x", 2), ("n", 2), ("s", 3), ("nothing", 0)]
    # an expanded aggregation keeps every moment of every column for each distinct value
    assert "Expand" not in summary._jdf.queryExecution().toString()


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), (None,)], "c string")
    assert C.impute_mode(df, "c").where(F.col("c").isNull()).count() == 0
    assert P.most_frequent(df, "c") == "a"


def test_outlier_steps_and_null_rows(spark):
    # 0..12 have quartiles 3 and 9, so the fences lie at -6 and 18: 18 stays, 19 and -40 do not
    waits = [float(i) for i in range(13)]
    quartiles = spark.createDataFrame([(w, "k") for w in waits], "wait double, desk string")
    assert C.fit_fences(quartiles, "wait") == (-6.0, 18.0)
    table = spark.createDataFrame([(w, "k") for w in [*waits[:-2], 19.0, -40.0, None]], "wait double, desk string")
    low, high = C.fit_fences(table, "wait")
    capped = C.outlier_cap(table, "wait")
    assert capped.agg(F.min("wait"), F.max("wait")).first()[:] == (low, max(10.0, min(19.0, high)))
    assert capped.filter("wait IS NULL").count() == 1 and capped.filter("desk = 'k'").count() == 14
    assert C.outlier_remove(table, "wait").filter("wait IS NULL OR wait = -40").count() == 0


def test_label_codes_sorted_with_nan_text(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "id int, s string")
    codes = {r["id"]: r["s"] for r in C.encode_label(df, "s").collect()}
    assert codes == {1: 1, 2: 2, 3: 0}


def test_impute_mean_touches_one_column(spark):
    df = spark.createDataFrame([(1, 0.5, None), (2, None, 7), (3, 2.0, None), (4, float("nan"), 9)], "id int, load double, slot int")
    out = {r["id"]: (r["load"], r["slot"]) for r in C.impute_mean(df, "load").collect()}
    assert out == {1: (0.5, None), 2: (1.25, 7), 3: (2.0, None), 4: (1.25, 9)}


def test_empty_tables_have_no_issues(spark):
    df = spark.createDataFrame([], "id long, name string, x double")
    assert P.quality_issues(df).count() == 0
    assert [r["reason"] for r in P.detect_id_like(df).collect()] == ["name"]
    assert P.data_health_score(df).count() == 1


def test_threshold_grid_reaches_equal_scores(spark):
    assert 0.35 in M.THRESHOLD_GRID and 0.705 in M.THRESHOLD_GRID


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)], "label int, score double")
    r = M.binary_metrics(df).first()
    # pairs (pos, neg): (.9,.9) tie, (.9,.1) win, (.5,.9) loss, (.5,.1) win -> 2.5 / 4
    assert r["roc_auc"] == pytest.approx(0.625)


def test_average_precision_is_stepwise(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7)], "label int, score double")
    r = M.average_precision(df).first()
    assert r["average_precision"] == pytest.approx(0.5 * 1.0 + 0.5 * (2 / 3))


def test_roc_curve_area_matches_auc(spark):
    rows = [(i % 2, round((i * 37 % 101) / 101, 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    pts = sorted((r["fpr"], r["tpr"]) for r in M.roc_curve(df).collect())
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(M.binary_metrics(df).first()["roc_auc"], abs=1e-9)
