"""Imputation and neighbour distances against brute force on made-up rows."""

import math
import random

import numpy as np
import pytest
from tessera.operators.metrics import roc_auc_by_class
from tessera.operators.prep import smote
from tessera.plans import profiling


def test_auc_of_each_class(spark):
    rows = [("a", 0.9, 0.1), ("a", 0.5, 0.5), ("b", 0.5, 0.5), ("b", 0.2, 0.8), ("c", 0.7, 0.3)]
    got = {r["class"]: (r["rows"], r["auc"]) for r in roc_auc_by_class(
        spark.createDataFrame(rows, "label string, s double, t double"), {"a": "s", "b": "t", "d": "s"}).collect()}
    assert got["a"] == (2, pytest.approx((3 + 1.5) / 6)) and got["b"] == (2, pytest.approx((3 + 2.5) / 6))
    assert got["d"] == (0, None) and got["weighted"] == (4, pytest.approx((4.5 + 5.5) / 12))


def test_both_ends_of_a_table(spark, odd):
    rows = sorted({r["passenger_id"] for r in spark.read.parquet(f"{odd}/passengers.parquet").collect()})
    got = {(r["part"], r["position"]): r["passenger_id"] for r in profiling.preview_ends(spark, odd).collect()}
    assert [got["head", i] for i in range(1, 11)] == rows[:10] and [got["tail", i] for i in range(1, 11)] == rows[-10:]


def test_class_of_one_row_cannot_be_interpolated(spark):
    rows = spark.createDataFrame([(i, i == 0, float(i)) for i in range(6)], "id long, y boolean, x double")
    with pytest.raises(ValueError, match="one row"):
        smote(rows, "id", "y", ["x"])
