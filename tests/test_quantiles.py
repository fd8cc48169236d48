"""Exact quantiles against Spark's ``percentile``, with ties, nulls and more
rows than the sketch tells apart."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.quantiles import ACCURACY, exact_quantiles, fitted_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def expected(df, by):
    cells = df.where("x IS NOT NULL AND NOT isnan(x)").groupBy(by).agg(F.percentile("x", F.array(*map(F.lit, PROBS))).alias("q"))
    return {r[by]: r["q"] for r in cells.collect()}


@pytest.mark.parametrize("rows", [7, 1000, 5 * ACCURACY])
def test_groups_equal_percentile(spark, rows):
    df = spark.range(rows).select(
        F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 10 < 8, "hot").otherwise("b").alias("g"),
        # a third of all values are one value, some are missing
        F.when(F.col("id") % 3 == 0, 5.0).when(F.col("id") % 11 == 0, None).when(F.col("id") % 13 == 0, float("nan"))
        .otherwise(F.exp(F.randn(1) * 3)).alias("x")).persist()
    got = {r["g"]: r["quants"] for r in exact_quantiles(df, "x", PROBS, "g").collect()}
    want = expected(df, "g")
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12)
    df.unpersist()


def test_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (4, None), (2, float("nan"))], "a int, b double")
    assert fitted_quantiles(df, ["a", "b"], [0.5]) == {"a": [2.0], "b": None}
    assert fitted_quantiles(df.where("a > 9"), ["a"], [0.5]) == {"a": None}
    assert exact_quantiles(df, "a", [0.5, 0.75]).first()["quants"] == [2.0, 3.0]
