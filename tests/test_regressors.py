"""Price regressors: made-up rows for boosting, the sample table for all."""

import random

from pyspark.ml.linalg import Vectors

from tessera.models.design import price_windows
from tessera.plans import models


def test_boosting_by_weight(spark):
    rng = random.Random(2)
    points = [(rng.uniform(0, 6), rng.uniform(0, 6)) for _ in range(300)]
    rows = spark.createDataFrame([(Vectors.dense(x), x[0] * x[1] + rng.gauss(0, 0.3)) for x in points], ["features", "y"])

    def missed(scored):
        return scored.selectExpr("avg(abs(prediction - y))").first()[0]

    few, many = (missed(models.adaboost_regressor(rows, rows, "y", rounds, 3)) for rounds in (1, 15))
    assert many < 0.8 * few
    steps = spark.createDataFrame([(Vectors.dense([float(i)]), float(i > 2)) for i in range(6)], ["features", "y"])
    assert missed(models.adaboost_regressor(steps, steps, "y")) == 0


def test_every_family_predicts_later_sales(spark, sf001):
    _, test = price_windows(spark, sf001)
    truth = test.select("home_id", "sale_price").toPandas()
    found = models.more_price_regressors(spark, sf001).toPandas()
    assert set(found.model) == {"extra_trees", "hist_gradient_boosting", "adaboost", "svm", "mlp"}
    for family, own in found.groupby("model"):
        both = own.merge(truth, on="home_id")
        assert len(own) == len(both) == len(truth)
        r2 = 1 - ((both.prediction - both.sale_price) ** 2).sum() / ((both.sale_price - both.sale_price.mean()) ** 2).sum()
        assert r2 >= (0.5 if family in ("extra_trees", "hist_gradient_boosting") else 0.4), family
