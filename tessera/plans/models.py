"""Model-family jobs: survival classifiers and sale-price regressors trained
on the earlier window and applied to the later one."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
    RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.functions.columns import col
from tessera.models import linear as L
from tessera.models import network
from tessera.models.design import (
    PRICE_LINEAR, SURVIVAL_NUMERIC, SURVIVAL_TEXT, Design, fit_design, fit_pipeline,
    price_windows, survival_windows)
from tessera.operators.knn import knn_join
from tessera.sources.workspace import ensure_checkpoint_dir

SEED = 42


def _terms(names: list[str], coef: np.ndarray, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("intercept", float(coef[0]))] +
                                 [(n, float(c)) for n, c in zip(names, coef[1:])],
                                 "term string, coefficient double")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of trivial models on the later window: the majority training
    class for survival (accuracy), the training mean for sale price (RMSE)."""
    tr, te = survival_windows(spark, data_dir)
    top = (tr.groupBy("survived").count().orderBy(F.col("count").desc(), F.col("survived"))
           .first()["survived"])
    acc = te.agg(F.avg((F.col("survived") == top).cast("double"))).first()[0]
    ptr, pte = price_windows(spark, data_dir)
    mean = ptr.agg(F.avg("sale_price")).first()[0]
    rmse = pte.agg(F.sqrt(F.avg((F.col("sale_price") - F.lit(mean)) ** 2))).first()[0]
    return spark.createDataFrame([("survived", float(top), "accuracy", acc),
                                  ("sale_price", float(mean), "rmse", rmse)],
                                 "target string, prediction double, metric string, value double")


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on numeric passenger features, as grouped
    aggregates (class priors, means, variances) and a scoring expression."""
    tr, te = survival_windows(spark, data_dir)
    d = fit_design(tr, SURVIVAL_NUMERIC)
    from pyspark.ml.feature import SQLTransformer
    sql = SQLTransformer(statement=d.statement())
    ftr, fte = sql.transform(tr), sql.transform(te)
    names = d.names()
    eps = 1e-9 * max(ftr.agg(*[F.var_pop(c) for c in names]).first())
    stats = ftr.groupBy("survived").agg(F.count(F.lit(1)).alias("n"),
                                        *[F.avg(c).alias(f"m_{c}") for c in names],
                                        *[F.var_pop(c).alias(f"v_{c}") for c in names]).collect()
    n = sum(r["n"] for r in stats)
    logp = {}
    for r in stats:
        lp = F.lit(math.log(r["n"] / n))
        for c in names:
            v = r[f"v_{c}"] + eps
            lp = lp - 0.5 * F.lit(math.log(2 * math.pi * v)) - (F.col(c) - F.lit(r[f"m_{c}"])) ** 2 / F.lit(2 * v)
        logp[r["survived"]] = lp
    l0, l1 = logp.get(0, F.lit(-math.inf)), logp.get(1, F.lit(-math.inf))
    p1 = 1 / (1 + F.exp(l0 - l1))
    return fte.select("passenger_id", p1.alias("p_1"),
                      F.when(l1 > l0, 1).otherwise(0).alias("prediction"))


def _zscored(tr: DataFrame, te: DataFrame, key: str, numeric: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    d = fit_design(tr, numeric, scale=True)
    from pyspark.ml.feature import SQLTransformer
    sql = SQLTransformer(statement=d.statement())
    return sql.transform(tr), sql.transform(te), d.names()


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest training passengers (z-scored numeric features, exact
    grid search): share surviving and majority prediction."""
    tr, te = survival_windows(spark, data_dir)
    ztr, zte, names = _zscored(tr, te, "passenger_id", SURVIVAL_NUMERIC)
    hits = knn_join(zte, ztr.withColumnRenamed("passenger_id", "__d"), "passenger_id", "__d",
                    names, 5, donor_cols=("survived",))
    return (hits.groupBy("passenger_id").agg(F.avg(F.col("survived").cast("double")).alias("p_1"))
            .select("passenger_id", "p_1", (F.col("p_1") > 0.5).cast("int").alias("prediction")))


def knn_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale price of the five nearest training sales (z-scored)."""
    tr, te = price_windows(spark, data_dir)
    ztr, zte, names = _zscored(tr, te, "home_id", PRICE_LINEAR)
    hits = knn_join(zte, ztr.withColumnRenamed("home_id", "__d"), "home_id", "__d", names, 5,
                    donor_cols=("sale_price",))
    return hits.groupBy("home_id").agg(F.avg("sale_price").alias("prediction"))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of sale price on four raw features (exact, one pass)."""
    tr, _ = price_windows(spark, data_dir)
    coef = L.ols(tr, [col(c) for c in PRICE_LINEAR], col("sale_price"))
    return _terms(PRICE_LINEAR, coef, spark)


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two least squares on living area and overall quality."""
    tr, _ = price_windows(spark, data_dir)
    a, q = col("living_area").cast("double"), col("overall_quality").cast("double")
    feats = [a, q, a * a, a * q, q * q]
    names = ["living_area", "overall_quality", "living_area^2", "living_area*overall_quality",
             "overall_quality^2"]
    return _terms(names, L.ols(tr, feats, col("sale_price")), spark)


def _z_price(spark, data_dir):
    tr, _ = price_windows(spark, data_dir)
    d = fit_design(tr, PRICE_LINEAR, scale=True)
    from pyspark.ml.feature import SQLTransformer
    return SQLTransformer(statement=d.statement()).transform(tr), [F.col(n) for n in d.names()]


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    z, feats = _z_price(spark, data_dir)
    return _terms(PRICE_LINEAR, L.ridge(z, feats, col("sale_price"), 1.0), spark)


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    z, feats = _z_price(spark, data_dir)
    return _terms(PRICE_LINEAR, L.elastic_net(z, feats, col("sale_price"), 1.0, 1.0), spark)


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    z, feats = _z_price(spark, data_dir)
    return _terms(PRICE_LINEAR, L.elastic_net(z, feats, col("sale_price"), 1.0, 0.5), spark)


def survival_linear_design(tr: DataFrame) -> Design:
    """z-scored numeric features plus an unscaled female flag."""
    female = "CASE WHEN lower(trim(sex)) IN ('female', 'f') THEN 1.0 ELSE 0.0 END"
    return fit_design(tr, SURVIVAL_NUMERIC, scale=True, derived={"female": female})


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression, C = 1: summed log-loss + 0.5 * |w|^2, which is
    Spark's mean log-loss with regParam = 1 / n."""
    tr, _ = survival_windows(spark, data_dir)
    d = survival_linear_design(tr)
    n = tr.count()
    lr = LogisticRegression(labelCol="survived", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12)
    m = fit_pipeline(d, lr, tr).stages[-1]
    coef = [m.intercept] + list(m.coefficients.toArray())
    return _terms(SURVIVAL_NUMERIC + ["female"], np.array(coef), spark)


def survival_classifiers() -> dict:
    """An untrained estimator for each tree family."""
    return {
        "decision_tree": DecisionTreeClassifier(labelCol="survived", seed=SEED, maxDepth=5),
        "random_forest": RandomForestClassifier(labelCol="survived", seed=SEED, numTrees=60,
                                                maxDepth=10, featureSubsetStrategy="sqrt"),
        "extra_trees": RandomForestClassifier(labelCol="survived", seed=SEED, numTrees=60,
                                              maxDepth=10, bootstrap=False,
                                              featureSubsetStrategy="sqrt", maxBins=8),
        "gradient_boosting": GBTClassifier(labelCol="survived", seed=SEED, maxIter=50,
                                           maxDepth=3, stepSize=0.1),
        "hist_gradient_boosting": GBTClassifier(labelCol="survived", seed=SEED, maxIter=40,
                                                maxDepth=5, stepSize=0.1, maxBins=255),
    }


def tree_design(tr: DataFrame) -> Design:
    return fit_design(tr, SURVIVAL_NUMERIC, SURVIVAL_TEXT)


def adaboost_scores(train: DataFrame, test: DataFrame, label: str, rounds: int = 20) -> DataFrame:
    """SAMME boosting of depth-1 trees with row weights; returns test rows
    with ``p_1``.  Weights live in a column that is checkpointed each round."""
    ensure_checkpoint_dir(train.sparkSession)
    cur = train.withColumn("__w", F.lit(1.0))
    alphas, models = [], []
    for _ in range(rounds):
        m = DecisionTreeClassifier(labelCol=label, weightCol="__w", maxDepth=1, seed=SEED).fit(cur)
        pred = m.transform(cur).withColumn("__miss", (F.col("prediction") != F.col(label)).cast("double"))
        r = pred.agg(F.sum(F.col("__w") * F.col("__miss")).alias("e"), F.sum("__w").alias("t")).first()
        err = r["e"] / r["t"]
        if err >= 0.5:
            break
        alpha = math.log((1 - max(err, 1e-10)) / max(err, 1e-10))
        alphas.append(alpha)
        models.append(m)
        if err <= 1e-10:
            break
        cur = (pred.withColumn("__w", F.col("__w") * F.exp(F.lit(alpha) * F.col("__miss")))
               .drop("prediction", "rawPrediction", "probability", "__miss").checkpoint())
    score = test.withColumn("__f", F.lit(0.0))
    for a, m in zip(alphas, models):
        score = (m.transform(score).withColumn("__f", F.col("__f") + F.lit(a) * (2 * F.col("prediction") - 1))
                 .drop("prediction", "rawPrediction", "probability"))
    total = sum(alphas) or 1.0
    return score.withColumn("p_1", 1 / (1 + F.exp(-2 * F.col("__f") / F.lit(total))))


def tree_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree families for survival, each trained on the earlier window and
    scored on the later one."""
    tr, te = survival_windows(spark, data_dir)
    d = tree_design(tr)
    parts = []
    for name, est in survival_classifiers().items():
        m = fit_pipeline(d, est, tr)
        s = m.transform(te).select("passenger_id", vector_to_array("probability")[1].alias("p_1"))
        parts.append(s.select(F.lit(name).alias("model"), "passenger_id", "p_1"))
    stages = d.stages()
    ftr = stages[1].transform(stages[0].transform(tr))
    fte = stages[1].transform(stages[0].transform(te))
    ada = adaboost_scores(ftr, fte, "survived").select(F.lit("adaboost").alias("model"),
                                                       "passenger_id", "p_1")
    parts.append(ada)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "passenger_id", "p_1", (F.col("p_1") >= 0.5).cast("int").alias("prediction"))


PRICE_TEXT = ["neighborhood", "zoning", "fireplace_quality", "sale_condition"]
PRICE_NUMERIC = ["lot_area", "living_area", "basement_area", "year_built", "year_remodeled",
                 "overall_quality", "overall_condition", "bedrooms", "full_baths", "garage_cars",
                 "garage_area", "pool_area"]
PRICE_DERIVED = {
    "lot_frontage": "try_cast(trim(lot_frontage) AS DOUBLE)",
    "sold_at__year": "year(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)))",
    "sold_at__month": "month(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)))",
    "sold_at__day": "day(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)))",
    "sold_at__dayofweek": "weekday(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)))",
    "sold_at__dayofyear": "dayofyear(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)))",
}


def price_design(tr: DataFrame) -> Design:
    """All house columns except id and target: numeric fills, text one-hot,
    lot frontage coerced to a number, sale date parts."""
    return fit_design(with_derived(tr), PRICE_NUMERIC + list(PRICE_DERIVED), PRICE_TEXT)


def with_derived(df: DataFrame) -> DataFrame:
    """Lot frontage as a number (text such as NA becomes null) and sale-date parts."""
    return df.withColumns({n: F.expr(e) for n, e in PRICE_DERIVED.items()})


def tree_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree families for sale price: earlier window trains, later one tests."""
    tr, te = price_windows(spark, data_dir)
    d = price_design(tr)
    tr, te = with_derived(tr), with_derived(te)
    fams = {"decision_tree": DecisionTreeRegressor(labelCol="sale_price", seed=SEED, maxDepth=8),
            "random_forest": RandomForestRegressor(labelCol="sale_price", seed=SEED, numTrees=60,
                                                   maxDepth=10, featureSubsetStrategy="onethird"),
            "gradient_boosting": GBTRegressor(labelCol="sale_price", seed=SEED, maxIter=60,
                                              maxDepth=4, stepSize=0.1)}
    parts = []
    for name, est in fams.items():
        m = fit_pipeline(d, est, tr)
        parts.append(m.transform(te).select(F.lit(name).alias("model"), "home_id",
                                            F.col("prediction").cast("double").alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rff_features(names: list[str], n_features: int, gamma: float, seed: int):
    """Random Fourier features approximating an RBF kernel exp(-gamma |x-y|^2)
    (Rahimi and Recht): sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma).  One
    Arrow-batched UDF turns the feature columns into an ML vector."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(len(names), n_features))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    @pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        x = np.stack(rows.to_numpy()).astype(float)
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    return array_to_vector(project(F.array(*[F.col(n).cast("double") for n in names])))


def svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF support-vector classifier: random Fourier features plus a linear
    SVM (C = 1), with Platt probabilities fitted on out-of-fold margins."""
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    tr, te = survival_windows(spark, data_dir)
    d = survival_linear_design(tr)
    sql = SQLTransformer(statement=d.statement())
    ftr, fte = sql.transform(tr), sql.transform(te)
    names = d.names()
    gamma = 1.0 / (len(names) * max(1e-12, float(np.mean(
        ftr.agg(*[F.var_pop(c) for c in names]).first()))))
    feats = rff_features(names, 300, gamma, SEED)
    ensure_checkpoint_dir(spark)
    xtr = ftr.select("passenger_id", "survived", feats.alias("features")).checkpoint()
    xte = fte.select("passenger_id", feats.alias("features"))
    n = xtr.count()
    svc = LinearSVC(labelCol="survived", regParam=1.0 / n, maxIter=60, tol=1e-5, standardization=False)
    # out-of-fold margins for the calibration fit
    folds = xtr.withColumn("fold", F.pmod(F.xxhash64(F.lit(SEED), "passenger_id"), F.lit(3)))
    oof = None
    for k in range(3):
        m = svc.fit(folds.where(F.col("fold") != k))
        part = m.transform(folds.where(F.col("fold") == k)).select(
            "survived", vector_to_array("rawPrediction")[1].alias("margin"))
        oof = part if oof is None else oof.unionByName(part)
    platt = LogisticRegression(labelCol="survived", featuresCol="m", regParam=0.0).fit(
        VectorAssembler(inputCols=["margin"], outputCol="m").transform(oof))
    a, b = float(platt.coefficients[0]), float(platt.intercept)
    full = svc.fit(xtr)
    scored = full.transform(xte).select("passenger_id", vector_to_array("rawPrediction")[1].alias("margin"))
    p1 = 1 / (1 + F.exp(-(F.lit(a) * F.col("margin") + F.lit(b))))
    return scored.select("passenger_id", p1.alias("p_1"), (p1 >= 0.5).cast("int").alias("prediction"))


#: Widths of the hidden layers for the six passenger features, and for a training set of fewer than SMALL_SET rows.
HIDDEN, HIDDEN_SMALL, SMALL_SET = (32, 16), (16, 8), 500


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network of ReLU layers with early stopping on a tenth of the training rows."""
    ensure_checkpoint_dir(spark)
    tr, te = survival_windows(spark, data_dir)
    d = survival_linear_design(tr)
    sql, x = d.stages()[0], F.array(*d.names())
    hidden = HIDDEN_SMALL if tr.count() < SMALL_SET else HIDDEN
    fitted = network.train(sql.transform(tr), "passenger_id", x, F.col("survived"), hidden, "log", penalty=1e-4, seed=SEED)
    s = sql.transform(te).select("passenger_id", network.predicted(fitted, x).alias("p_1"))
    return s.select("passenger_id", "p_1", (F.col("p_1") >= 0.5).cast("int").alias("prediction"))


def adaboost_regressor(train: DataFrame, test: DataFrame, label: str, rounds: int = 30, depth: int = 5) -> DataFrame:
    """Boosted trees for numbers: rows that a tree misses most weigh more in the
    next one, and the prediction is the median of the trees' by their weight.
    Returns ``test`` with ``prediction``."""
    cur, votes = train.withColumn("__w", F.lit(1.0)), []
    for _ in range(rounds):
        model = DecisionTreeRegressor(labelCol=label, weightCol="__w", maxDepth=depth, seed=SEED).fit(cur)
        missed = model.transform(cur).withColumn("__miss", F.abs(F.col("prediction") - F.col(label))).drop("prediction").checkpoint()
        most, total = missed.agg(F.max("__miss"), F.sum("__w")).first()
        if not most:  # a tree without errors decides alone
            votes = [(1.0, model)]
            break
        loss = missed.agg(F.sum(F.col("__w") * F.col("__miss") / F.lit(most))).first()[0] / total
        if loss >= 0.5:
            votes = votes or [(1.0, model)]
            break
        beta = loss / (1 - loss)
        votes.append((-math.log(beta), model))
        cur = missed.withColumn("__w", F.col("__w") * F.pow(F.lit(beta), 1 - F.col("__miss") / F.lit(most)) / F.lit(total)).drop("__miss")
    scored = test
    for i, (_, model) in enumerate(votes):
        scored = model.transform(scored).withColumnRenamed("prediction", f"__p{i}")
    names = [f"__p{i}" for i in range(len(votes))]
    ordered = F.array_sort(F.array(*[F.struct(F.col(n).alias("p"), F.lit(w).alias("w")) for n, (w, _) in zip(names, votes)]))
    half = sum(w for w, _ in votes) / 2
    median = F.aggregate(ordered, F.struct(F.lit(0.0).alias("seen"), F.lit(None).cast("double").alias("p")), lambda done, vote: F.struct(
        (done["seen"] + vote["w"]).alias("seen"), F.coalesce(done["p"], F.when(done["seen"] + vote["w"] >= half, vote["p"])).alias("p")))
    return scored.withColumn("prediction", median["p"]).drop(*names)


def more_price_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further families for sale price, fitted beside each other: trees without
    bootstrap on few thresholds, boosting on fine ones, boosting by row weight,
    a support-vector regression on random Fourier features of an RBF kernel, and
    a network.  The last two learn the z-scored price."""
    ensure_checkpoint_dir(spark)
    tr, te = price_windows(spark, data_dir)
    tr, te = with_derived(tr).checkpoint(), with_derived(te).checkpoint()
    plain = price_design(tr)
    scaled = fit_design(tr, PRICE_NUMERIC + list(PRICE_DERIVED), PRICE_TEXT, scale=True)
    sql, assembler = plain.stages()
    ftr, fte = (assembler.transform(sql.transform(rows)).select("home_id", "sale_price", "features").checkpoint() for rows in (tr, te))
    ztr, zte = (scaled.stages()[0].transform(rows) for rows in (tr, te))
    mean, spread = ftr.agg(F.avg("sale_price"), F.stddev_pop("sale_price")).first()
    price = (F.col("sale_price") - F.lit(mean)) / F.lit(spread or 1.0)
    names = scaled.names()
    variance = ztr.agg(sum(F.var_pop(n) for n in names)).first()[0]

    def trees(estimator) -> DataFrame:
        return estimator.fit(ftr).transform(fte)

    def learned(x: F.Column, hidden: tuple[int, ...], loss: str, penalty: float, held_back: float) -> DataFrame:
        fitted = network.train(ztr, "home_id", x, price, hidden, loss, penalty, held_back, seed=SEED)
        return zte.withColumn("prediction", network.predicted(fitted, x) * (spread or 1.0) + mean)

    kernel = vector_to_array(rff_features(names, 300, 1 / max(variance, 1e-12), SEED))
    families = {
        "extra_trees": (trees, RandomForestRegressor(labelCol="sale_price", seed=SEED, numTrees=60, maxDepth=10, bootstrap=False,
                                                     featureSubsetStrategy="onethird", maxBins=8)),
        "hist_gradient_boosting": (trees, GBTRegressor(labelCol="sale_price", seed=SEED, maxIter=40, maxDepth=5, stepSize=0.1, maxBins=255)),
        "adaboost": (adaboost_regressor, ftr, fte, "sale_price"),
        "svm": (learned, kernel, (), "tube", 1.0, 0.0),
        "mlp": (learned, F.array(*names), (64, 32), "square", 1e-4, 0.1),
    }
    with ThreadPoolExecutor(len(families)) as pool:
        scored = list(pool.map(lambda task: task[0](*task[1:]), families.values()))
    parts = [s.select(F.lit(name).alias("model"), "home_id", "prediction") for name, s in zip(families, scored)]
    return reduce(DataFrame.unionByName, parts)
