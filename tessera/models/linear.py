"""Linear models from sufficient statistics.

One Spark aggregation gives n, the feature sums, X'X and X'y (d^2 + d
numbers, whatever the row count); ordinary least squares and ridge then
solve a d x d system, and lasso / elastic net run coordinate descent on the
same Gram matrix, on the Spark driver.  The fit is exact and costs one scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, features: list[Column], target: Column):
    """(n, feature means, target mean, centred X'X, centred X'y) over rows
    with every value present, from Spark's numerically stable covariance
    aggregates (no raw sums of squares)."""
    x = [f.cast("double") for f in features]
    y = target.cast("double")
    ok = y.isNotNull()
    for f in x:
        ok = ok & f.isNotNull()
    rows = df.where(ok).select(*[f.alias(f"x{i}") for i, f in enumerate(x)], y.alias("y"))
    d = len(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my")]
    aggs += [F.avg(f"x{i}").alias(f"m{i}") for i in range(d)]
    for i in range(d):
        aggs.append(F.covar_pop(f"x{i}", "y").alias(f"c{i}"))
        for j in range(i, d):
            aggs.append(F.covar_pop(f"x{i}", f"x{j}").alias(f"v{i}_{j}"))
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    xx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            xx[i, j] = xx[j, i] = n * (r[f"v{i}_{j}"] or 0.0)
    xy = np.array([n * (r[f"c{i}"] or 0.0) for i in range(d)])
    mx = np.array([r[f"m{i}"] for i in range(d)], dtype=float)
    return n, mx, float(r["my"]), xx, xy


def ols(df: DataFrame, features: list[Column], target: Column) -> np.ndarray:
    """[intercept, coefficients] minimising the sum of squared residuals."""
    _, mx, my, xx, xy = moments(df, features, target)
    w = np.linalg.lstsq(xx, xy, rcond=None)[0]
    return np.concatenate([[my - mx @ w], w])


def ridge(df: DataFrame, features: list[Column], target: Column, alpha: float) -> np.ndarray:
    """[intercept, coefficients] minimising SSR + alpha * sum(coef^2), the
    intercept unpenalised."""
    _, mx, my, xx, xy = moments(df, features, target)
    w = np.linalg.solve(xx + alpha * np.eye(len(xy)), xy)
    return np.concatenate([[my - mx @ w], w])


def elastic_net(df: DataFrame, features: list[Column], target: Column, alpha: float,
                l1_ratio: float, tol: float = 1e-12, max_iter: int = 100_000) -> np.ndarray:
    """[intercept, coefficients] minimising
    (1/2n) SSR + alpha*l1_ratio*|coef|_1 + 0.5*alpha*(1-l1_ratio)*|coef|^2,
    intercept unpenalised, by coordinate descent on the centred Gram matrix."""
    n, mx, my, xx, xy = moments(df, features, target)
    d = len(xy)
    w = np.zeros(d)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(d):
            if xx[j, j] == 0:
                continue
            rho = (xy[j] - xx[j] @ w + xx[j, j] * w[j]) / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (xx[j, j] / n + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol * max(1.0, np.abs(w).max()):
            break
    return np.concatenate([[my - mx @ w], w])
