"""Clustering: standardisation, centroids, quality measures, assignment of
new rows, k-means, density clustering and principal components.

Per-cluster statistics (k rows) are the only things collected to the Spark
driver; per-row work is a projection against those literals or a grid join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import col, value
from tessera.functions.ranking import global_row_number
from tessera.operators.profile import medians


def fit_zscore(df: DataFrame, feats: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per feature (std 0 taken as 1)."""
    r = df.agg(*[F.avg(value(df, c).cast("double")).alias(f"m{i}") for i, c in enumerate(feats)],
               *[F.stddev_pop(value(df, c).cast("double")).alias(f"s{i}")
                 for i, c in enumerate(feats)]).first()
    return {c: (r[f"m{i}"], r[f"s{i}"] if r[f"s{i}"] else 1.0) for i, c in enumerate(feats)}


def zscore_columns(params: dict[str, tuple[float, float]], fill: dict[str, float] | None = None,
                   prefix: str = "z_") -> list[Column]:
    """z-score expressions (optionally filling missing values first)."""
    out = []
    for c, (m, s) in params.items():
        x = F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))
        if fill is not None:
            x = F.coalesce(x, F.lit(fill[c]))
        out.append(((x - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}"))
    return out


def complete_rows(df: DataFrame, feats: list[str]) -> DataFrame:
    """Distinct rows with every feature present."""
    rows = df.dropDuplicates()
    cond = F.lit(True)
    for c in feats:
        cond = cond & value(rows, c).isNotNull()
    return rows.where(cond)


def centroid_table(zdf: DataFrame, label: str, zcols: list[str]) -> list[tuple]:
    """(label, count, mean vector) per cluster, collected (k rows)."""
    rows = zdf.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in zcols])
    return sorted([(r[label], r["n"], [r[c] for c in zcols]) for r in rows.collect()],
                  key=lambda t: t[0])


def sq_dist_to(zcols: list[str], centre: list[float]) -> Column:
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, centre))


def nearest_centre(zcols: list[str], centres: list[tuple]) -> tuple[Column, Column]:
    """(label, distance) of the nearest listed centre, ties to the lower label;
    a pure projection over k literal centres."""
    cands = F.array(*[F.struct(sq_dist_to(zcols, v).alias("d2"), F.lit(lab).alias("label"))
                      for lab, _, v in centres])
    best = F.array_min(cands)
    return best["label"], F.sqrt(best["d2"])


def cluster_quality(zdf: DataFrame, label: str, zcols: list[str], noise_label=None) -> dict:
    """rows, clusters, noise points, inertia, Davies-Bouldin and
    Calinski-Harabasz (both None unless k >= 2 and n > k); noise excluded."""
    noise = 0
    rows = zdf
    if noise_label is not None:
        noise = rows.where(F.col(label) == noise_label).count()
        rows = rows.where(F.col(label) != noise_label)
    cents = centroid_table(rows, label, zcols)
    k = len(cents)
    n = sum(c[1] for c in cents)
    if k == 0:
        return {"rows": 0, "clusters": 0, "noise_points": noise, "inertia": None,
                "davies_bouldin": None, "calinski_harabasz": None}
    d2 = F.coalesce(*[F.when(F.col(label) == F.lit(lab), sq_dist_to(zcols, v)) for lab, _, v in cents])
    per = {r[label]: (r["sse"], r["md"]) for r in rows.groupBy(label).agg(
        F.sum(d2).alias("sse"), F.avg(F.sqrt(d2)).alias("md")).collect()}
    inertia = float(sum(v[0] for v in per.values()))
    db = ch = None
    if k >= 2 and n > k:
        c = np.array([v for _, _, v in cents])
        s = np.array([per[lab][1] for lab, _, _ in cents])
        ratios = []
        for i in range(k):
            best = 0.0
            for j in range(k):
                if i != j:
                    dist = float(np.linalg.norm(c[i] - c[j]))
                    best = max(best, (s[i] + s[j]) / dist if dist > 0 else math.inf)
            ratios.append(best)
        db = float(np.mean(ratios))
        counts = np.array([cn for _, cn, _ in cents], dtype=float)
        grand = (counts[:, None] * c).sum(axis=0) / n
        between = float((counts * ((c - grand) ** 2).sum(axis=1)).sum())
        ch = (between / (k - 1)) / (inertia / (n - k)) if inertia > 0 else math.inf
    return {"rows": n, "clusters": k, "noise_points": noise, "inertia": inertia,
            "davies_bouldin": db, "calinski_harabasz": ch}


def silhouette(zdf: DataFrame, label: str, zcols: list[str], key: str,
               reference_per_cluster: int = 4000, seed: int = 42) -> tuple[float, float]:
    """(silhouette, silhouette_sq) over every row.

    The squared-distance version is exact at linear cost from per-cluster
    sums.  The Euclidean version compares every row with a reference set per
    cluster: the whole cluster when it has at most ``reference_per_cluster``
    rows (exact), else that many rows picked by seeded hash, whose mean
    distance estimates the cluster mean within well under 0.01.
    """
    stats = {r[label]: r for r in zdf.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s_{c}") for c in zcols],
        F.sum(sum(F.col(c) ** 2 for c in zcols)).alias("ss")).collect()}
    ranked = global_row_number(zdf.select(label, key, *zcols).withColumn(
        "h", F.xxhash64(F.lit(seed), col(key))), [F.col("h"), col(key)], "r", partition_by=[label])
    refs = ranked.where(F.col("r") <= reference_per_cluster).select(label, key, *zcols).collect()
    labels = sorted(stats)
    ref = {lab: (np.array([[r[c] for c in zcols] for r in refs if r[label] == lab]),
                 np.array([r[key] for r in refs if r[label] == lab])) for lab in labels}
    sums = {lab: (stats[lab]["n"], np.array([stats[lab][f"s_{c}"] for c in zcols]), stats[lab]["ss"])
            for lab in labels}

    def scores(x, own, keys):
        m = len(x)
        mean_d = np.full((m, len(labels)), np.nan)
        mean_d2 = np.full((m, len(labels)), np.nan)
        for j, lab in enumerate(labels):
            pts, pkeys = ref[lab]
            d2 = ((x ** 2).sum(axis=1)[:, None] + (pts ** 2).sum(axis=1)[None, :] - 2 * x @ pts.T)
            d = np.sqrt(np.clip(d2, 0.0, None))
            same = (own == lab)[:, None] & (keys[:, None] == pkeys[None, :])
            cnt = len(pts) - same.sum(axis=1)
            with np.errstate(invalid="ignore", divide="ignore"):
                mean_d[:, j] = np.where(same, 0.0, d).sum(axis=1) / cnt
            n, s_, ss = sums[lab]
            sq = (x ** 2).sum(axis=1) - 2 * x @ s_ / n + ss / n
            mean_d2[:, j] = np.where(own == lab, sq * n / max(n - 1, 1), sq)
        idx = np.array([labels.index(o) for o in own])
        alone = np.array([sums[o][0] <= 1 for o in own])
        out = []
        for arr in (mean_d, mean_d2):
            a = arr[np.arange(m), idx]
            other = arr.copy()
            other[np.arange(m), idx] = np.inf
            b = other.min(axis=1) if len(labels) > 1 else np.full(m, np.nan)
            den = np.maximum(a, b)
            with np.errstate(invalid="ignore", divide="ignore"):
                sil = np.where((den > 0) & np.isfinite(b), (b - a) / den, 0.0)
            out.append(np.where(alone, 0.0, sil))
        return out

    def per_partition(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 1000):
                part = pdf.iloc[start:start + 1000]
                s1, s2 = scores(part[zcols].to_numpy(dtype=float), part[label].to_numpy(),
                                part[key].to_numpy())
                yield pd.DataFrame({"s": s1, "s2": s2})

    res = zdf.select(label, key, *zcols).mapInPandas(per_partition, "s double, s2 double")
    r = res.agg(F.avg("s"), F.avg("s2")).first()
    return float(r[0]), float(r[1])


def profile_means(df: DataFrame, label: str, feats: list[str]) -> DataFrame:
    """Rows and mean raw feature per cluster."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.avg(value(df, c).cast("double")).alias(c) for c in feats])


def fill_medians(df: DataFrame, feats: list[str]) -> dict[str, float]:
    return medians(df, feats)
