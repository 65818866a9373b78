"""Model operators against independent NumPy computations on small inputs."""

from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pytest

from panelworks import reference_sql
from panelworks.operators import features as FE
from panelworks.plans import queries as Q

from .oracle import duckdb_result

FEATS = ["alice_pct", "poverty_pct", "above_alice_pct", "gap_pct", "threshold_under_65", "threshold_65_plus",
         "log_households", "log_alice_households"]


def snapshot_matrix(folder):
    clean = duckdb_result(folder, reference_sql.load("prepared_panel").replace("\n", " "))
    s = clean[clean["year"] == 2023].copy()
    for c in FEATS[:6] + ["households", "alice_households"]:
        s[c] = s[c].astype("float64")
    s["log_households"] = np.where(s["households"] >= 0, np.log1p(s["households"].clip(lower=0)), np.nan)
    s["log_alice_households"] = np.where(s["alice_households"] >= 0,
                                         np.log1p(s["alice_households"].clip(lower=0)), np.nan)
    s = s.dropna(subset=FEATS)
    x = s[FEATS].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    return s, z


def test_pca_matches_numpy(spark, sf001):
    _, z = snapshot_matrix(sf001)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    got = Q.pca_loadings(spark, sf001).toPandas()
    for j in range(3):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        g = got[got["component"] == j + 1].set_index("feature").loc[FEATS, "loading"].to_numpy()
        assert np.allclose(g, v, atol=1e-8)
    ratios = Q.pca_variance(spark, sf001).toPandas().sort_values("component")["explained_variance_ratio"]
    assert np.allclose(ratios.to_numpy(), vals[:3] / vals.sum(), atol=1e-10)


def test_davies_bouldin_by_state_matches_numpy(spark, sf001):
    s, z = snapshot_matrix(sf001)
    labels = s["state"].to_numpy()
    names = sorted(set(labels))
    c = np.stack([z[labels == n].mean(0) for n in names])
    sp = np.array([np.linalg.norm(z[labels == n] - c[i], axis=1).mean() for i, n in enumerate(names)])
    d = np.linalg.norm(c[:, None] - c[None], axis=2)
    r = np.where(d > 0, (sp[:, None] + sp[None]) / np.where(d > 0, d, 1), 0.0)
    np.fill_diagonal(r, -np.inf)
    got = Q.davies_bouldin_by_state(spark, sf001).first()
    assert got["rows"] == len(z) and got["labels"] == len(names)
    assert got["davies_bouldin"] == pytest.approx(float(r.max(1).mean()), rel=1e-9)


def naive_ward(points, k):
    clusters = [[i] for i in range(len(points))]
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                pa, pb = points[clusters[a]], points[clusters[b]]
                na, nb = len(pa), len(pb)
                cost = na * nb / (na + nb) * np.sum((pa.mean(0) - pb.mean(0)) ** 2)
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        clusters[a] += clusters[b]
        del clusters[b]
    return sorted(sorted(c) for c in clusters)


def lowess_oracle(x, y, frac=0.8, it=3):
    """Straight weighted least squares at each point (independent of the library code)."""
    n = len(x)
    k = int(frac * n + 1e-10)
    robust = np.ones(n)
    fit = y.copy()
    for r in range(it + 1):
        for i in range(n):
            dist = np.abs(x - x[i])
            nbr = np.argsort(dist, kind="stable")[:k]
            h = dist[nbr].max()
            w = np.zeros(n)
            w[nbr] = (1 - np.clip(dist[nbr] / h, 0, 1) ** 3) ** 3 if h > 0 else 1.0
            w *= robust
            if np.count_nonzero(w) <= 1:
                fit[i] = y[i]
                continue
            a = np.column_stack([np.ones(n), x - x[i]])
            sw = np.sqrt(w)
            coef, *_ = np.linalg.lstsq(a * sw[:, None], y * sw, rcond=None)
            fit[i] = coef[0]
        if r < it:
            res = np.abs(y - fit)
            s = 6 * np.median(res)
            robust = (res <= 0).astype(float) if s <= 0 else (1 - np.clip(res / s, 0, 1) ** 2) ** 2
    return fit


def precise_smooth(years, values):
    """The same fit for one series, in decimals of 50 digits."""
    with localcontext() as context:
        context.prec = 50
        x, y = [Decimal(int(v)) for v in years], [Decimal(float(v)) for v in values]
        factor, fit = [Decimal(1)] * 5, []
        for _ in range(4):
            fit = []
            for at, own in zip(x, y):
                far = sorted(abs(v - at) for v in x)[3]
                w = [max(1 - (abs(v - at) / far) ** 3, Decimal(0)) ** 3 * f for v, f in zip(x, factor)]
                if sum(v > 0 for v in w) < 2:
                    fit.append(own)
                    continue
                mx, my = (sum(a * b for a, b in zip(w, side)) / sum(w) for side in (x, y))
                slope = sum(a * (b - mx) * (c - my) for a, b, c in zip(w, x, y)) / sum(a * (b - mx) ** 2 for a, b in zip(w, x))
                fit.append(my + slope * (at - mx))
            off = [r if r >= Decimal("1e-12") else Decimal(0) for r in (abs(a - b) for a, b in zip(y, fit))]
            reach = 6 * sorted(off)[2]
            factor = [max(1 - (r / reach) ** 2, Decimal(0)) ** 2 if reach else Decimal(r == 0) for r in off]
        return [float(v) for v in fit]


def test_cluster_features_are_spread_over_tasks(spark, sf001):
    assert Q._matrix(spark, sf001).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
