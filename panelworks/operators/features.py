"""Area features of the snapshot year: standardisation, median imputation and PCA.

Means, standard deviations and the covariance matrix are one-row aggregates, so
only p + p^2 numbers reach the driver; the 8 x 8 eigenproblem is solved there.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import log1p_nonneg
from ..functions.scan import exact_medians
from ..settings import PCA_COMPONENTS, SNAPSHOT_YEAR
from .panel import clean_panel, with_shares

log = logging.getLogger(__name__)

FEATURES = ("alice_pct", "poverty_pct", "above_alice_pct", "gap_pct", "threshold_under_65",
            "threshold_65_plus", "log_households", "log_alice_households")


def snapshot_features(raw: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """One row per clean-panel area of ``year`` with the eight clustering features."""
    df = with_shares(clean_panel(raw.where(F.col("year") == year),
                                 ["state", "county", "poverty_households", "above_alice_households",
                                  "threshold_under_65", "threshold_65_plus"]))
    return df.select("fips", "year", "county", "state", "alice_pct", "poverty_pct", "above_alice_pct",
                     "gap_pct", "threshold_under_65", "threshold_65_plus",
                     log1p_nonneg("households").alias("log_households"),
                     log1p_nonneg("alice_households").alias("log_alice_households"))


def moments(df: DataFrame, columns: tuple[str, ...] | list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column over its non-null values (one pass)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m{len(aggs)}"), F.stddev_pop(c).alias(f"s{len(aggs)}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        out[c] = (row[2 * i], row[2 * i + 1])
    return out


def standardize(c: str, stats: tuple[float | None, float | None]) -> Column:
    """(x - mean) / std; 0 for every non-null row when the std is 0 or undefined."""
    mean, std = stats
    x = F.col(c)
    if mean is None or std is None or std == 0 or np.isnan(std):
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def standardized_features(feats: DataFrame) -> DataFrame:
    stats = moments(feats, FEATURES)
    return feats.select("fips", *[standardize(c, stats[c]).alias(f"z_{c}") for c in FEATURES])


def complete_rows(feats: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return feats.where(cond)


def standardized_matrix(feats: DataFrame) -> DataFrame:
    """Complete rows, each feature standardised over them, as ``fips`` + ``z`` array."""
    rows = complete_rows(feats)
    stats = moments(rows, FEATURES)
    return rows.select("fips", "county", "state",
                       F.array(*[standardize(c, stats[c]) for c in FEATURES]).alias("z"))


def rows_left_out(feats: DataFrame) -> int:
    """Rows of the snapshot dropped from PCA / clustering for a null or undefined feature."""
    return feats.count() - complete_rows(feats).count()


def covariance(z: DataFrame, p: int = len(FEATURES)) -> tuple[int, np.ndarray]:
    """Population covariance of the standardised columns (their means are 0)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col("z")[i] * F.col("z")[j]).alias(f"c{i}_{j}"))
    row = z.agg(*aggs).first()
    n = int(row["n"])
    cov = np.zeros((p, p))
    if n == 0:
        return 0, cov
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"]) / n
    return n, cov


def principal_components(z: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues descending, unit eigenvectors as columns), each vector's
    largest-magnitude entry made positive."""
    _, cov = covariance(z)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[k, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def pca_loadings(feats: DataFrame, components: int = PCA_COMPONENTS) -> DataFrame:
    left = rows_left_out(feats)
    if left:
        log.warning("PCA leaves out %d rows with a null or undefined feature", left)
    vals, vecs = principal_components(standardized_matrix(feats))
    rows = [(f, j + 1, float(vecs[i, j])) for j in range(min(components, len(FEATURES)))
            for i, f in enumerate(FEATURES)]
    return feats.sparkSession.createDataFrame(rows, "feature string, component int, loading double")


def pca_variance(feats: DataFrame, components: int = PCA_COMPONENTS) -> DataFrame:
    vals, _ = principal_components(standardized_matrix(feats))
    total = float(np.sum(vals))
    rows = [(j + 1, float(vals[j] / total) if total > 0 else None)
            for j in range(min(components, len(FEATURES)))]
    return feats.sparkSession.createDataFrame(rows, "component int, explained_variance_ratio double")


IMPUTE_COLUMNS = ("households", "threshold_under_65", "threshold_65_plus")


def impute_median(raw: DataFrame, columns: tuple[str, ...] = IMPUTE_COLUMNS) -> DataFrame:
    """Clean panel (all years) with nulls replaced by the column median, then 0."""
    panel = clean_panel(raw, ["threshold_under_65", "threshold_65_plus"])
    fills = exact_medians(panel, columns)
    return panel.select("fips", "year", *[
        F.coalesce(F.col(c).cast("double"), F.lit(fills[c] if fills[c] is not None else 0.0)).alias(c)
        for c in columns])


def davies_bouldin(z: DataFrame, label_col: str) -> tuple[int, int, float | None]:
    """Davies-Bouldin index of a labelling of standardised rows (``z`` array column).

    Centroids per label (one aggregate), mean distance of rows to their centroid
    (a second aggregate after joining the bounded centroid table), then the
    label-pair maximum on the driver over the labels.
    """
    p = len(FEATURES)
    cent = z.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"),
                                    *[F.avg(F.col("z")[i]).alias(f"c{i}") for i in range(p)])
    centroid = F.array(*[F.col(f"c{i}") for i in range(p)])
    dist = F.sqrt(F.aggregate(F.zip_with("z", "_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    spread = (z.join(cent.select(label_col, centroid.alias("_c")), on=label_col)
              .groupBy(label_col).agg(F.avg(dist).alias("s"), F.count(F.lit(1)).alias("n")))
    c_rows = {r[label_col]: np.array([r[f"c{i}"] for i in range(p)]) for r in cent.collect()}
    s_rows = spread.collect()
    labels = [r[label_col] for r in s_rows]
    n_rows = int(sum(r["n"] for r in s_rows))
    if len(labels) < 2:
        return n_rows, len(labels), None
    s = np.array([r["s"] for r in s_rows])
    c = np.stack([c_rows[lab] for lab in labels])
    d = np.sqrt(((c[:, None, :] - c[None, :, :]) ** 2).sum(-1))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(d > 0, (s[:, None] + s[None, :]) / d, 0.0)
    np.fill_diagonal(r, -np.inf)
    return n_rows, len(labels), float(np.mean(r.max(axis=1)))


def davies_bouldin_by_state(feats: DataFrame) -> DataFrame:
    z = standardized_matrix(feats)
    rows, labels, db = davies_bouldin(z, "state")
    return feats.sparkSession.createDataFrame([(rows, labels, db)],
                                              "rows bigint, labels int, davies_bouldin double")
