"""Whitening of embeddings: principal components scaled to unit variance.

Tasks add up sums and the covariance; the driver gets one matrix. Its eigenvectors are
found in 32-bit floats, which is fast, and then corrected by matrix multiplications in
64-bit floats (the iteration of Ogita and Aishima), which doubles the right digits each
time. Directions whose eigenvalues are too close to tell apart are solved among
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import added_up, stored
from panelworks.llm.vectors import matrix, whole_vectors

ROUNDS = 12
#: Eigenvalues below this share of the trace are rounding errors of 0.
NOTHING = 1e-13


def _close_groups(values: np.ndarray, apart: float) -> list[np.ndarray]:
    """Places of falling ``values`` in runs whose neighbours differ by no more than ``apart``."""
    return [g for g in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > apart) + 1) if len(g) > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors, one a column.

    The largest entry of each vector is positive.
    """
    def rotated(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How far ``x`` is from orthonormal, the matrix in its directions, and the eigenvalues by both."""
        off, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        return off, (s + s.T) / 2, np.diag(s) / (1 - np.diag(off))

    scale = float(np.abs(a).max(initial=0)) or 1.0
    x = np.linalg.eigh((a / scale).astype(np.float32))[1][:, ::-1].astype(float)
    size, before = np.linalg.norm(a), np.inf
    for _ in range(ROUNDS):
        off, s, values = rotated(x)
        order = np.argsort(-values, kind="stable")
        x, values, off, s = x[:, order], values[order], off[np.ix_(order, order)], s[np.ix_(order, order)]
        apart = 2 * (np.linalg.norm(s - np.diag(values)) + size * np.linalg.norm(off))
        groups = _close_groups(values, apart)
        for g in groups:
            x[:, g] = x[:, g] @ np.linalg.eigh(s[np.ix_(g, g)])[1][:, ::-1]
        if groups:
            off, s, values = rotated(x)
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= apart
        change = np.where(near, off / 2, (s + values[None, :] * off) / np.where(near, 1, gap))
        x = x + x @ change
        now = np.abs(change).max(initial=0)
        if now >= before / 2 or now < 1e-16:
            break
        before = now
    x = x @ (1.5 * np.eye(len(a)) - x.T @ x / 2)  # what is left of angles other than right ones
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.linalg.norm(x[:, order], axis=0)
    return values[order], x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1.0, 1.0)


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of ``(n * x - sums) ** 2`` of each row; None where it needs over 63 bits."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * x.shape[1] < 2**63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def whitened(table: DataFrame, components: int = 4) -> DataFrame:
    """The first principal components of ``table(vec_id, embedding, ...)``, scaled to unit variance.

    Vectors are taken as whole numbers ``x``, 256 to 1. Means and covariance are those of
    all distinct ``x``, so copies don't weigh. Returns for each row and component, from 1 on:
    ``n`` (distinct vectors), ``deviation`` (sum over dimensions of ``(n * x - sum) ** 2``;
    null over 63 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).

    Rows are left out as ``whole_vectors`` says; repeated rows and null ids are treated like
    others. There are no more components than dimensions. A direction without variance has
    a null ``whitened``; it isn't part of ``identity_error``, which is null without any other.
    """
    rows = stored(whole_vectors(table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")), "vectors")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")

    def sums(part) -> DataFrame:
        """What ``part`` gives for the vectors of a batch, added up by each task."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    found = part(matrix(batch["x"]))
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])
        return fit.mapInArrow(add, "sums binary")

    counted = added_up(sums(lambda x: np.append(x.sum(axis=0), len(x))), np.int64)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if counted is None:
        return table.sparkSession.createDataFrame([], schema)
    total, n = counted[:-1], int(counted[-1])
    mean, d = total / n, len(total)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    covariance = added_up(sums(products)).reshape(d, d) / n
    values, directions = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    values, directions = values[:components], directions[:, :components]
    real = values > NOTHING * trace
    scaled = directions[:, real] / np.sqrt(values[real])

    def spread(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return w.T @ w

    error = float(np.abs(added_up(sums(spread)).reshape(real.sum(), -1) / n - np.eye(real.sum())).max()) if real.any() else None
    explained = [float(v / trace) if trace else None for v in np.maximum(values, 0)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(real)
        for batch in batches:
            m = len(batch)
            if not m:
                continue
            x = matrix(batch["x"])
            out = np.full((m, k), np.nan)
            out[:, real] = (x - mean) @ scaled
            each = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                 pa.array(np.full(m * k, n)), pa.array(_deviation(x, n, total), pa.int64()).take(each),
                 pa.array(out.ravel(), from_pandas=True), pa.array(explained * m, pa.float64()),
                 pa.array([error] * (m * k), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
