import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.llm import hard_negatives as H
from panelworks.llm.vectors import whole_vectors
from panelworks.llm.whitening import eigenvectors, whitened

TABLE = "vec_id long, embedding array<float>, label int, x string, n long"
ODD = [(9_001, None, 1), (9_002, [], 1), (9_003, [0.5, None, 0.5, 0.5], 1), (9_004, [float("nan")] * 4, 1),
       (9_005, [float("inf"), 0.0, 0.0, 0.0], 1), (9_006, [0.5, 0.5], 1)]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "other", 7) for r in rows], TABLE).repartition(5)


def _rows(seed, n, copies=0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0.2, 0.4, (n, 4)).round(2)
    vectors[:copies] = vectors[0]
    return [(k, v.tolist(), int(k * 7 % 3)) for k, v in enumerate(vectors)]


# Whole numbers

def test_whole_vectors_leave_out_what_has_no_direction(spark):
    kept = whole_vectors(_table(spark, [(1, [0.5, -0.001, 0.0, -0.0], 1), (2, [1.0] * 4, None), *ODD]))
    assert {r["vec_id"]: r["x"] for r in kept.collect()} == {1: [128, -1, 0, 0], 2: [256] * 4}


# Hard negatives

def _plain(rows, anchors, positives=5, negatives=10):
    """All scores of every anchor, sorted, window by window."""
    x = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v, _ in rows}
    label, out = {i: lab for i, _, lab in rows if lab is not None}, set()
    for a in anchors:
        score = {i: int(x[a] @ x[i]) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fit = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("copies", [0, 150])
def test_hard_negatives_equal_plain_search(spark, monkeypatch, copies):
    monkeypatch.setattr(H, "ANCHORS", 7)  # several chunks of anchors
    monkeypatch.setattr(H, "SCORES", 60)  # several blocks of rows in a task
    rows = _rows(3, 300, copies)
    found = H.hard_negatives(_table(spark, [*rows, (9_000, [1.0] * 4, None), *ODD]), F.col("vec_id") % 20 == 0).collect()
    expected = _plain(rows, range(0, 300, 20))
    assert len(found) == len(expected) > 200
    assert {tuple(r) for r in found} == expected


def test_repeated_ids_count_once_and_an_empty_table_has_no_anchor(spark):
    rows = _rows(4, 60)
    found = H.hard_negatives(_table(spark, rows + rows[:20]), F.col("vec_id") == 0)
    assert {tuple(r) for r in found.collect()} == _plain(rows, [0])
    assert H.hard_negatives(_table(spark, rows), F.col("vec_id") < 0).count() == 0
    assert H.hard_negatives(_table(spark, []), F.col("vec_id") == 0).count() == 0


# Whitening

@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.r_[np.full(20, 5.0) + np.linspace(0, 1e-9, 20), np.linspace(0, 1, 20)], np.full(6, 2.0),
    np.zeros(5), np.array([3.0]), np.r_[2.0, np.zeros(9)]])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    a = (turn * values) @ turn.T
    found, x = eigenvectors((a + a.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-12
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-12


def test_whitened_equals_plain_computation(spark):
    rows = _rows(5, 200, copies=60)
    found = whitened(_table(spark, [*rows, *ODD]), components=3).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 600 and set(found["n"]) == {len(fit)} == {141}
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 3)), np.abs(expected), atol=1e-10)
    assert np.allclose(found["explained"][:3], values[::-1][:3] / values.sum())
    assert found["deviation"].tolist()[::3] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    assert found["identity_error"].max() < 1e-10


def test_whitening_without_variance_or_rows(spark):
    found = whitened(_table(spark, [(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1), (None, [0.5, 0.5], 1)])).collect()
    assert len(found) == 6 and {r["whitened"] for r in found} == {None} and {r["deviation"] for r in found} == {0}
    line = whitened(_table(spark, [(k, [k / 4, k / 4, 0.0], 1) for k in range(5)])).collect()
    assert {r["component"] for r in line if r["whitened"] is not None} == {1}
    assert all(math.isclose(r["explained"], r["component"] == 1, abs_tol=1e-12) for r in line)
    assert whitened(_table(spark, ODD[:2])).count() == 0
