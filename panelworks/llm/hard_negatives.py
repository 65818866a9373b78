"""Hard negatives: rows of other labels that score high with an anchor, yet clearly below its positives.

The upper limits of an anchor's positives cut the line of scores into slots. Every task
keeps the best few rows of each slot, Spark the best of all tasks. The windows of the
positives overlap, but each is answered by the slots from its own limit down, merged in
falling order, so no score is looked for twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.text import stored
from panelworks.llm.vectors import matrix, whole_vectors
from panelworks.session import work_path

#: Bytes of anchors' vectors, and anchors at most, that are sent to all tasks at once.
ANCHOR_BYTES, ANCHORS = 1 << 26, 1 << 15
#: Scores that are held at once.
SCORES = 1 << 22


@dataclass
class Anchors:
    """Anchors with the falling upper limits of their slots and the lowest score of use."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    lowest: np.ndarray


class Best:
    """The first ``k`` rows of each group by falling score, then by id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        self.group, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.last_score, self.last_id = np.full(groups, np.iinfo(np.int64).min), np.full(groups, np.iinfo(np.int64).max)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        last = self.last_score[group]
        better = (score > last) | (score == last) & (ids < self.last_id[group])
        if not better.any():
            return
        group, score, ids = (np.concatenate([old, new[better]]) for old, new in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        nth = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        full = nth == self.k - 1
        self.last_score[group[full]], self.last_id[group[full]] = score[full], ids[full]
        self.group, self.score, self.id = (a[nth < self.k] for a in (group, score, ids))


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds them."""
    most = np.sqrt((anchors.astype(float)**2).sum(axis=1).max() * (rows.astype(float)**2).sum(axis=1).max())
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def _best_rows(rows: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """``anchor``, ``slot``, ``score`` and ``vec_id`` of the first ``k`` rows of each slot among all ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        slots = known.limits.shape[1]
        best = Best(len(known.ids) * slots, k)
        step = max(1, SCORES // len(known.ids))
        for batch in batches:
            x, ids, labels = matrix(batch["x"]) if len(batch) else None, batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for at in range(0, len(batch), step):
                part = slice(at, at + step)
                score = _products(known.vectors, x[part])
                limits, lowest, last = (a.astype(score.dtype) for a in (known.limits, known.lowest, best.last_score))
                fits = (known.labels[:, None] == labels[part]) == same_label
                fits &= (known.ids[:, None] != ids[part]) & (score >= lowest[:, None])
                for slot in range(slots):
                    found = fits & (score <= limits[:, slot, None]) & (score >= last[slot::slots, None])
                    if slot + 1 < slots:
                        found &= score > limits[:, slot + 1, None]
                    a, b = np.nonzero(found)
                    best.offer(a * slots + slot, score[a, b].astype(np.int64), ids[part][b])
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.ids[best.group // slots]), pa.array((best.group % slots).astype(np.int32)), pa.array(best.score),
             pa.array(best.id)], names=["anchor_id", "slot", "score", "vec_id"])

    found = rows.mapInArrow(search, "anchor_id long, slot int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)


def hard_negatives(table: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """The first ``negatives`` of each positive of each row of ``table(vec_id, embedding, label, ...)`` that is an ``anchor``.

    Scores are inner products of vectors taken as whole numbers, 256 to 1; the higher comes
    first, then the smaller ``vec_id``. An anchor's positives are the first ``positives``
    other rows of its label. Their negatives are rows of other labels that score from
    ``low`` to ``high`` per cent of the positive. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label take no part, nor do those that ``whole_vectors`` leaves out.
    Of rows that repeat an id, the one with the smallest label, then vector, counts.
    """
    spark = table.sparkSession
    rows = whole_vectors(table.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"), "vectors")
    chosen = rows.where(anchor)
    count, length = chosen.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    chunks = max(1, -(-count // min(ANCHORS, max(1, ANCHOR_BYTES // (8 * length)))))
    found = work_path(spark, "hard-negatives")
    for chunk in range(chunks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).orderBy("vec_id").toArrow()  # bounded by ANCHORS
        _mine(rows, part, positives, negatives, low, high).write.mode("append").parquet(found)
    return spark.read.parquet(found)


def _mine(rows: DataFrame, part: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of the anchors in ``part``."""
    spark, n = rows.sparkSession, len(part)
    ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
    vectors = matrix(part["x"].combine_chunks()) if n else np.zeros((0, 1), dtype=np.int64)
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    everything = Anchors(ids, labels, vectors, np.full((n, 1), most), np.full(n, least))
    upper, lower = F.floor(F.col("score") * high / 100), F.ceil(F.col("score") * low / 100)
    near = stored((_best_rows(rows, everything, positives, same_label=True) if n else spark.createDataFrame(
        [], "anchor_id long, slot int, score long, vec_id long, nth int")).select(
        "anchor_id", "nth", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        upper.alias("upper"), lower.alias("lower")), "positives")

    limits, lowest = np.full((n, positives), least), np.full(n, most)
    known = near.select("anchor_id", "nth", "upper", "lower").toArrow()
    at = np.searchsorted(ids, known["anchor_id"].to_numpy())
    limits[at, known["nth"].to_numpy() - 1] = known["upper"].to_numpy()
    np.minimum.at(lowest, at, known["lower"].to_numpy())
    slots = Anchors(ids, labels, vectors, limits, lowest)
    best = _best_rows(rows, slots, negatives, same_label=False) if n else spark.createDataFrame(
        [], "anchor_id long, slot int, score long, vec_id long, nth int")
    # At most positives x negatives rows an anchor. Sorted, they are the slots one after the other.
    falling = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("less"), "vec_id"))).alias("falling"))
    below = F.slice(F.filter("falling", lambda r: -r["less"] <= F.col("upper")), 1, negatives)
    return near.join(falling, "anchor_id").withColumn("below", below).select(
        "*", F.posexplode(F.filter("below", lambda r: -r["less"] >= F.col("lower")))).select(
        "anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("negative_id"),
        "positive_score", (-F.col("col.less")).alias("negative_score"))
