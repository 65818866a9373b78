"""Toxicity scores from a convolutional text classifier.

Words are hashed into embeddings, one for the word and one for its first letters, so that
unseen forms of a word still count. Filters over one, two and three words run along the
whole text; the strongest response of each goes into a logistic layer. The network is
trained with numpy on a bounded sample of labelled documents and then scores all
documents in their own tasks. A separate part of the labels sets a threshold for each
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import stored, texts, word_hashes

BUCKETS = 1 << 15
LETTERS = 4
DEPTH = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
BATCH = 64
#: Passes over the sample: so many at least, and more of a small one.
EPOCHS = 8
STEPS = 500
#: Labelled documents of each class that the network is trained on.
SAMPLE = 3_000
BINS = 200
_LETTER = {*range(97, 123), *range(128, 256)}
_FOLD = bytes(b if b in _LETTER else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Words scored at once; longer texts are scored in overlapping stretches.
STRETCH = 1 << 16


def features(text: bytes) -> np.ndarray:
    """Embedding rows of each word: one by the whole word, one by its first letters."""
    text = text.translate(_FOLD)
    rows = np.stack([word_hashes(text), word_hashes(text, LETTERS)], axis=1) % np.uint64(BUCKETS)
    return rows.astype(np.int32)


@dataclass
class Network:
    embedding: np.ndarray  # BUCKETS x DEPTH
    filters: list[np.ndarray]  # for each width: width x DEPTH x FILTERS
    bias: np.ndarray
    output: np.ndarray  # the last weight is the intercept

    @classmethod
    def start(cls, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(BUCKETS, DEPTH, scale=0.1), [draw(w, DEPTH, FILTERS, scale=0.4) for w in WIDTHS],
                   np.zeros(FILTERS * len(WIDTHS), np.float32), draw(FILTERS * len(WIDTHS) + 1, scale=0.1))

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter, where it is, and the embedded words."""
        n = max(len(rows), 1)
        words = np.zeros((n + max(WIDTHS) - 1, DEPTH), dtype=np.float32)
        words[:len(rows)] = self.embedding[rows[:, 0]] + self.embedding[rows[:, 1]]
        best, where = [], []
        for filters in self.filters:
            response = words[:n] @ filters[0]
            for k in range(1, len(filters)):
                response += words[k:n + k] @ filters[k]
            at = response.argmax(axis=0)
            where.append(at)
            best.append(response[at, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(where), words

    def score(self, rows: np.ndarray) -> float:
        best = self.respond(rows[:STRETCH])[0]
        for start in range(STRETCH, len(rows), STRETCH):
            best = np.maximum(best, self.respond(rows[start - max(WIDTHS) + 1:start + STRETCH])[0])
        pooled = np.maximum(best + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30))))

    def gradients(self, docs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        out = [np.zeros_like(p) for p in self.parameters()]
        embedding, filters, bias, output = out[0], out[1:1 + len(WIDTHS)], out[-2], out[-1]
        for rows, label, weight in zip(docs, labels, weights, strict=True):
            best, where, words = self.respond(rows)
            pooled = np.maximum(best + self.bias, 0)
            error = weight * (1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30))) - label)
            output[:-1] += error * pooled
            output[-1] += error
            back = error * self.output[:-1] * (pooled > 0)
            bias += back
            for group, width in enumerate(WIDTHS):
                mine = slice(group * FILTERS, (group + 1) * FILTERS)
                pull, at = back[mine], where[mine]
                for k in range(width):
                    filters[group][k] += words[at + k].T * pull
                    change, inside = (self.filters[group][k] * pull).T, at + k < len(rows)
                    for column in (0, 1):
                        np.add.at(embedding, rows[at[inside] + k, column], change[inside])
        return out

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.output]


def train(docs: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> Network:
    """Fit the network by Adam; both classes weigh the same."""
    network, rng = Network.start(seed), np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    first, second = ([np.zeros_like(p) for p in network.parameters()] for _ in range(2))
    step = 0
    for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(docs))) if docs else 0):
        order = rng.permutation(len(docs))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            step += 1
            found = network.gradients([docs[k] for k in rows], labels[rows], weights[rows])
            for p, g, m, v in zip(network.parameters(), found, first, second, strict=True):
                g /= len(rows)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return network


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 11) -> Network:
    """Train on up to ``sample`` documents of each class of ``labels(doc_id, toxic)``.

    The sample goes by a hash of the id, so a rerun draws it again.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.where("toxic = 1").orderBy(order, "doc_id").limit(sample).union(
        labels.where("toxic = 0").orderBy(order, "doc_id").limit(sample))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id")  # two integers for each of a bounded number of documents

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array([features(t).tobytes() for t in texts(batch["text"])], pa.binary())],
                names=["doc_id", "toxic", "rows"])

    found = rows.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(
        encode, "doc_id long, toxic int, rows binary").toPandas().sort_values(["doc_id", "rows"])
    return train([np.frombuffer(r, dtype=np.int32).reshape(-1, 2) for r in found["rows"]],
                 found["toxic"].to_numpy(dtype=np.float64), seed)


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` as the struct ``row`` with its ``score``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(features(t)) for t in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, rows.drop("text").withColumn("score", F.lit(0.0)).schema)


def _threshold(bins: pd.DataFrame) -> pd.DataFrame:
    """A score that misjudges the fewest documents of one language: the middle of the widest range of such."""
    counts = np.zeros((BINS + 1, 2))
    np.add.at(counts, (bins["bin"].to_numpy(), bins["toxic"].to_numpy()), bins["n"].to_numpy())
    clean, toxic = counts[:, 0].cumsum(), counts[:, 1].cumsum()
    cut = 0.5
    if clean[-1] and toxic[-1]:
        right = np.append(0, clean) + toxic[-1] - np.append(0, toxic)
        best = np.flatnonzero(right == right.max())
        ranges = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
        cut = float(max(ranges, key=len).mean()) / BINS
    return pd.DataFrame({"language": [bins["language"].iloc[0]], "threshold": [cut]})


def thresholds(docs: DataFrame, labels: DataFrame, network: Network) -> DataFrame:
    """``language, threshold`` for every language with labelled documents."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = docs.select("doc_id", "text", "lang").join(labels, "doc_id")
    language = F.coalesce(F.col("row.lang").cast("string"), F.lit("")).alias("language")
    bins = score(known, network).groupBy(language, F.col("row.toxic").alias("toxic"), F.floor(
        F.col("score") * BINS).cast("int").alias("bin")).agg(F.count("*").alias("n"))
    return bins.groupBy("language").applyInPandas(_threshold, "language string, threshold double")


def toxicity(docs: DataFrame, labels: DataFrame, calibration: DataFrame | None = None) -> DataFrame:
    """Score and verdict for each row of ``docs(doc_id, text, lang, ...)``.

    Returns ``row`` (all columns of ``docs``), ``score`` (0 to 1) and ``toxic`` (whether the
    score reaches the threshold of the row's language; 0.5 for a language without labelled
    documents of both classes, or without ``calibration``). The score depends on the text
    alone. A null, empty or wordless text gets the score of an empty one. Rows are scored
    one by one, repeated ones alike.
    """
    network = fit(docs, labels)
    scored = score(docs, network)
    if calibration is None:
        return scored.withColumn("toxic", F.col("score") >= 0.5)
    limits = stored(thresholds(docs, calibration, network), "thresholds")
    return scored.join(limits, F.coalesce(F.col("row.lang").cast("string"), F.lit("")) == F.col("language"), "left").select(
        "row", "score", (F.col("score") >= F.coalesce("threshold", F.lit(0.5))).alias("toxic"))
