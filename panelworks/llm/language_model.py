"""Log probability of texts under a hidden Markov model over words.

Latent states emit symbols: every frequent word is a symbol of its own, all other words
share symbols by their last letters, and a word's probability within such a symbol comes
from its count. So the model gives a probability to every sequence of words, known or
not. States are trained by Baum-Welch: each task runs forward and backward over its
documents and hands on expected counts, which are added up across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import added_up, signed, stored, texts, word_hashes

STATES = 6
ROUNDS = 5
#: A word is frequent if it makes up at least one in so many tokens; so there are no more such words.
FREQUENT = 10_000
ENDINGS = 256
LETTERS = 2
#: Tokens, padding included, that run forward and backward together.
TOGETHER = 1 << 19
END = 0
_LN10 = np.log(10)


def _ending(data: bytes) -> np.ndarray:
    return (word_hashes(data[::-1], LETTERS)[::-1] % np.uint64(ENDINGS)).astype(np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all whole texts; a text's end isn't counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(word_hashes(t), _ending(t)) for t in (t.lower() for t in texts(batch["text"])) if t]
            if not found:
                continue
            words, at, n = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
            endings = np.concatenate([f[1] for f in found])[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(words)), pa.array(endings), pa.array(n, pa.int64())], names=["word", "ending", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Symbols:
    """Numbers of the symbols: 0 is a text's end, then the frequent words, then the endings."""

    words: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray

    @property
    def size(self) -> int:
        return 1 + len(self.words) + ENDINGS

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols with the end, hashes of the words that aren't frequent, counts of those that are."""
        words = signed(word_hashes(text))
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), dtype=bool)
        symbols = np.where(known, at + 1, 1 + len(self.words) + _ending(text))
        return np.append(symbols, END).astype(np.uint16), words[~known], self.counts[at[known]]


@dataclass
class Model:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # symbol x state

    @classmethod
    def initial(cls, symbols: int, seed: int = 3) -> Model:
        rng = np.random.default_rng(seed)
        emit = rng.uniform(0.5, 1.5, (symbols, STATES))
        step = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(step, 0.95)
        return cls(np.full(STATES, 1 / STATES), step, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """Probabilities from expected counts; a small constant keeps each above 0."""
        start, step, emit = np.split(counts + 0.01, [STATES, STATES + STATES * STATES])
        step, emit = step.reshape(STATES, STATES), emit.reshape(-1, STATES)
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def run(self, docs: list[np.ndarray], count: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log likelihood of each sequence and, if wanted, the sum of expected counts."""
        order = np.argsort([-len(d) for d in docs], kind="stable")
        logs, total = np.zeros(len(docs)), np.zeros(STATES + STATES**2 + self.emit.size) if count else None
        at = 0
        while at < len(order):
            longest = len(docs[order[at]])
            group = order[at:at + max(1, TOGETHER // longest)]
            at += len(group)
            logs[group] = self._run([docs[k] for k in group], total)
        return logs, total

    def _run(self, docs: list[np.ndarray], total: np.ndarray | None) -> np.ndarray:
        """Forward and backward over sequences in order of falling length, scaled at every step."""
        lengths = np.array([len(d) for d in docs])
        # Tokens are laid out step by step: first all first ones, then all second ones.
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        first = np.concatenate([[0], np.cumsum(live)])
        place = np.concatenate([first[:n] + k for k, n in enumerate(lengths)])
        symbols = np.empty(first[-1], dtype=np.int64)
        symbols[place] = np.concatenate(docs)
        emitted = self.emit[symbols]
        ahead, scale = np.empty_like(emitted) if total is not None else None, np.empty(len(symbols))
        now = self.start * emitted[:live[0]]
        for t in range(lengths[0]):
            a, b = first[t], first[t + 1]
            if t:
                now = (now[:live[t]] @ self.step) * emitted[a:b]
            scale[a:b] = now.sum(axis=1)
            now = now / scale[a:b, None]
            if ahead is not None:
                ahead[a:b] = now
        logs = np.add.reduceat(np.log(scale)[place], np.concatenate([[0], np.cumsum(lengths)[:-1]]))
        if total is None:
            return logs
        steps, back = np.zeros((STATES, STATES)), np.ones((len(docs), STATES))
        for t in range(lengths[0] - 1, 0, -1):
            a, b, n = first[t], first[t + 1], live[t]
            part = emitted[a:b] * back[:n] / scale[a:b, None]
            steps += ahead[a - live[t - 1]:a - live[t - 1] + n].T @ part
            ahead[a:b] *= back[:n]
            back[:n] = part @ self.step.T
        ahead[:live[0]] *= back
        total[:STATES] += ahead[:live[0]].sum(axis=0)
        total[STATES:STATES + STATES**2] += (steps * self.step).ravel()
        emit = total[STATES + STATES**2:].reshape(-1, STATES)
        for s in range(STATES):
            emit[:, s] += np.bincount(symbols, ahead[:, s], len(emit))
        return logs


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint16) for x in column.to_pylist()]


def train(sequences: DataFrame, symbols: int, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all ``sequences(symbols)``."""
    model, spark = Model.initial(symbols), sequences.sparkSession
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if len(batch):
                    found = shared.value.run(_sequences(batch["symbols"]), count=True)[1]
                    total = found if total is None else total + found
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

        counts = added_up(sequences.select("symbols").mapInArrow(expect, "sums binary"))
        if counts is None:
            break
        model = Model.from_counts(counts)
    return model


def language_model_scores(docs: DataFrame, training: Column, states_rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of each row of ``docs(doc_id, text, ...)``, learnt from those where ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (by single-word frequencies) and
    ``score`` (by the hidden Markov model). ASCII capitals count as small letters. A null
    or empty text is just its end. Rows are scored one by one, repeated ones alike; a row
    where ``training`` is null isn't learnt from.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.col("text").cast("string").alias("text"))
    counts = stored(word_counts(docs.where("training")), "word-counts")
    ends = docs.where("training").count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = words + ends, distinct + (ends > 0)
    frequent = F.col("n") * FREQUENT >= tokens
    top = counts.where(frequent).select("word", "n").orderBy("word").toPandas()
    symbols = Symbols(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64))
    shared = spark.sparkContext.broadcast(symbols)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = [known.encode(t.lower()) for t in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["training"], pa.array([r[0].tobytes() for r in rows], pa.binary()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int64())), pa.array([len(r[2]) for r in rows], pa.int64()),
                 pa.array([float(np.log10(r[2] + 0.5).sum()) for r in rows], pa.float64())],
                names=["row", "doc_id", "training", "symbols", "rare", "n_frequent", "log_frequent"])

    # Row numbers hold once they are written; they tell repeated rows apart.
    encoded = stored(docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "training", "text").mapInArrow(
        encode, "row long, doc_id long, training boolean, symbols binary, rare array<long>, n_frequent long, "
                "log_frequent double"), "encoded-texts")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.where(~frequent).select("word", "n"), "word").groupBy(
        "row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("log_rare"))

    sizes = {r["ending"]: (r["n"], r["words"]) for r in counts.where(~frequent).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}  # one row an ending
    within = np.array([np.log10(n + 0.5 * (v + 1)) for n, v in (sizes.get(e, (0, 0)) for e in range(ENDINGS))])
    cost = spark.sparkContext.broadcast(np.concatenate([np.zeros(1 + len(top)), within]))
    model = spark.sparkContext.broadcast(train(encoded.where("training"), symbols.size, states_rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _sequences(batch["symbols"])
            logs = model.value.run(rows, count=False)[0] / _LN10 - [cost.value[r].sum() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("row", "doc_id", "training", "n_frequent", "log_frequent")),
                 pa.array([len(r) for r in rows], pa.int64()), pa.array(np.asarray(logs, dtype=float), pa.float64())],
                names=["row", "doc_id", "training", "n_frequent", "log_frequent", "n_tokens", "log_model"])

    scored = encoded.select("row", "doc_id", "training", "n_frequent", "log_frequent", "symbols").mapInArrow(
        score, "row long, doc_id long, training boolean, n_frequent long, log_frequent double, n_tokens long, log_model double")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    unseen = F.col("n_tokens") - 1 - F.col("n_frequent") - zero("n_rare")
    rest = zero("log_rare") + unseen * float(np.log10(0.5))
    norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_frequent") + zero("n_rare") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_frequent") + rest + float(np.log10(ends + 0.5)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("log_model") + rest).alias("score"))
