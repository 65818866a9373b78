"""Benchmark passages in training documents, found through a full-text index of each shard.

Each task indexes its documents in shards of bounded size and searches every benchmark
phrase in them backwards. Stretches that could hold no phrase, for want of enough words
in a row that occur in the benchmark at all, stay out of the index. No document leaves its task: the phrases, a
test set of known size, travel to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.fm_index import FMIndex
from panelworks.llm.text import texts

WINDOW = 13
#: Words of a shard; a longer document is a shard of its own.
SHARD = 1 << 20
_GAP = np.ones(1, dtype=np.int32)
#: Characters of benchmark text that are searched in one pass; more take further passes.
PASS_CHARS = 1 << 26
_KEPT = {*range(48, 58), *range(97, 123), *range(128, 256)}
#: ASCII capitals become small letters; all that isn't a letter, a digit or beyond ASCII parts words.
_WORDS = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Phrases:
    """Distinct windows of benchmark items, written as numbers of a vocabulary."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            # 0 ends a shard and 1 stands for all words that no item has.
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words(text.encode())]
            for k in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                windows.setdefault(tuple(ids[k:k + WINDOW]), set()).add(item)
        self.items = [sorted(x) for x in windows.values()]
        self.lengths = np.array([len(w) for w in windows], dtype=np.int64)
        self.rows = np.zeros((len(windows), WINDOW), dtype=np.int32)
        for k, window in enumerate(windows):
            self.rows[k, WINDOW - len(window):] = window

    def runs(self, ids: np.ndarray) -> np.ndarray:
        """Start and end of the runs of benchmark words that are long enough for a phrase."""
        edges = np.flatnonzero(np.diff(ids > 1, prepend=False, append=False)).reshape(-1, 2)
        return edges[edges[:, 1] - edges[:, 0] >= self.lengths.min(initial=WINDOW)]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence in ``symbols`` and the number of its phrase, by start."""
        index = FMIndex(symbols, len(self.vocabulary) + 2)
        low, high = index.search(self.rows, self.lengths)
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(found)), found)
        inside = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found, found)
        at = index.locate(low[phrase] + inside)
        order = np.argsort(at, kind="stable")
        return at[order], phrase[order]


class Shard:
    """Stretches of several documents, put one after another for a common index."""

    def __init__(self) -> None:
        self.symbols, self.starts, self.docs, self.shifts, self.size = [], [], [], [], 0

    def add(self, doc: int, ids: np.ndarray, runs: np.ndarray) -> None:
        for start, end in runs.tolist():
            self.symbols += [ids[start:end], _GAP]  # no phrase runs over a gap
            self.starts.append(self.size)
            self.docs.append(doc)
            self.shifts.append(start)
            self.size += end - start + 1

    def search(self, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each document that has occurrences, with their starts in it and their phrases."""
        if not self.size:
            return
        at, phrase = phrases.find(np.concatenate(self.symbols))
        stretch = np.searchsorted(self.starts, at, side="right") - 1
        doc = np.array(self.docs)[stretch]
        at = at - np.array(self.starts)[stretch] + np.array(self.shifts)[stretch]
        cuts = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(doc[a]), at[a:b], phrase[a:b]


def _search(batch: pa.RecordBatch, phrases: Phrases) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Words, merged hit spans and items found for every row."""
    number = phrases.vocabulary.get
    counts, shard = [], Shard()
    hits, items = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]

    def search() -> None:
        for doc, at, phrase in shard.search(phrases):
            hits[doc] = [{"start": a, "end": b} for a, b in merged(at, at + phrases.lengths[phrase])]
            items[doc] = sorted({x for p in np.unique(phrase) for x in phrases.items[p]})

    for doc, text in enumerate(texts(batch["text"])):
        found = words(text)
        counts.append(len(found))
        ids = np.fromiter((number(w, 1) for w in found), np.int32, len(found))
        shard.add(doc, ids, phrases.runs(ids))
        if shard.size >= SHARD:
            search()
            shard = Shard()
    search()
    return counts, hits, items


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of spans given in order of their starts."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist(), strict=True))


def _together(old: list[dict] | None, new: list[dict]) -> list[dict]:
    if not old or not new:
        return old or new
    spans = np.array(sorted((s["start"], s["end"]) for s in [*old, *new]))
    return [{"start": a, "end": b} for a, b in merged(spans[:, 0], spans[:, 1])]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, read one after another."""
    block, chars = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        chars += len(text)
        if chars >= PASS_CHARS:
            yield block
            block, chars = [], 0
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each row of ``docs(doc_id, text, ...)``.

    Returns all columns of ``docs`` as the struct ``row``, with ``n_words``, ``hits``
    (merged word spans inside an occurrence of any window of 13 consecutive words of an
    item, or of the whole of a shorter item), ``items`` (ids of the items found, sorted as
    text) and ``contaminated`` (hit words make up 5 % or more). Words are runs of letters,
    digits and non-ASCII characters; ASCII capitals count as small letters. A null or
    empty text has no words. Items without an id or words are never found. Rows are
    searched one by one, so repeated rows and null ids make no difference.
    """
    spark = docs.sparkSession
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("array<struct<start:int,end:int>>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(Phrases(block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, items = _search(batch, shared.value)
                hits = [_together(a, b) for a, b in zip(batch["hits"].to_pylist(), hits, strict=True)]
                items = [sorted({*(a or ()), *b}) for a, b in zip(batch["items"].to_pylist(), items, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["text"], pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(items, pa.list_(pa.string()))], names=["row", "text", "n_words", "hits", "items"])

        found = found.mapInArrow(search, found.schema)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row", "n_words", n_hit.alias("n_hit"), "hits", "items",
                        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))

