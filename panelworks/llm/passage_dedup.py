"""Removal of long passages that a document with a smaller id already has.

A passage is any run of 50 words. Its smallest ten-word hash, the anchor, is the same
wherever it stands, so texts are cut into stretches of windows with a common anchor and
equal anchors meet in one shard. Stretches that are equal throughout are settled by a
grouped minimum. The different ones that share an anchor are put into a full-text index
for each shard, and their windows are searched in it backwards; each search yields all
places of a passage and with them its first document. A stretch that its first document
holds several times is searched once, and what is found holds for all its places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.fm_index import FMIndex
from panelworks.llm.text import gram_hashes, mix, powers, signed, stored, texts, word_hashes

WINDOW = 50
GRAM = 10
#: Different stretches of a shard, on average; a single anchor with more of them goes window by window.
SHARD = 8_000

_BASE = 0xD6E8FEB86659FD93
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def stretches(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, first window and number of windows of each stretch."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    low, size, span = gram_hashes(words, GRAM), 1, WINDOW - GRAM + 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[span - size:])
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    counts = np.diff(starts, append=n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(np.uint64(_BASE), len(words)), dtype=np.uint64)])
    whole = (sums[starts + counts + WINDOW - 1] - sums[starts]) * powers(_INVERSE, n)[starts]
    return low[starts], mix(whole + counts.astype(np.uint64)), starts, counts


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [stretches(word_hashes(t)) for t in texts(batch["text"])]
        if not found:
            continue
        each = pa.array(np.repeat(np.arange(len(batch)), [len(f[0]) for f in found]))
        anchor, whole, start, n = (np.concatenate(c) for c in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(anchor)), pa.array(signed(whole)), batch["doc_id"].take(each), batch["mark"].take(each),
             pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
            names=["anchor", "whole", "doc_id", "mark", "start", "n"])


@cache
def _by_phase(grams: int) -> np.ndarray:
    """Places of a stretch's hashes with every tenth one in a row; -1 parts the rows."""
    return np.concatenate([np.append(np.arange(r, grams, GRAM), -1) for r in range(GRAM)])


def _first_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of a shard's stretches that also start in a document with a smaller id.

    The index holds ten-word hashes, each followed by the one ten words on, so a window
    is a phrase of five symbols.
    """
    rows = rows.sort_values(["doc_id", "mark", "start"])
    grams = [gram_hashes(word_hashes(t.encode()), GRAM) for t in rows["text"]]
    sizes = np.array([len(g) for g in grams])
    bases = np.cumsum(sizes) - sizes
    symbols = np.append(np.unique(np.concatenate(grams), return_inverse=True)[1] + 2, 1)
    orders = [_by_phase(int(n)) for n in sizes]
    order = np.concatenate([np.where(o < 0, -1, o + b) for o, b in zip(orders, bases, strict=True)])
    index = FMIndex(symbols[order], int(symbols.max()) + 1)

    windows = sizes - (WINDOW - GRAM)
    stretch = np.repeat(np.arange(len(rows)), windows)
    inside = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    phrases = symbols[(bases[stretch] + inside)[:, None] + np.arange(0, WINDOW, GRAM)]
    low, high = index.search(phrases, np.full(len(phrases), phrases.shape[1]))

    # Equal windows have the same range, different ones disjoint ranges: each place is looked up once.
    ranges, first, which = np.unique(low, return_index=True, return_inverse=True)
    found = high[first] - ranges
    begins = np.cumsum(found) - found
    places = index.locate(np.repeat(ranges - begins, found) + np.arange(found.sum()))
    ids = rows["doc_id"].to_numpy()
    owner = np.searchsorted(bases, order[places], side="right") - 1
    later = ids[stretch] > np.minimum.reduceat(ids[owner], begins)[which]

    new = np.flatnonzero(later & np.concatenate([[True], ~later[:-1] | (stretch[1:] != stretch[:-1])]))
    end = np.flatnonzero(later & np.concatenate([~later[1:] | (stretch[1:] != stretch[:-1]), [True]]))
    at = stretch[new]
    return pd.DataFrame({"doc_id": ids[at], "mark": rows["mark"].to_numpy()[at], "stretch": rows["start"].to_numpy()[at],
                         "start": rows["start"].to_numpy()[at] + inside[new], "n": end - new + 1})


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each listed stretch."""
    for batch in batches:
        out = {"shard": [], "doc_id": [], "mark": [], "start": [], "text": []}
        for doc, mark, listed, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "mark", "listed")), texts(batch["text"]),
                                           strict=True):
            words = text.split()
            for s in listed:
                for c, v in zip(out, (s["shard"], doc, mark, s["start"], b" ".join(
                        words[s["start"]:s["start"] + s["n"] + WINDOW - 1])), strict=True):
                    out[c].append(v)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, k) if c != "text" else pa.array(v, k).cast(pa.string())
                                          for (c, v), k in zip(out.items(), kinds, strict=True)], names=list(out))


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the stretches by itself, for anchors too common for one shard."""
    for batch in batches:
        keys, each, starts = [], [], []
        for k, (text, start) in enumerate(zip(texts(batch["text"]), batch["start"].to_pylist(), strict=True)):
            words = text.split()
            n = len(words) - WINDOW + 1
            keys += [blake2b(b" ".join(words[i:i + WINDOW]), digest_size=16).digest() for i in range(n)]
            each += [k] * n
            starts += range(start, start + n)
        each = pa.array(each, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch["doc_id"].take(each), batch["mark"].take(each),
                                          batch["start"].take(each), pa.array(starts, pa.int32())],
                                         names=["window", "doc_id", "mark", "stretch", "start"])


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept_texts, counts, removed = [], [], []
        for text, spans in zip(texts(batch["text"]), batch["spans"].to_pylist(), strict=True):
            words = text.split()
            counts.append(len(words))
            if spans:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, [s["start"] for s in spans], 1)
                np.add.at(change, [s["start"] + s["n"] + WINDOW - 1 for s in spans], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(counts[-1] - len(words))
            kept_texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(kept_texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], names=["row", "kept_text", "n_words", "n_removed"])


def repeated_windows(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """``doc_id, mark, start, n``: runs of ``n`` windows that also start in a smaller ``doc_id``."""
    cut = stored(docs.select("doc_id", "mark", "text").mapInArrow(
        _cut, "anchor long, whole long, doc_id long, mark long, start int, n int"), "stretches")
    place = F.struct("doc_id", "mark", "start", "n")
    equal = cut.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"),
                                                F.count("*").alias("places"))
    equal = stored(equal, "different-stretches")
    others = stored(cut.join(equal.where("places > 1").select("anchor", "whole", "first"), ["anchor", "whole"]).where(
        "doc_id > first.doc_id or mark <> first.mark or start <> first.start").select(
        "doc_id", "mark", "start", "n", F.expr("if(doc_id = first.doc_id, first, null)").alias("first")), "other-places")
    copies = others.where("first is null").select("doc_id", "mark", "start", "n")
    again = others.where("first is not null").select(
        "doc_id", F.col("first.mark").alias("mark"), F.col("first.start").alias("stretch"),
        F.col("mark").alias("other_mark"), F.col("start").alias("other_start")).distinct()

    shared = equal.groupBy("anchor").agg(F.count("*").alias("different"), F.min("first.doc_id").alias("low"),
                                         F.max("first.doc_id").alias("high")).where("low < high")
    listed = stored(equal.join(shared, "anchor").select("anchor", "different", "first.*"), "shared-anchors")
    shards = max(1, listed.where(f"different <= {shard}").count() // shard)
    number = F.when(F.col("different") <= shard, F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    listed = listed.groupBy("doc_id", "mark").agg(F.collect_list(F.struct(
        number.alias("shard"), "start", "n")).alias("listed"))
    parts = stored(listed.join(docs, ["doc_id", "mark"]).select("doc_id", "mark", "listed", "text").mapInArrow(
        _texts_of, "shard long, doc_id long, mark long, start int, text string"), "stretch-texts")
    searched = parts.where("shard is not null").groupBy("shard").applyInPandas(
        _first_documents, "doc_id long, mark long, stretch int, start int, n int")
    single = parts.where("shard is null").mapInArrow(_single_windows, "window binary, doc_id long, mark long, stretch int, start int")
    first = single.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
        "first_id < last_id")
    single = single.join(first, "window").where("doc_id > first_id").select(
        "doc_id", "mark", "stretch", "start", F.lit(1).alias("n"))
    found = stored(searched.union(single), "found-windows")
    moved = found.join(again, ["doc_id", "mark", "stretch"]).select(
        "doc_id", F.col("other_mark").alias("mark"), (F.col("start") - F.col("stretch") + F.col("other_start")).alias("start"), "n")
    return copies.union(found.drop("stretch")).union(moved)


def remove_repeated_passages(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the passages that a smaller ``doc_id`` has.

    Returns ``row`` (all columns of ``docs``), ``kept_text`` (the words left, joined by one
    space), ``n_words`` and ``n_removed``. Every word inside a run of 50 words that also
    starts in a document with a smaller id is removed, judged on the texts as given. Words
    are compared unchanged. Texts of fewer than 50 words lose nothing; a null text has no
    words. A row with a null id neither loses words nor makes others lose any. Rows that
    repeat an id don't count as smaller than each other.
    """
    docs = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).withColumn("mark", F.xxhash64("text"))
    spans = repeated_windows(docs.where("doc_id is not null").drop("row"), shard).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = docs.join(spans, ["doc_id", "mark"], "left").select("row", "text", "spans")
    schema = joined.select("row", F.col("text").alias("kept_text"), F.lit(0).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(_shorten, schema)
