"""Near-duplicate documents by a set-similarity join along chosen paths.

A document is the set of its five-word shingles. In each of several independent
trees, a document walks down a path chosen by its smallest shingle hashes: two
documents with similarity s take the same branch with probability s. A node that
holds few documents is compared exhaustively on the full sets; a larger one
branches again. Documents of nodes that are still large after the last branching
are joined exactly, on their rarest shingles. So a link is only missed if its
documents part in every tree: its recall is at least ``1 - (1 - s^depth)^trees``,
over 0.9999 from s = 0.8 on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.graph import connected_components
from panelworks.llm.text import distinct, gram_hashes, mix, signed, stored, texts, word_hashes

WIDTH = 5
SIMILARITY_PERCENT = 85
TREES = 10
DEPTH = 2
#: A node of at most so many different documents is compared exhaustively.
NODE = 1500

_FACTORS = np.random.default_rng(5).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_COLUMNS = 1 << 13
#: Shingles are counted by so many last values of their hashes.
_SLOTS = 1 << 20


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes; ASCII capitals count as small letters."""
    return distinct(gram_hashes(word_hashes(text.lower()), WIDTH))


def set_key(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def paths(shingles: np.ndarray) -> np.ndarray:
    """Node ids on the document's path: ``DEPTH`` for each tree, from the root down."""
    low = np.full(TREES * DEPTH, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at:at + 4096, None] * _FACTORS).min(axis=0))
    # A node is named by the sum of all choices on the way to it, each scrambled by its level.
    chosen = mix(low * _FACTORS).reshape(TREES, DEPTH)
    return signed(mix(np.cumsum(chosen, axis=1, dtype=np.uint64)).ravel())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, ways = [], [], []
        for text in texts(batch["text"]):
            shingles = shingle_set(text)
            counts.append(len(shingles))
            keys.append(set_key(shingles))
            ways.append(paths(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(ways, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "path"])


def _links(node: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare all documents of a node; link each with the smallest id it reaches here."""
    node = node.assign(shingles=[shingle_set(t.encode()) for t in node["text"]])
    # Rows that repeat an id come with each other's texts, too.
    own = [set_key(s) == k for s, k in zip(node["shingles"], node["set_key"], strict=True)]
    node = node[own].drop_duplicates(["doc_id", "set_key"]).sort_values("doc_id", kind="stable")
    ids, sets = node["doc_id"].to_numpy(), list(node["shingles"])
    if len(ids) < 2:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(ids)), sizes), seen[column] > 1
    rows, column = rows[shared], column[shared]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        block = np.zeros((len(ids), _COLUMNS), dtype=np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before = least
        least = np.where(linked, least, len(ids)).min(axis=1)
    found = least != np.arange(len(ids))
    return pd.DataFrame({"a": ids[found], "b": ids[least[found]]})


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(node, doc_id)`` of all nodes to compare, each of about ``NODE`` documents at most.

    Goes down the trees level by level, with the documents of nodes that are still large.
    Those left after the last level are also returned by themselves, as ``doc_id``.
    """
    rows = sets.select("doc_id", F.explode(F.expr(
        f"transform(sequence(0, {TREES - 1}), t -> slice(path, int(t * {DEPTH} + 1), {DEPTH}))")).alias("path"))
    found, left = [], None
    for level in range(DEPTH):
        rows = rows.withColumn("node", F.col("path")[level])
        sizes = stored(rows.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
                                                F.min("doc_id").alias("pivot")).where("n > 1"), "node-sizes")
        # A node found again in another tree, with the same documents, is compared once.
        small = sizes.where(f"n <= {NODE}").groupBy("n", "members").agg(F.min("node").alias("node"))
        found.append(rows.select("node", "doc_id").join(small.select("node"), "node"))
        large = sizes.where(f"n > {NODE}")
        if large.isEmpty():
            break
        rows = stored(rows.join(large.select("node", "n"), "node").select("doc_id", "path", "node", "n"), "large-nodes")
        if level < DEPTH - 1:
            rows = rows.select("doc_id", "path")
            continue
        # Blocks that share one document, dealt anew in each tree, gather groups that are alike
        # throughout; only links between the groups are left for the join on rare shingles.
        left = rows.select("doc_id").distinct()
        blocks = F.ceil(F.col("n") / NODE)
        found.append(rows.select(F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), blocks)).alias("node"), "doc_id"))
        found.append(large.select("pivot", "node", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")).select(
            F.xxhash64("node", "block").alias("node"), F.col("pivot").alias("doc_id")))
    return reduce(DataFrame.union, found), left


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Without the texts that only share the document's id."""
    for batch in batches:
        own = [set_key(shingle_set(t)) == k for t, k in zip(texts(batch["text"]), batch["set_key"].to_pylist(), strict=True)]
        yield batch.select(["doc_id", "component", "text"]).filter(pa.array(own, pa.bool_()))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_SLOTS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents with a shingle in each slot."""
    counts = np.zeros(_SLOTS, dtype=np.int64)
    for batch in batches:
        for text in texts(batch["text"]):
            counts[_slots(shingle_set(text))] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each document, as many as a linked one can lack and one more.

    ``rest`` is the number of shingles from this one on, in the common order.
    """
    for batch in batches:
        rare, sizes = [np.empty(0, np.uint64)], []
        for text in texts(batch["text"]):
            shingles = shingle_set(text)
            shingles = shingles[np.lexsort((shingles, counts[_slots(shingles)]))]
            sizes.append(len(shingles))
            rare.append(shingles[:len(shingles) * (100 - percent) // 100 + 1])
        lengths = np.array([len(r) for r in rare[1:]], dtype=np.int64)
        each, n = np.repeat(np.arange(len(sizes)), lengths), np.repeat(np.array(sizes, dtype=np.int64), lengths)
        place = np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(np.concatenate(rare))), batch["doc_id"].take(pa.array(each)), batch["component"].take(pa.array(each)),
             pa.array(n), pa.array(n - place)], names=["shingle", "doc_id", "component", "n", "rest"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        linked = []
        for a, b in zip(texts(batch["text_a"]), texts(batch["text_b"]), strict=True):
            a, b = shingle_set(a), shingle_set(b)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links_between(groups: DataFrame, percent: int) -> DataFrame:
    """All links ``(a, b)`` between different components of ``groups(doc_id, component, text)``.

    With shingles in one order for all, rare ones first, two documents can only be linked if
    enough shingles follow the first one they share. Common shingles come too late for that,
    unless the documents have little else.
    """
    counts = np.zeros(_SLOTS, dtype=np.int64)
    seen = groups.select("text").mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[seen["slot"]] = seen["n"]
    rare = stored(groups.mapInArrow(partial(_rarest, counts=counts, percent=percent),
                                    "shingle long, doc_id long, component long, n long, rest long"), "rare-shingles")
    # Of two linked documents, the one with fewer shingles has the shared one among its very first.
    early = F.expr(f"{100 + percent} * rest >= {2 * percent} * n")
    shared = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(early).alias("early"),
                                         F.mode("component", True).alias("usual")).where("low < high and early")
    rare = stored(rare.join(shared.select("shingle", "usual"), "shingle").withColumn("usual", F.expr("component = usual")),
                  "shared-shingles")
    # Documents of a shingle's usual component meet only those of other components.
    a = rare.where(early).select("shingle", F.col("usual").alias("side"), *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n", "rest")])
    b = rare.withColumn("side", F.explode(F.expr("if(usual, array(false), array(false, true))")))
    pairs = a.join(b, ["shingle", "side"]).where(
        f"component <> component_a and {100 + percent} * least(rest, rest_a) >= {percent} * (n + n_a)")
    pairs = pairs.select(F.least("doc_id", "doc_id_a").alias("a"), F.greatest("doc_id", "doc_id_a").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(partial(_similar, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Near-duplicate groups of ``docs(doc_id, text, ...)``, one row for each row.

    Returns ``doc_id``, ``n_shingles`` (distinct five-word shingles), ``component_id``
    (smallest ``doc_id`` reachable over links, itself included) and ``kept`` (whether the
    row has that id). Documents are linked when their shingle sets reach a Jaccard
    similarity of ``percent`` in a hundred. Fewer than five words make one shingle; a null, empty or blank
    text has none and is linked with nothing. A row with a null ``doc_id`` is linked
    with nothing and kept. Rows that repeat a ``doc_id`` are marked alike: what one of their
    texts is linked with belongs to all. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, path array<long>"),
                  "shingle-sets")

    named = rows.where("doc_id is not null and set_key is not null")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    whole = named.join(sets.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"])
    nodes, left = _nodes(whole)
    nodes = stored(nodes, "nodes").join(whole.select("doc_id", "set_key"), "doc_id")
    links = nodes.join(docs, "doc_id").groupBy("node").applyInPandas(
        lambda node: _links(node, percent), "a long, b long")
    # An id with several texts holds their groups together.
    several = named.groupBy("doc_id").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least < most")
    links = links.union(named.join(several, "doc_id").join(sets, "set_key").select("doc_id", "first_id").distinct())
    near = connected_components(links)
    if left is not None:
        known = left.join(near.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "doc_id", F.coalesce("component", "doc_id").alias("component"))
        groups = known.join(whole.select("doc_id", "set_key"), "doc_id").join(docs, "doc_id").mapInArrow(
            _own_texts, "doc_id long, component long, text string")
        between = _links_between(stored(groups, "large-node-texts"), percent)
        near = connected_components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).union(between))
    near = near.select(F.col("id").alias("first_id"), "component")
    groups = sets.join(near, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
