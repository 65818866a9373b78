"""Token ids of a corpus in compact files, and reading them back.

A folder of token files is a Parquet table with a row for each frame. A frame holds the
ids of whole documents, coded in blocks that are checked and decoded one by one (see
``id_coder``); frames follow each other by ``shard``, then ``frame``. Spark commits the
files, so a task that is lost and run again leaves no trace, and any store that Spark
writes to will do.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelworks.llm.id_coder import decode, encode
from panelworks.llm.text import texts
from panelworks.llm.token_counts import byte_letters

#: Ids after which a frame is closed.
FRAME = 1 << 22
#: White space of the vocabulary's own splitting. It never merges a character with a space after it,
#: so a text falls into pieces that are encoded one by one, whatever stands around them.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words of Latin letters are pieces without the punctuation after them, so that fewer pieces differ.
PIECES = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[,.;:!?])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Pieces that a task remembers before it starts anew.
REMEMBERED = 300_000

FRAMES = "shard int, frame int, n_ids long, doc_ids array<long>, lengths array<long>, vocabulary int, length int, blocks array<binary>"


class Encoder:
    """Ids of texts as the tokenizer's library gives them; pieces that come again are looked up."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Ids by the library alone."""
        if text[text[:1] == " ":].isalpha():  # one word, which only has to be merged
            found = [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.letters))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}i", *found)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        if any(s in text for s in self.special):
            return self.ids(text)
        pieces = PIECES.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for k, piece in enumerate(pieces):
                if found[k] is None:
                    ids = self.known.get(piece)
                    if ids is None:
                        ids = self.known[piece] = self.ids(piece)
                    found[k] = ids
        return b"".join(found)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this process, so that its later tasks know the pieces of earlier ones."""
    return Encoder(definition)


def write_token_ids(docs: DataFrame, vocabulary: str, folder: str, end: int = 0) -> None:
    """Encode each row of ``docs(doc_id, text, ...)``, add ``end`` and write all ids to ``folder``.

    ``vocabulary`` is the path of a byte-level BPE definition for the ``tokenizers``
    library, on the machine that starts the job. Documents are written in ascending order
    of ``doc_id``, null ids first and rows that repeat an id by a hash of their text; the
    order is the same whenever the job is run. A null or empty text is just its end.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end + 1)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = encoder(shared.value), np.array([end], dtype="<i4").tobytes()
        shard, frame, n, ids, doc_ids = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            length, blocks = encode(np.frombuffer(b"".join(ids), dtype="<i4"), size)
            row = {"shard": shard, "frame": frame, "n_ids": n, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
                   "vocabulary": size, "length": length, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=_arrow_frames())

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), strict=True):
                ids.append(known.encode(text.decode()) + last)
                doc_ids.append(doc_id)
                n += len(ids[-1]) // 4
                if n >= FRAME:
                    yield close()
                    frame, n, ids, doc_ids = frame + 1, 0, [], []
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The last two keys part rows that share an id, should it be a large share of all rows.
    order = ["doc_id", "digest", "row"]
    rows = rows.withColumns({"digest": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        frames, FRAMES).write.parquet(folder)


def _arrow_frames() -> pa.Schema:
    return pa.schema([("shard", pa.int32()), ("frame", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("vocabulary", pa.int32()), ("length", pa.int32()),
                      ("blocks", pa.list_(pa.binary()))])


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of each document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers, the end included. Fails if a block doesn't match its checksum.
    """
    frames = spark.read.parquet(folder)
    # One row a shard: as many as the writing job had tasks.
    shards, before = [], 0
    for row in frames.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect():
        shards.append((row["shard"], before))
        before += row["n"]
    ahead = Window.partitionBy("shard").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("shard", "frame", F.coalesce(F.sum("n_ids").over(ahead), F.lit(0)).alias("in_shard")).join(
        spark.createDataFrame(shards, "shard int, before long"), "shard").select(
        "shard", "frame", (F.col("before") + F.col("in_shard")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode(row["blocks"], row["length"], row["vocabulary"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                parts = [ids[a:b].tobytes() for a, b in zip(ends - row["lengths"], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(parts), pa.int32()), pa.array([row["frame"]] * len(parts), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - row["lengths"], pa.int64()),
                     pa.array(parts, pa.binary())], names=["shard", "frame", "doc_id", "offset", "ids"])

    read = frames.mapInArrow(documents, "shard int, frame int, doc_id long, offset long, ids binary")
    return read.join(F.broadcast(starts), ["shard", "frame"]).select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "ids")
