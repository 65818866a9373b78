"""Token counts of documents under a byte-level BPE vocabulary.

Most pre-tokens of a text are vocabulary strings that encode alone as one token.
Which strings do is worked out once, before any text is read; those pre-tokens are
counted by a look-up, and only the rest are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelworks.llm.text import texts

#: How byte-level BPE splits a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Merged pre-tokens that a task remembers before it starts anew.
REMEMBERED = 200_000


def byte_letters() -> dict[int, str]:
    """The letter by which the vocabulary writes each byte: itself if printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """Vocabulary strings, as text, that the merges turn into a single token."""
    byte_of = {c: b for b, c in byte_letters().items()}
    found = set()
    for written in tokenizer.get_vocab(with_added_tokens=False):
        if all(c in byte_of for c in written) and len(tokenizer.model.tokenize(written)) == 1:
            try:
                found.add(bytes(byte_of[c] for c in written).decode())
            except UnicodeDecodeError:
                continue  # part of a character: never a whole pre-token
    return found


class Counter:
    """Counts tokens as the tokenizer's library does, without added begin or end."""

    def __init__(self, definition: str, whole: set[str]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.split = regex.compile(PRE_TOKENS).findall
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.whole = dict.fromkeys(whole, 1)
        self.merged: dict[str, int] = {}

    def merge(self, piece: str) -> int:
        n = self.merged.get(piece)
        if n is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            n = len(self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
            self.merged[piece] = n
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        pieces = self.split(text)
        known = list(map(self.whole.get, pieces))
        if None not in known:
            return len(pieces)
        return sum(n or self.merge(p) for n, p in zip(known, pieces, strict=True))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE definition for the ``tokenizers``
    library, on the machine that starts the job; its content travels with the tasks.
    Special strings inside a text count as the library takes them. A null or empty text
    has no tokens. Rows are counted one by one, so repeated rows, null ids and further
    columns make no difference.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for batch in batches:
            rows = [(len(t), counter.count(t.decode())) for t in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
