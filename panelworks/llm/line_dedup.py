"""Removal of passages of lines that an earlier document, or the same one, already has.

Every three consecutive lines form a window. A window found more than once in the whole
corpus stays where it comes first; its later occurrences are removed. Windows overlap,
so the lines that later occurrences cover are merged before they go.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import texts

LINES = 3


def lines_with_words(text: str) -> tuple[list[str], list[int]]:
    """All lines of a text, and the places of those that hold a word."""
    lines = text.split("\n")
    return lines, [k for k, line in enumerate(lines) if line.encode().strip()]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, docs, marks, places = [], [], [], []
        for doc, mark, text in zip(batch["doc_id"].to_pylist(), batch["mark"].to_pylist(), texts(batch["text"]), strict=True):
            lines, full = lines_with_words(text.decode())
            full = [lines[k].encode().strip() for k in full]
            for k in range(len(full) - LINES + 1):
                keys.append(blake2b(b"\n".join(full[k:k + LINES]), digest_size=16).digest())
                places.append(k)
            new = len(keys) - len(docs)
            docs += [doc] * new
            marks += [mark] * new
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(docs, pa.int64()), pa.array(marks, pa.int64()), pa.array(places, pa.int32())],
            names=["key", "doc_id", "mark", "place"])


def _without(texts_: pd.Series, places: pd.Series) -> pd.Series:
    """Texts without the lines with words at ``places``."""
    out = []
    for text, gone in zip(texts_, places, strict=True):
        if gone is None or text is None:
            out.append(text)
            continue
        lines, full = lines_with_words(text)
        covered = {full[k] for k in gone}
        out.append("\n".join(line for k, line in enumerate(lines) if k not in covered))
    return pd.Series(out, dtype=object)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with a shorter ``text`` and ``n_removed_lines`` as a last column.

    The first occurrence of a window is the one with the smallest ``doc_id`` and, in one
    document, the first place; a null ``doc_id`` comes first. Where a later occurrence
    overlaps the first one of the same window, the lines they share stay. Lines count as equal when
    they differ only in white space at their ends. Blank lines are skipped when windows
    are formed and stay in the text. Texts of fewer than three lines with words, empty
    and null ones stay as they are. Rows that repeat both id and text count as one
    document and are shortened alike; all other columns pass through unchanged.
    """
    if "n_removed_lines" in docs.columns:
        docs = docs.drop("n_removed_lines")
    mark = F.xxhash64(F.col("text").cast("string"))
    windows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), mark.alias("mark"), F.col("text").cast("string").alias(
        "text")).mapInArrow(_windows, "key binary, doc_id long, mark long, place int")
    at = F.struct("doc_id", "mark", "place")
    repeated = windows.groupBy("key").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last")
    later = windows.join(repeated.select("key", "first"), "key").where(~at.eqNullSafe(F.col("first")))
    here = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark"))
    start = F.when(here, F.greatest("place", F.col("first.place") + LINES)).otherwise(F.col("place"))
    covered = F.sequence(start, F.col("place") + LINES - 1)
    places = later.groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark")).agg(
        F.array_distinct(F.flatten(F.collect_set(covered))).alias("_places"))
    shorter = F.pandas_udf(_without, "string")
    return docs.join(places, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (mark == F.col("_mark")), "left").select(
        *[F.when(F.col("_places").isNull(), F.col("text")).otherwise(shorter("text", "_places")).alias("text") if c == "text"
          else docs[c] for c in docs.columns], F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_removed_lines"))
