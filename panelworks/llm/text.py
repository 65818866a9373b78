"""Words and their hashes, shared by the text operators.

A word is a run of characters other than ASCII white space. Texts are handled as
UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` know ASCII only, which is just
what the operators ask for, and are far faster than patterns over ``str``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.session import work_path

PIECE_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_SPACE = _BYTE == 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _INVERSES = np.empty(0, dtype=np.uint64)


def _tables(n: int) -> None:
    """Powers of the step and of its inverse, for texts of up to ``n`` bytes and more."""
    global _POWERS, _INVERSES
    n = max(n, PIECE_BYTES + 2)
    _POWERS, _INVERSES = powers(_STEP, n), powers(np.uint64(pow(int(_STEP), -1, 2**64)), n)


def word_hashes(data: bytes, letters: int | None = None) -> np.ndarray:
    """64-bit hash of each word of ``data``, in order, or of its first ``letters`` bytes."""
    if len(data) > PIECE_BYTES:
        cut = max(data.rfind(b" ", 0, PIECE_BYTES), data.rfind(b"\n", 0, PIECE_BYTES))
        if cut > 0:
            pieces = []
            while len(data) > PIECE_BYTES and cut > 0:
                pieces.append(_piece_hashes(data[:cut], letters))
                data = data[cut:]
                cut = max(data.rfind(b" ", 1, PIECE_BYTES), data.rfind(b"\n", 1, PIECE_BYTES))
            return np.concatenate([*pieces, _piece_hashes(data, letters)])
    return _piece_hashes(data, letters)


def _piece_hashes(data: bytes, letters: int | None) -> np.ndarray:
    """Hashes by running sums: a word's sum is shifted back to where its first byte counts once."""
    if len(data) + 2 > len(_POWERS):
        _tables(len(data) + 2)
    raw = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if letters:
        ends = np.minimum(ends, starts + letters)
    sums = np.cumsum(_BYTE[raw] * _POWERS[:len(raw)], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter sequence counts as one run."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k, step in enumerate(powers(_STEP, width + 1)[1:]):
        total += words[k:k + n] * step
    return mix(total + np.uint64(width))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays much faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.astype(np.uint64).view(np.int64)


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column; a null is empty."""
    return (b"" if x is None else x for x in column.cast(pa.large_binary()).to_pylist())


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared work folder and read again, for use more than once."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


#: Tasks' sums that are added up in one group.
ADDED = 32


def added_up(parts: DataFrame, kind: type = float) -> np.ndarray | None:
    """Sum of the arrays in ``parts(sums)``, each an array's bytes; None if there is none.

    Groups of ``ADDED`` tasks are added up level by level, so neither a task nor the
    driver gets more arrays than that. The order is fixed: a rerun gives the same digits.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        arrays = [np.frombuffer(x, kind) for x in rows.sort_values("part")["sums"]]
        return pd.DataFrame({"part": [rows["part"].iloc[0] // ADDED], "sums": [sum(arrays).tobytes()]})

    parts = stored(parts.select(F.spark_partition_id().cast("long").alias("part"), "sums"), "sums")
    while parts.count() > ADDED:
        parts = stored(parts.groupBy(F.floor(F.col("part") / ADDED)).applyInPandas(add, "part long, sums binary"), "sums")
    arrays = [np.frombuffer(r["sums"], kind) for r in parts.orderBy("part").collect()]
    return sum(arrays) if arrays else None
