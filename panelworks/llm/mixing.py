"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.3 times its size takes each document once and 0.3 of it
again. Copies are whole, so the fractions have to be rounded, yet the words taken from
the source should still meet its target. Two documents with a fraction are paired: words
move at random from one to the other, without changing their sum or either's expected
share, until one of them is taken wholly or not at all. The other meets the next
document. Every group leaves one document with a fraction; those meet in larger groups,
level by level, up to one for each source, of which a part is taken.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
#: Documents rounded in one group of the first level, and groups that meet in one of the next.
GROUP = 20_000
FAN_IN = 1_000


def source_targets(sizes: list[int]) -> list[float]:
    """Target words of each source, for sizes in the sources' order.

    Sources share ``SHARE`` of all words by weight; what would exceed ``MOST`` times a
    source's size is shared again among the others.
    """
    weights = np.resize(np.array(WEIGHTS, dtype=float), len(sizes))
    caps = MOST * np.array(sizes, dtype=float)
    targets, free, rest = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool), SHARE * float(sum(sizes))
    while free.any():
        share = rest * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        rest -= caps[over].sum()
        free &= ~over
    return targets.tolist()


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the fractions of a group; at most one is left."""
    rows = rows.sort_values(["order", "doc_id", "size"]).reset_index(drop=True)
    size, mass = rows["size"].tolist(), rows["mass"].tolist()
    first = rows.iloc[0]
    draw = np.random.default_rng([crc32(str(first["source"]).encode()), int(first["group"]), int(first["level"])]).random
    draws = draw(len(rows))
    left = None
    for k in range(len(rows)):
        if not 0 < mass[k] < size[k]:
            continue
        if left is None:
            left = k
            continue
        up, down = min(size[left] - mass[left], mass[k]), min(size[k] - mass[k], mass[left])
        total = mass[left] + mass[k]
        if draws[k] * (up + down) < down:  # words move to the one that was left
            full = size[left] - mass[left] <= mass[k]
            mass[left] = float(size[left]) if full else total
            mass[k] = total - mass[left] if full else 0.0
        else:
            full = size[k] - mass[k] <= mass[left]
            mass[k] = float(size[k]) if full else total
            mass[left] = total - mass[k] if full else 0.0
        left = next((i for i in (left, k) if 0 < mass[i] < size[i]), None)
    rows["mass"] = mass
    rows["open"] = [k == left for k in range(len(rows))]
    return rows


def mix_sources(docs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """How often each row of ``docs(doc_id, text, source, ...)`` goes into the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted from
    the source), ``taken`` (words taken, repeats counted), ``copies`` (whole copies) and
    ``part`` (words of one further, cut copy; over 0 for one document a source at most).
    Sources weigh 3, 1 and 2 in turn, in code-point order, a null source last. Null, empty
    and blank texts have no words and are never taken. Random choices depend on ids and
    sizes alone, so a rerun repeats them. Every row is rounded by itself, also where rows
    repeat an id or lack one. ``also`` names further columns to return.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               size.alias("size"), *also), "document-sizes")
    # One row a source: the weights need their order, the targets all their sizes.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in sources])
    table = [(r["source"], r["size"], t, -(-r["n"] // GROUP)) for r, t in zip(sources, targets, strict=True)]
    table = stored(spark.createDataFrame(table, "name string, source_size long, target double, groups long").coalesce(1),
                   "source-targets")
    rate = F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0))
    rows = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("copies"),
        ((rate - F.floor(rate)) * F.col("size")).alias("mass"), F.xxhash64("doc_id", "size").alias("order"),
        F.pmod(F.xxhash64("doc_id", "size"), "groups").alias("group"), F.lit(0).cast("long").alias("level"), *also)
    schema = rows.withColumn("open", F.lit(True)).schema
    done, groups, level = [], max((-(-r["n"] // GROUP) for r in sources), default=1), 0
    while True:
        rows = stored(rows.groupBy("source", "group").applyInPandas(_round, schema), "rounded")
        if groups == 1:
            break
        done.append(rows.where("not open"))
        level, groups = level + 1, -(-groups // FAN_IN)
        rows = rows.where("open").drop("open").withColumn("group", F.floor(F.col("group") / FAN_IN)).withColumn(
            "level", F.lit(level).cast("long"))
    for part in done:
        rows = rows.union(part)
    copies = F.col("copies") + F.when(~F.col("open") & (F.col("mass") > 0), 1).otherwise(0)
    part = F.when(F.col("open"), F.round("mass")).otherwise(0).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size") + part).alias("taken"),
                       copies.cast("long").alias("copies"), part.alias("part"), *also)


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as the mix takes it, numbered by a last column ``copy``.

    A cut copy holds the first words of its text, joined by one space. Rows that aren't taken
    go. Each row counts by itself, also where rows repeat an id or lack one. Columns ``copy``
    and ``_row`` of ``docs`` give way.
    """
    # Row numbers hold once they are written.
    docs = stored(docs.drop("copy").withColumn("_row", F.monotonically_increasing_id()), "rows-to-mix")
    mix = mix_sources(docs, ("_row",)).select("_row", F.col("copies").alias("_copies"), F.col("part").alias("_part")).where(
        "_copies + _part > 0")
    whole = F.sequence(F.lit(1).cast("long"), F.col("_copies") + F.when(F.col("_part") > 0, 1).otherwise(0))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_part").cast("int")), " ")
    return docs.join(mix, "_row").withColumn("copy", F.explode(whole)).select(
        *[F.when(F.col("copy") > F.col("_copies"), cut).otherwise(F.col("text")).alias("text") if c == "text" else docs[c]
          for c in docs.columns if c != "_row"], "copy")
