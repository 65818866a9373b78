"""Quality rules whose cutoffs keep the risk of rejecting good documents in bounds.

Each rule compares one measure of a text with a cutoff. In every stratum (language), half
of the documents labelled good propose cutoffs for all rules at several levels of
strictness. The other half tells how many good documents the rules of a level would
reject together. A level is allowed only where an exact binomial test shows that share to
be below the accepted risk, with the error level divided by the number of strata; the
strictest allowed one is used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import exp, lgamma, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.text import stored, texts

SYMBOLS = re.compile("[#*$%&|<>]")
LEAST_WORDS = 50
#: Largest accepted share of good documents that all rules together may reject in a stratum.
RISK = 0.05
#: Chance, over the tests of all strata, that an allowed level breaks that promise anywhere.
ERROR = 0.05
#: Shares of good documents that each rule by itself may reject, from lenient to strict; a document fails above its cutoff.
LEVELS = (0.0005, 0.001, 0.002, 0.004, 0.006, 0.01)
RULES = ("symbol_share", "duplicate_line_share", "repeat_share", "word_length", "capital_share")
_FACTS = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_lines long, n_capitals long")


def text_facts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, lines, capitals."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated, end = 0, 0
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    chars = len(b"".join(words).decode())
    return (len(words), chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, len(lines),
            sum(map(str.isupper, text)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        facts = [text_facts(t.decode()) for t in texts(batch["text"])]
        columns = [pa.array(c, pa.int64()) for c in zip(*facts, strict=True)] if facts else [pa.array([], pa.int64())] * 7
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], *columns],
            names=[c.split()[0] for c in _FACTS.split(", ")])


def _measures() -> dict[str, Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbol_share": share("n_symbols", "n_words"), "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
            "capital_share": share("n_capitals", "word_chars")}


def tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    whole = lgamma(n + 1)
    return min(1.0, sum(exp(whole - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p))
                        for i in range(k + 1)))


def _select(counts: pd.DataFrame, risk: float, error: float) -> pd.DataFrame:
    """Cutoffs of the strictest level that one stratum's row of counts vouches for."""
    row, chosen = counts.iloc[0], None
    for k in range(len(LEVELS)):
        # Levels are tested from lenient to strict up to the first failure, so one error level serves them all.
        if tail(int(row[f"hits_{k}"]), int(row["n"]), risk) > error:
            break
        chosen = k
    return pd.DataFrame({"stratum": [row["stratum"]]} | {r: [None if chosen is None else row[r][chosen]] for r in RULES})


def cutoffs(facts: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Cutoffs by ``stratum``; null where the labelled documents can't vouch for any.

    All documents with ``quality = 1`` in ``labels(doc_id, quality)`` take part: by a hash of
    their id, one half proposes the cutoffs of each level, the other tests them.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    measures = _measures()
    measured = facts.join(good, "doc_id").select(
        F.col("lang").alias("stratum"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"),
        *[m.alias(r) for r, m in measures.items()])
    # Rough quantiles do: whatever they propose is tested.
    quantiles = [F.percentile_approx(r, [1 - share for share in LEVELS], 20_000).alias(r) for r in RULES]
    proposed = stored(measured.where("proposes").groupBy("stratum").agg(*quantiles), "proposed-cutoffs")
    other = proposed.select(F.col("stratum").alias("of"), *[F.col(r).alias(f"most_{r}") for r in RULES])
    fails = [reduce(Column.__or__, [F.col(r) > F.col(f"most_{r}")[k] for r in RULES]) for k in range(len(LEVELS))]
    tested = measured.where("not proposes").join(other, F.col("stratum").eqNullSafe(F.col("of"))).groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(f).alias(f"hits_{k}") for k, f in enumerate(fails)])
    tested = stored(tested.withColumnRenamed("stratum", "of").join(proposed, F.col("of").eqNullSafe(F.col("stratum"))).drop("of"),
                    "tested-cutoffs")
    strata = max(tested.count(), 1)
    schema = "stratum string, " + ", ".join(f"{r} double" for r in RULES)
    return tested.groupBy("stratum").applyInPandas(lambda rows: _select(rows, risk, error / strata), schema)


def quality_rules(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Text facts and verdict for each row of ``docs(doc_id, text, lang, ...)``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of them in
    repeated three-word windows), ``kept`` and ``failed_rules`` (names of the calibrated
    rules broken). A null text counts as empty and fails. A null language is a stratum of
    its own; a stratum without enough good labelled documents gets no calibrated rule.
    Rows are judged one by one, repeated ones alike.
    """
    text = F.col("text").cast("string").alias("text")
    facts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        text).mapInArrow(_measure, _FACTS)
    facts = stored(facts, "text-facts")
    limits = cutoffs(facts, labels, risk, error).select("stratum", F.struct(*RULES).alias("cutoff"))
    failed = F.array_compact(F.array(*[F.when(m > F.col(f"cutoff.{r}"), F.lit(r)) for r, m in _measures().items()]))
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return facts.join(limits, F.col("lang").eqNullSafe(F.col("stratum")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))
