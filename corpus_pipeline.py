"""Prepares a text corpus for training: five stages over the ``documents`` of a folder.

Toxic documents go, then passages of lines that repeat, then near-duplicates but for one
of each group, then documents that hold benchmark passages; what is left is mixed to the
sources' target weights. Each stage reads what the one before it has written.

Nulls and odd rows: a null text passes every stage up to the mix, which takes no empty
documents. A row with a null ``doc_id`` is judged by its text alone, never as a copy. Of
rows that repeat both id and text, one stays. Further columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.llm.contamination import benchmark_hits
from panelworks.llm.line_dedup import remove_repeated_lines
from panelworks.llm.mixing import mixed_corpus
from panelworks.llm.near_duplicates import near_duplicates
from panelworks.llm.queries import fold
from panelworks.llm.text import stored
from panelworks.llm.toxicity import toxicity

#: Documents with at least this part of their shingles in common are near-duplicates.
SIMILAR_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity(docs, labels.where(fold() != 0), labels.where(fold() == 0)).where("not toxic").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of three lines in a row that occur more than once."""
    return remove_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = near_duplicates(docs, SIMILAR_PERCENT)
    dropped = found.where("not kept").select("doc_id").distinct()
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(dropped.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).where("not contaminated").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_corpus(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
