"""The operators over texts and embeddings applied to the tables of a folder.

Each function takes the session and a folder with ``documents``, ``labels``, ``benchmark``
and ``embeddings`` tables, runs one operator over all rows and returns its result with
digests in place of texts, span lists and ids, so that results of two runs compare easily.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm.contamination import benchmark_hits
from panelworks.llm.language_model import language_model_scores
from panelworks.llm.line_dedup import remove_repeated_lines
from panelworks.llm.mixing import mix_sources
from panelworks.llm.near_duplicates import near_duplicates
from panelworks.llm.passage_dedup import remove_repeated_passages
from panelworks.llm.quality import quality_rules
from panelworks.llm.secrets import secret_spans
from panelworks.llm.token_counts import token_counts
from panelworks.llm.token_files import read_token_ids, write_token_ids
from panelworks.llm.toxicity import toxicity
from panelworks.llm.whitening import whitened
from panelworks.session import work_path

FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold() -> Column:
    """Part of the documents, from 0 to 4, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text facts of each document and whether the calibrated rules keep it."""
    return quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learnt without the labels of fold 0."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity(docs, labels.where(fold() != 0))
    held_out = F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    return scored.select("row.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learnt without the texts of fold 1."""
    scores = language_model_scores(_table(spark, folder, "documents"), F.coalesce(fold() != 1, F.lit(True)))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from each document, and a digest of the text that is left."""
    return remove_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_removed_lines", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document, and a digest of the words that are left."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items found."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix_sources(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in each document."""
    return secret_spans(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary of ``TOKENIZER_DIR``."""
    return token_counts(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    return whitened(_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place and digest of each document's token ids, read back from the files they were written to."""
    files = work_path(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return read_token_ids(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
