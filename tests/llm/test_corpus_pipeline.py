"""Every stage of the corpus pipeline on rows made up for the test."""

import random

import pytest

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by a made-up word that stands for an insult, and one benchmark item."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    word = lambda: "".join(rng.choices("klmnoprstu", k=rng.randrange(3, 9)))
    rows = [(k, " ".join(("zzgr" if k % 4 == 0 and j % 9 == 0 else "") + word() for j in range(70)), "en", "ab"[k % 2], 1) for k in range(500)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(f"item{k}" for k in range(20)))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is not None, i or 0))


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = set(ids(P.without_toxic(spark, docs, folder)))
    assert sum(k % 4 == 0 for k in kept) <= 12 and len(kept) >= 365  # of 125 and 375


def test_later_lines_go(spark, folder):
    docs = spark.createDataFrame([(1, "a\nb\nc", "en", "s", 1), (2, "x\na\nb\nc", "en", "s", 1)], DOCS)
    assert {(r.doc_id, r.text) for r in P.without_repeated_lines(spark, docs, folder).collect()} == {(1, "a\nb\nc"), (2, "x")}


def test_one_document_of_each_group_stays(spark, folder):
    words = [f"w{k}" for k in range(104)]
    near = " ".join(["other", *words[1:30], "one", *words[31:]])  # 94 of 106 shingles in common
    rows = [(i, t, "en", "s", 1) for i, t in [
        (4, " ".join(words)), (3, near), (9, "alone here"), (9, "alone here"), (9, "another text"), (None, near), (None, near), (8, None)]]
    kept = P.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), folder)
    assert ids(kept) == [None, None, 3, 8, 9, 9] and kept.columns == [c.split()[0] for c in DOCS.split(", ")]


def test_documents_with_benchmark_passages_go(spark, folder):
    item = " ".join(f"item{k}" for k in range(20))
    rows = [(1, f"so {item} and", "en", "s", 1), (2, item[:60], "en", "s", 1), (3, None, "en", "s", 1), (4, item + " w" * 900, "en", "s", 1)]
    assert ids(P.without_benchmark(spark, spark.createDataFrame(rows, DOCS), folder)) == [2, 3, 4]


def test_stages_follow_each_other(spark, folder):
    assert [name for name, _ in P.STAGES] == [
        "toxicity", "line dedup", "near-dedup", "benchmark decontamination", "source mix"]
    mixed = P.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(range(500)) and 500 < len(mixed) < 620
