import random

import numpy as np
import pytest

from panelworks.llm import contamination as C
from panelworks.llm.fm_index import FMIndex
from panelworks.llm.line_dedup import remove_repeated_lines
from panelworks.llm.passage_dedup import remove_repeated_passages
from panelworks.llm.text import gram_hashes, word_hashes


def test_word_hashes_follow_the_words():
    data = " b a\tbb  a\n é b".encode()
    hashes = word_hashes(data)
    assert len(hashes) == 6 and hashes[0] == hashes[5] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 4
    assert word_hashes(b"abcd abxy", 2)[0] == word_hashes(b"abcd abxy", 2)[1]
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0
    assert len(gram_hashes(hashes, 5)) == 2 and len(gram_hashes(hashes[:3], 5)) == 1


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        text = rng.integers(1, 5, int(rng.integers(0, 200)))
        index = FMIndex(text, 5, sample=int(rng.integers(1, 6)))
        phrases = [rng.integers(1, 5, int(rng.integers(1, 5))) for _ in range(20)]
        rows = np.zeros((20, 4), dtype=int)
        for row, phrase in zip(rows, phrases, strict=True):
            row[4 - len(phrase):] = phrase
        low, high = index.search(rows, np.array([len(p) for p in phrases]))
        for a, b, phrase in zip(low, high, phrases, strict=True):
            places = [k for k in range(len(text) - len(phrase) + 1) if (text[k:k + len(phrase)] == phrase).all()]
            assert sorted(index.locate(np.arange(a, max(a, b)))) == places


# Lines

def shorter(spark, rows):
    frame = spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, place string")
    return sorted(map(tuple, remove_repeated_lines(frame).drop("place").collect()), key=lambda r: (r[0] is not None, r[0] or 0))


def test_later_windows_go_with_overlaps_merged(spark):
    assert shorter(spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb\nx"), (4, "p\nq\nr\np\nq\nr")]) == [
        (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 4), (3, "a\nb\nx", 0), (4, "p\nq\nr", 3)]


def without_lines(docs):
    """The same by looking up every window in all windows before it."""
    first, out = {}, []
    for i, text in docs:
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            j, at = first.setdefault(tuple(lines[x].strip() for x in full[k:k + 3]), (i, k))
            if (j, at) != (i, k):
                gone |= set(full[max(k, at + 3) if j == i else k:k + 3])
        out.append((i, "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)))
    return out


def test_lines_match_brute_force(spark):
    rng = random.Random(9)
    docs = [(i, "\n".join(rng.choices(["a", "b", " a ", "c", "", "d", "e"], k=rng.randrange(12)))) for i in range(150)]
    docs += [(150, "s\ns\ns\ns"), (151, "t\nu\nt\nu\nt\nu\nt")]
    found = shorter(spark, docs)
    assert found == without_lines(docs)
    assert found[-2:] == [(150, "s\ns\ns", 1), (151, "t\nu\nt", 4)]


def test_odd_rows_of_lines(spark):
    assert shorter(spark, [(None, "a\nb\nc"), (1, "a\nb\nc"), (2, None), (3, ""), (4, "a\nb"), (5, "k\nl\nm"), (5, "k\nl\nm")]) == [
        (None, "a\nb\nc", 0), (1, "", 3), (2, None, 0), (3, "", 0), (4, "a\nb", 0), (5, "k\nl\nm", 0), (5, "k\nl\nm", 0)]
    assert shorter(spark, []) == []


# Passages

def without_passages(docs):
    out = {}
    seen = {}
    for i, text in sorted(docs):
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)}
        out[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
        for w in windows:
            new = seen.setdefault(w, i)
            assert new <= i
        # windows repeated within one document don't count
    return out


def passages(rng):
    word = lambda: "".join(rng.choices("abcdef", k=4))
    common = [[word() for _ in range(n)] for n in (50, 70, 49, 130)]
    docs = []
    for i in range(40):
        words = [word() for _ in range(rng.randrange(0, 90))]
        for part in rng.sample(common, 2):
            part = list(part)
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = word()
            words += part + [word() for _ in range(rng.randrange(0, 5))]
        docs.append((i, " ".join(words)))
    return docs + [(40, docs[3][1]), (41, docs[3][1])]


@pytest.mark.parametrize("shard", [8000, 2])
def test_passages_match_brute_force(spark, shard):
    docs = passages(random.Random(7))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = remove_repeated_passages(frame, shard).select("row.doc_id", "kept_text", "n_words", "n_removed").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == without_passages(docs)


@pytest.mark.parametrize("shard", [8000, 1])
def test_passages_go_from_all_places_in_a_document(spark, shard):
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    paragraph = words("p", 300)
    rows = [(3, words("a", 20) + paragraph[120:175] + words("b", 20)), (5, paragraph + words("c", 9) + paragraph + words("d", 4)),
            (5, words("e", 30) + paragraph)]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = remove_repeated_passages(frame, shard).select("row.doc_id", "kept_text", "n_removed").collect()
    left = paragraph[:120] + paragraph[175:]
    assert sorted(map(tuple, found)) == sorted([
        (3, " ".join(rows[0][1]), 0), (5, " ".join(left + words("c", 9) + left + words("d", 4)), 110),
        (5, " ".join(words("e", 30) + left), 55)])


def test_odd_rows_of_passages(spark):
    long = " ".join(f"w{k}" for k in range(60))
    frame = spark.createDataFrame([(None, long, 1), (2, long, 1), (2, long, 1), (3, long, 1), (4, None, 1), (5, " a\n", 1)],
                                  "doc_id long, text string, n_words int")
    found = remove_repeated_passages(frame).select("row.doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, found), key=str) == [
        (2, 60, 0), (2, 60, 0), (3, 60, 60), (4, 0, 0), (5, 1, 0), (None, 60, 0)]
    assert remove_repeated_passages(frame.limit(0)).count() == 0


# Benchmark passages

def items(texts):
    return [(str(k), t) for k, t in enumerate(texts)]


def test_hits_are_merged_and_judged_by_share(spark, monkeypatch):
    monkeypatch.setattr(C, "SHARD", 30)
    item = "The q1 quick-brown fox jumps over a lazy dog and then it sleeps well, late"
    docs = [(1, "before " + item.upper() + " after"), (2, "it sleeps well"), (3, "Short one"), (4, "short, one! " + "x " * 60),
            (5, None), (6, ""), (None, "short one")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame([*items([item, "short one", "", None]), (None, "before")], "item_id string, text string")
    found = C.benchmark_hits(frame, benchmark).select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {
        1: (18, 16, ["0"], True), 2: (3, 0, [], False), 3: (2, 2, ["1"], True), 4: (62, 2, ["1"], False),
        5: (0, 0, [], False), 6: (0, 0, [], False), None: (2, 2, ["1"], True)}


def test_several_passes_give_the_same(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items(["a b c", "c d", "f", "x"]), "item_id string, text string")
    whole = C.benchmark_hits(frame, benchmark).collect()
    monkeypatch.setattr(C, "PASS_CHARS", 1)
    assert C.benchmark_hits(frame, benchmark).collect() == whole
    assert whole[0]["n_hit"] == 5 and whole[0]["items"] == ["0", "1", "2"]
    assert C.benchmark_hits(frame, benchmark.limit(0)).first()["n_hit"] == 0
    assert C.benchmark_hits(frame.limit(0), benchmark).count() == 0
