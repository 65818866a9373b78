import random
from itertools import combinations

import pytest

from panelworks.llm import near_duplicates as N
from panelworks.llm.graph import connected_components

SCHEMA = "doc_id long, text string, n_shingles string, kept int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Smallest id reachable over all pairs that are similar enough."""
    sets = {i: shingles(t) for i, t in texts.items()}
    low = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    out = {}
    for base in range(12):
        words = [word() for _ in range(120)]
        for _ in range(12):  # copies drift away from each other, so that links form chains
            out[len(out)] = " ".join(words)
            words = list(words)
            words[rng.randrange(len(words))] = word()
    order = list(out.values())
    rng.shuffle(order)
    return dict(enumerate(order))


def run(spark, rows):
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
    return sorted(map(tuple, N.near_duplicates(frame).collect()), key=lambda r: (r[0] is None, r))


def test_groups_match_all_pairs(spark, texts):
    found = run(spark, texts.items())
    low = expected(texts)
    assert {r[0]: r[2] for r in found} == low
    assert all(r[3] == (r[0] == r[2]) and r[1] == len(shingles(texts[r[0]])) for r in found)


def test_large_nodes_branch_and_are_dealt_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(N, "NODE", 40)
    low = expected(texts)
    assert {r[0]: r[2] for r in run(spark, texts.items())} == low


def test_links_among_many_alike_documents(spark, monkeypatch):
    monkeypatch.setattr(N, "NODE", 20)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    form, rows = [word() for _ in range(200)], []
    for _ in range(60):  # a filled-in form, and a copy of it with one more word changed
        filled = form[:170] + [word() for _ in range(30)]
        changed = list(filled)
        changed[rng.choice([20, 60, 100, 140])] = word()
        changed[185] = word()
        rows += [" ".join(filled), " ".join(changed)]
    rng.shuffle(rows)
    low = expected(dict(enumerate(rows)))
    assert len(set(low.values())) == 60
    assert {r[0]: r[2] for r in run(spark, enumerate(rows))} == low


def test_odd_rows(spark):
    rows = [(5, "A b c"), (3, "a  B\nc"), (4, "a b d"), (6, None), (7, ""), (8, " \n "), (9, "a b c"), (9, "a b c"),
            (None, "a b c"), (10, "x " * 50_000)]
    assert run(spark, rows) == [
        (3, 1, 3, True), (4, 1, 4, True), (5, 1, 3, False), (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True),
        (9, 1, 3, False), (9, 1, 3, False), (10, 1, 10, True), (None, 1, None, True)]


def test_rows_that_share_an_id(spark):
    a, b = [f"{w}{k}" for w in "ab" for k in range(100)], [f"{w}{k}" for w in "cd" for k in range(100)]
    near = lambda words: " ".join([*words[:-1], "other"])
    rows = [(5, " ".join(a)), (5, " ".join(b)), (7, near(a)), (3, " ".join(b)), (8, near(b)), (9, "alone")]
    for order in (rows, rows[::-1]):
        assert {(r[0], r[2]) for r in run(spark, order)} == {(3, 3), (5, 3), (7, 3), (8, 3), (9, 9)}


def test_similarity_is_a_parameter(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles, of which a changed word takes 5
    changed = [*words[:20], "x", *words[21:60], "y", *words[61:]]
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [N.near_duplicates(frame, percent).where("kept").count() for percent in (81, 82)] == [1, 2]


def test_empty_table(spark):
    assert run(spark, []) == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {99: 99, 100: 99}
