"""Repeated passages, near-duplicates and components against brute force, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa

from tillroll.llm import near_duplicates, repeats
from tillroll.llm.graph import components


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8)))
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 120)]
    rows = [(None, " ".join(shared[3])), (0, None), (1, ""), (2, " \n ")]
    for doc in range(3, 40):
        parts = [[word() for _ in range(rng.randint(0, 90))] for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        rows.append((doc, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(50, "again and " * 200), (51, "again and " * 90), (7, rows[10][1]), rows[12]]
    return rows


def test_passages_of_earlier_documents_go(spark):
    rows = _texts()
    split = [(10**18 if d is None else d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for doc, w in split:
        for i in range(len(w) - 49):
            first[tuple(w[i : i + 50])] = min(doc, first.get(tuple(w[i : i + 50]), doc))
    expected = []
    for doc, w in split:
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < doc for j in range(i, i + 50)}
        expected.append((doc, len(w), len(gone), [x for j, x in enumerate(w) if j not in gone]))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, n_words string")
    got = [(10**18 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, (r.text or "").split())
           for r in repeats.cut_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(6)
    base = [[f"w{rng.randint(0, 9999)}" for _ in range(200)] for _ in range(12)]
    rows, group = [(900, None), (901, ""), (902, "two words"), (903, "two words"), (904, " ")], {}
    for g, words in enumerate(base):
        for copy in range(g):
            own = list(words)
            own[rng.randrange(200)] = f"new{copy % 3}"
            rows.append((g * 20 + copy, " ".join(own)))
            group[g * 20 + copy] = g * 20
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert {d: got[d] for d in group} == group and got[903] == 902
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {g * 20 for g in range(1, 12)} | {900, 901, 902, 904}
    assert near_duplicates.find_classes(docs.limit(0)).count() == 0


def test_samples_agree_as_often_as_texts_resemble():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    left, right = [], []
    for _ in range(200):
        a = [rng.choice(words) for _ in range(300)]
        b = a[: 300 - rng.randint(0, 100)] + [rng.choice(words) for _ in range(40)]
        left.append(" ".join(a))
        right.append(" ".join(b))
    weights = np.ones(near_duplicates.CELLS)
    drawn = []
    for texts in (left, right):
        shingles = near_duplicates._shingles(pa.array(texts))
        drawn.append(near_duplicates._samples(*near_duplicates._occurrences(*shingles, weights), len(texts)))
    agree = (drawn[0] == drawn[1]).mean((1, 2))
    true = near_duplicates.weighted_jaccard(pa.array(left), pa.array(right), weights)
    assert abs(agree - true).mean() < 0.05


def test_near_copies_that_repeat_a_phrase_share_a_class(spark):
    """Made-up pairs of texts: one phrase 200 times, then words of their own."""
    rows = []
    for pair in range(30):
        phrase = " ".join(f"p{pair}x{i}" for i in range(5))
        for copy in range(2):
            own = " ".join(f"o{pair}x{copy}x{i}" for i in range(40))
            rows.append((2 * pair + copy, " ".join([phrase] * 200 + [own])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert got == {doc: doc - doc % 2 for doc, _ in rows}


def test_one_row_of_each_class_stays(spark):
    """Made-up rows that repeat an id, lack one, or both."""
    def text(kind, change=""):
        return " ".join([f"{kind}{i}" for i in range(200)] + [change])

    rows = [(1, text("a")), (1, text("a")), (1, text("a", "new")), (2, text("a")), (None, text("a", "other")),
            (None, text("b")), (None, text("b")), (None, text("b", "new")), (None, text("c")), (3, text("c")),
            (1, text("d")), (4, text("e")), (None, text("f")), (5, " "), (5, " "), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, (r.text or "").strip()[:1]) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted(
        [(1, "a"), (None, "b"), (3, "c"), (1, "d"), (4, "e"), (None, "f"), (5, ""), (5, ""), (None, ""), (None, "")], key=str)


def test_components_of_random_links(spark):
    rng = random.Random(8)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 112)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for a, b in links if a != b for x in (a, b)}


def test_copies_near_the_threshold_are_linked_as_by_brute_force(spark):
    """Made-up copies whose similarity to each other lies on both sides of the threshold."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(120):
        own = list(base)
        for place in rng.sample(range(300), rng.randint(1, 9)):
            own[place] = f"new{rng.randint(0, 10**6)}"
        rows.append((doc, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = near_duplicates.shingle_weights(docs)
    pairs = [(a, b) for a in range(120) for b in range(a)]
    sides = [pa.array([rows[p[i]][1] for p in pairs]) for i in (0, 1)]
    expected = list(range(120))
    for (a, b), similarity in zip(pairs, near_duplicates.weighted_jaccard(*sides, weights)):
        if similarity >= near_duplicates.SIMILAR and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if e == high else e for e in expected]
    got = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert 1 < len(set(expected)) < 100
    assert [got[d] for d in range(120)] == expected
