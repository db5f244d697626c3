"""Vector search and compression against brute force, on small rows with odd ones among them."""

import hashlib
import math
import random

import numpy as np
import pytest

from tillroll.llm import top_search, vector_codes

SCHEMA = "vec_id long, vector array<double>, label int, score string"


def made_up_vectors(n, width, seed):
    """Random vectors, many of them equal, with missing and unusable ones in between."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [rng.gauss(0, 0.3) for _ in range(width)] if i % 3 else [0.25] * width
        rows.append((i, vector, rng.choice([None, 1, 2]), "clash"))
    odd = [None, [None] * width, [math.nan] + [0.0] * (width - 1), [math.inf] * width]
    return rows + [(n + i, vector, 1, None) for i, vector in enumerate(odd)]


def usable(rows, scale):
    return {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("span, k", [(1 << 17, 5), (60, 5), (60, 400)])
def test_search_equals_brute_force(spark, monkeypatch, span, k):
    monkeypatch.setattr(top_search, "SPAN", span)
    monkeypatch.setattr(top_search, "SMALL_PACK", 8)
    monkeypatch.setattr(top_search, "PACK", 16)
    rows = made_up_vectors(300, 6, 1)
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.where("vec_id % 7 = 0").withColumnRenamed("vec_id", "query_id")
    numbers, expected = usable(rows, 64), []
    for query in (i for i in numbers if i % 7 == 0):
        scores = [(-sum(a * b for a, b in zip(numbers[query], v)), i) for i, v in numbers.items() if i != query]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    found = top_search.find_top(vectors, queries.union(queries), k)
    assert sorted(map(tuple, found.collect())) == expected


def test_blocks_out_of_reach_are_not_scored(monkeypatch):
    """Near vectors lie in one block; a query for them leaves the others alone."""
    monkeypatch.setattr(top_search, "BLOCK", 4)
    vectors = np.repeat(np.eye(5) * 10, 4, axis=0)
    blocks = top_search.Blocks(vectors, np.arange(20))
    best = top_search.Best(np.array([-np.inf]), np.array([2**63 - 1]), 3)
    blocks.vectors[4:] = np.nan  # a score from any other block would be no number
    with np.errstate(all="raise"):
        blocks.search(vectors[:1].copy(), np.array([0]), best)
    assert best.ids.tolist() == [[1, 2, 3]] and best.score.tolist() == [[100.0] * 3]


def test_search_without_rows(spark):
    vectors = spark.createDataFrame(made_up_vectors(9, 3, 2), SCHEMA)
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    assert top_search.find_top(vectors.limit(0), queries).count() == 0
    assert top_search.find_top(vectors, queries.limit(0)).count() == 0


def compressed(rows, scale=1024):
    """The codes by plain loops over Python integers."""
    numbers = usable(rows, scale)
    ids = sorted(numbers)
    width = len(numbers[ids[0]]) // 4
    parts = [{i: numbers[i][p * width:(p + 1) * width] for i in ids} for p in range(4)]
    books = [[parts[p][i] for i in ids[:256]] for p in range(4)]

    def nearest(p, i):
        return min((sum((a - b) ** 2 for a, b in zip(parts[p][i], entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(4):
        for p in range(4):
            members = {}
            for i in ids:
                members.setdefault(nearest(p, i)[1], []).append(parts[p][i])
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else entry
                        for e, entry in enumerate(books[p])]
    codes = {i: [nearest(p, i) for p in range(4)] for i in ids}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {r[0]: r[2] for r in rows}
    errors = {i: sum(d for d, _ in codes[i]) for i in ids}
    return [(i, "".join(f"{e:02x}" for _, e in codes[i]), errors[i],
             sum(errors[j] for j in ids if labels[j] == labels[i]), digest) for i in ids]


@pytest.mark.parametrize("n", [5, 420])
def test_codes_equal_plain_loops(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "LEAVES", 4)
    rows = made_up_vectors(n, 8, n)
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == compressed(rows)


def test_compression_without_usable_vectors(spark):
    rows = made_up_vectors(0, 8, 3)
    assert vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
