"""Scoring models: exact small cases, and held-out accuracy on the stored tables."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import jobs, language, line_quality, toxicity


def _auc(truth, score):
    good, bad = score[truth == 1], score[truth == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


@pytest.mark.parametrize("job, label, least", [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.97)])
def test_held_out_labels_are_told_apart(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropna().dropDuplicates(["doc_id"])
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert _auc(rows[label].to_numpy(), rows["score"].to_numpy()) > least


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.predicted_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert rows.where("lang = lang_pred").count() > 0.98 * rows.count()


def test_word_probability_sums_all_segmentations():
    chance = {"a": 0.3, "ab": 0.2, "b": 0.1, "ba": 0.25, "abb": 0.1}
    table = language.PieceTable([p.encode() for p in chance])
    model = language.LanguageModel(["x"], table, np.array([*chance.values(), 1e-7])[:, None])

    def ways(word):
        return sum(chance.get(word[:k], 1e-7 if k == 1 else 0) * ways(word[k:])
                   for k in range(1, len(word) + 1)) if word else 1.0

    texts = ["abba", "b ab", "", "abcab", None, "é"]
    expected = [sum(np.log(ways(w)) for w in (t or "").split()) for t in texts[:-1]] + [2 * np.log(1e-7)]
    assert np.allclose(model.odds(pa.array(texts))[:, 0], expected)
    assert model.predict(pa.array(["12 !", None, "—", "ab"]))[0] == ["und", "und", "und", "x"]


def test_long_pieces_and_words_count_whole():
    pieces = ["abcdefghi", "a", "b", "c", "d", "e", "f", "g", "h", "i"]
    chance = np.array([0.5, *[0.05] * 9, 1e-7])[:, None]
    model = language.LanguageModel(["x"], language.PieceTable([p.encode() for p in pieces]), chance)
    one = 0.5 + 0.05**9
    for times in (1, 3, 400):
        assert np.allclose(model.odds(pa.array(["abcdefghi" * times])), times * np.log(one))
    grid, _, _ = model._distinct(pa.array(["abcdefghi" * 400]))
    used = grid.expected(chance, np.ones((1, 1)))[:, 0]
    assert np.allclose(used[:2], [400 * 0.5 / one, 400 * 0.05**9 / one])


def test_vocabulary_keeps_every_piece_of_letters():
    pieces = language.vocabulary(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    assert max(map(len, pieces)) == 24 and all(p.decode().isalpha() for p in pieces)


def test_every_good_document_is_trusted(spark, scratch):
    """Made-up texts that are all labelled good: trusted text and corpus are the same."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.format_string("a%d b%d", "id", "id").alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    assert jobs.rule_verdicts(spark, scratch).where("abs(log_ratio) > 1e-9").count() == 0


def test_line_probabilities_match_enumeration():
    rng = np.random.default_rng(1)
    sizes = [3, 0, 1, 5]
    first, change = np.r_[0, np.cumsum(sizes)], rng.normal(size=(2, 2))
    odds = rng.normal(size=first[-1])
    good, pairs = line_quality.forward_backward(odds, first, change)
    count = np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        ways = [(y, np.exp(sum(o * v for o, v in zip(odds[a:b], y)) + sum(change[i, j] for i, j in zip(y, y[1:]))))
                for y in itertools.product((0, 1), repeat=b - a)]
        total = sum(w for _, w in ways)
        assert np.allclose(good[a:b], [sum(w for y, w in ways if y[i]) / total for i in range(b - a)])
        for y, w in ways:
            for i, j in zip(y, y[1:]):
                count[i, j] += w / total
    assert np.allclose(pairs, count)


def test_odd_texts_get_scores(spark):
    # Made-up rows, one with a very long word.
    rows = [(1, None, 1, 0), (2, "", 0, 1), (3, "\n\n \n", 0, 0), (4, "x" * 200_000, 1, 0), (4, "no\nno", 1, 1), (None, "a b", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int, quality int")
    labels = docs.select("doc_id", F.col("toxicity").alias("toxic"), "quality")
    for some in (labels, labels.limit(0)):
        for scored, column in (
            (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, some)), "toxicity"),
            (line_quality.score_quality(docs, line_quality.fit_line_field(docs, some)), "quality"),
        ):
            assert scored.count() == 6 and scored.where(F.col(column).between(0, 1)).count() == 6
