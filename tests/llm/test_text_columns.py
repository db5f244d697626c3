"""Decontamination and quality rules against plain Python versions, on small odd rows."""

import collections
import re

from pyspark.sql import functions as F

from tillroll.llm import decontamination, quality_rules

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
# Made-up texts: nulls, blanks, repeats, other scripts and a passage in another case.
TEXTS = [
    (1, None), (2, ""), (3, " \t\n "), (4, f"Intro! {PASSAGE.upper()}, and more."), (4, f"Intro! {PASSAGE.upper()}, and more."),
    (5, "ÉTÉ été Été " * 20), (6, PASSAGE.replace("seven", "7")), (7, "tiny item"), (None, PASSAGE),
    (8, "a line\na line\n\n | # % \nanother line\r\na line"), (9, "漢字 and 漢字 " * 3000),
]
ITEMS = [(1, PASSAGE), (10, PASSAGE), (2, "Tiny item!"), (3, None), (4, "..."), (5, PASSAGE)]


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(decontamination.WORD, low)


def test_benchmark_text_is_found_whole_and_nothing_else(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("n_hit", F.lit("clash"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    runs = collections.defaultdict(set)
    for item, text in ITEMS:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            runs[tuple(w[i : i + size])].add(item)
    expected = []
    for doc, text in TEXTS:
        w, hit, found = words(text), set(), set()
        for run, ids in runs.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i : i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found |= ids
        expected.append((doc, len(w), len(hit), sorted(map(str, found))))
    marked = decontamination.find_benchmark_text(docs, items)
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in marked.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    cut = {r.doc_id: r.text for r in decontamination.cut_spans(marked).collect()}
    assert cut[4] == "Intro! and more." and cut[6] == TEXTS[6][1] and cut[1] is None
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 5, 6, 8, 9]
    assert decontamination.find_benchmark_text(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_text(docs.limit(0), items).count() == 0


def test_rule_counts_match_a_plain_version(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").where("doc_id is not null")
    judged = quality_rules.apply_quality_rules(docs, [0.0] * 64, threshold=0.0)
    for r in judged.collect():
        text = r.text or ""
        w = re.findall(quality_rules.WORD, text)
        times = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if times[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(quality_rules.WORD, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or len(repeated) * 100 > 20 * len(w)) and r.kept == (not r.base_failed)


def test_likelihood_ratio_prefers_text_like_the_trusted(spark):
    good = [(i, f"the quiet river number {i} runs past the old mill and the green hill") for i in range(60)]
    junk = [(100 + i, f"BUY!! now*** {i} cheap$$$ pills!! click### here&&& deal%%% win!! free*** cash$$$") for i in range(60)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    judged = quality_rules.apply_quality_rules(docs, quality_rules.log_ratios(docs, trusted, 1024))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(60))
