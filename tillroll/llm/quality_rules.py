"""Quality rules: counts that every text must meet, then a likelihood ratio against trusted text.

Words and pairs of words are hashed into a fixed number of buckets. Two multinomial models over the
buckets are counted, one of trusted texts and one of the whole corpus. A document's score is the mean
over its words and pairs of log(trusted probability / corpus probability); a fixed threshold on it
decides every document alike, without sampling. All of it runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import covered, let, matches, run_codes
from tillroll.llm.lookup import mark_likely

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
BUCKETS = 1 << 15
#: Mean log ratio below which a document resembles the corpus's junk more than trusted text.
THRESHOLD = -0.15
#: Added to a bucket's count in trusted texts and to the count expected from the corpus.
SMOOTHING = 5.0


def repeated_run_words(words: Column, size: int = 5) -> Column:
    """Words inside runs of ``size`` words that occur twice or more in the text, each counted once."""
    def count(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("at"))))
        return let(placed, lambda p: covered(F.array_sort(F.transform(
            F.filter(p, lambda x, i: (x["code"] == F.get(p, i - 1)["code"])
                     | (x["code"] == F.get(p, i + 1)["code"])),
            lambda x: F.struct(x["at"].alias("begin"), (x["at"] + size).alias("end"))))))

    return let(run_codes(words, size), lambda codes: F.when(
        F.size(F.array_distinct(codes)) < F.size(codes), count(codes)).otherwise(F.lit(0).cast("bigint")))


def rule_counts(text: Column, words: Column) -> dict[str, Column]:
    """The counts that the fixed rules look at. ``text`` must not be null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_run_words(words),
    }


def buckets(words: Column, n: int = BUCKETS) -> Column:
    """The buckets of all words and pairs of neighbouring words."""
    def both(codes: Column) -> Column:
        pairs = F.greatest(F.size(codes) - 1, F.lit(0))
        return F.concat(codes, F.zip_with(
            F.slice(codes, 1, pairs), F.slice(codes, 2, pairs), lambda a, b: F.xxhash64(a, b)))

    return F.transform(let(run_codes(words, 1), both), lambda c: c.bitwiseAND(n - 1).cast("int"))


def _trusted(corpus: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents that ``trusted_ids`` names.

    Nearly all others are dropped where they are read. What is left is joined by a shuffle at every
    size, so that texts of other documents stay where they are.
    """
    ids = trusted_ids.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_trusted")).distinct()
    likely = mark_likely(corpus.select("doc_id", "text"), ["doc_id"], ids, ["_trusted"]).where("_likely")
    return likely.select("doc_id", "text").join(
        ids.hint("shuffle_hash"), F.col("doc_id") == F.col("_trusted"), "left_semi")


def _counted(docs: DataFrame, n: int) -> list[int]:
    """How many words and pairs of the texts fall into each bucket."""
    counts = (docs.select(F.explode(buckets(matches(F.col("text"), WORD), n)).alias("bucket"))
              .groupBy("bucket").count())
    out = [0] * n
    for r in counts.collect():
        out[r["bucket"]] = r["count"]
    return out


def log_ratios(corpus: DataFrame, trusted_ids: DataFrame, n: int = BUCKETS) -> list[float]:
    """Per bucket, log(probability in trusted texts / probability in the corpus).

    Every document is counted. ``trusted_ids`` (column ``doc_id``) names the trusted ones, in any
    number. Both counts are smoothed by what the corpus alone would lead to expect, so a bucket that
    hardly occurs says nothing: trusted texts gain no advantage from words that only they have. Only
    the ``n`` pairs of counts reach the driver.
    """
    every, trusted = _counted(corpus, n), _counted(_trusted(corpus, trusted_ids), n)
    share = sum(trusted) / max(sum(every), 1)
    return [math.log((ours + SMOOTHING) / (share * both + SMOOTHING)) for ours, both in zip(trusted, every)]


def apply_quality_rules(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``log_ratio`` and the verdict ``kept`` to every document.

    The fixed rules reject texts of fewer than 10 words and texts with over 20 % of their words in
    repeated runs; null and empty texts have no words and fail. Others are kept if their mean log
    ratio reaches the threshold. Columns of these names are replaced.
    """
    table = F.split(F.lit(",".join(f"{x:.4g}" for x in ratios)), ",").cast("array<double>")
    score = let(buckets(F.col("_words"), len(ratios)), lambda b: F.aggregate(
        b, F.lit(0.0), lambda total, i: total + F.get(table, i)) / F.greatest(F.size(b), F.lit(1)))
    values = {**rule_counts(F.coalesce("text", F.lit("")), F.col("_words")), "log_ratio": score}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    others = [c for c in docs.columns if c not in {*values, "base_failed", "kept"}]
    # Generated rows are computed once, also under a filter on the verdict.
    return (
        docs.select(*others).withColumn("_words", matches(F.col("text"), WORD))
        .select(*others, F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    )
