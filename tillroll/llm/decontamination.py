"""Benchmark decontamination: find benchmark passages in training documents.

The runs of ten words of all benchmark items are hashed and broadcast. Every document is scanned with
a window of ten words; a window whose hash is known is compared word by word, so a hit is a true
match. Everything is a DataFrame expression: the scan, the probe and the comparison happen in one
pass over the documents, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import covered, let, matches, run_codes

WINDOW = 10
#: Runs of words that may be broadcast, at about 200 bytes each. Beyond it Spark shuffles both sides.
BROADCAST_RUNS = 500_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lower-case letters, digits and everything outside ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; other letters stay as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return matches(lowered, WORD)


def benchmark_runs(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct run of ``window`` words of the items, with the items that hold it.

    An item of fewer words, but not none, is one run. Returns (code, run, size, items).
    """
    words = benchmark.select(F.col("item_id"), normal_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", size.alias("size"),
                F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
        .select("item_id", "size", F.slice("words", F.col("at"), F.col("size")).alias("run"))
        .groupBy("run", "size")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("code", F.xxhash64("run"))
    )


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    Adds ``n_words`` and ``n_hit`` (words, and those inside a shared run), ``items`` (ids of the
    items found, sorted as strings) and ``spans`` (the shared runs as word positions, begin to end).
    A null or empty text has no words and no hits. Rows that repeat an id and text get equal
    results. Items with a null id count as hits but are not listed. Columns of ``docs`` with the
    names of added ones are replaced.
    """
    runs = benchmark_runs(benchmark, window)
    sizes = {r["size"]: r["n"] for r in runs.groupBy("size").agg(F.count("*").alias("n")).collect()}
    if 0 < sum(sizes.values()) <= BROADCAST_RUNS:
        runs = F.broadcast(runs)
    added = ["n_words", "n_hit", "items", "spans"]
    docs = docs.drop(*added)
    keyed = docs.withColumn("_digest", F.md5(F.coalesce("text", F.lit(""))))
    if sizes:
        scans = F.array(*[
            F.struct(F.lit(k).alias("scan"), run_codes(F.col("_words"), k).alias("codes"))
            for k in sorted(sizes)
        ])
        found = (
            keyed.select("doc_id", "_digest", normal_words(F.col("text")).alias("_words"))
            .select("doc_id", "_digest", "_words", F.inline(scans))
            .select("doc_id", "_digest", "_words", "scan", F.posexplode("codes").alias("at", "code"))
            .join(runs, "code")
            .where((F.col("scan") == F.col("size"))
                   & (F.slice("_words", F.col("at") + 1, F.col("size")) == F.col("run")))
            .groupBy("doc_id", "_digest")
            .agg(F.array_sort(F.collect_set(F.struct(
                     F.col("at").alias("begin"), (F.col("at") + F.col("size")).alias("end")))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))
                              .cast("array<string>")).alias("items"))
        )
    else:
        found = keyed.select("doc_id", "_digest").limit(0).select(
            "doc_id", "_digest", F.lit(None).cast("array<struct<begin:int,end:int>>").alias("spans"),
            F.lit(None).cast("array<string>").alias("items"))
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("_digest").alias("_found_digest"),
                         "spans", "items")
    here = keyed.withColumn("n_words", F.size(normal_words(F.col("text"))).cast("bigint"))
    return (
        here.join(found, here["doc_id"].eqNullSafe(found["_found_id"])
                  & (here["_digest"] == found["_found_digest"]), "left")
        .withColumns({
            "n_hit": F.coalesce(covered(F.col("spans")), F.lit(0).cast("bigint")),
            "items": F.coalesce("items", F.array().cast("array<string>")),
            "spans": F.coalesce("spans", F.array().cast("array<struct<begin:int,end:int>>")),
        })
        .drop("_digest", "_found_id", "_found_digest")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns only."""
    own = docs.columns
    return find_benchmark_text(docs, benchmark).where("n_hit = 0").select(*own)


def cut_spans(found: DataFrame) -> DataFrame:
    """Take the shared passages out of the texts that :func:`find_benchmark_text` has marked.

    What follows a removed word up to the next word goes with it; the rest stays as it was.
    """
    pieces = matches(F.col("text"), f"{WORD_ANY_CASE}{BETWEEN}*")
    left = F.filter(pieces, lambda _, i: ~F.exists(
        "spans", lambda s: (i >= s["begin"]) & (i < s["end"])))
    lead = F.regexp_extract("text", f"^{BETWEEN}+", 0)
    return found.withColumn("text", F.when(F.col("n_hit") > 0, F.concat(lead, F.array_join(left, "")))
                            .otherwise(F.col("text")))
