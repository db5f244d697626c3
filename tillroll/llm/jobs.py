"""Jobs over the stored corpus tables. Each takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    archives, decontamination, language, line_quality, main_text, near_duplicates,
    packing, quality_rules, repeats, token_alignment, top_search, toxicity, vector_codes,
)
from tillroll.llm.columns import matches
from tillroll.llm.learning import fold
from tillroll.session import new_work_dir


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and how many items it shares passages with."""
    found = decontamination.find_benchmark_text(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document, with labelled good documents as trusted text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    verdicts = quality_rules.apply_quality_rules(docs, quality_rules.log_ratios(docs, trusted))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", "kept", "log_ratio")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = repeats.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_join(matches(F.col("text"), quality_rules.WORD), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then read the archives back."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    index = archives.write_archives(pages, new_work_dir(spark, "archives"))
    return archives.read_archives(index).drop("payload")


def fit_stored_toxicity(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The toxicity model of the stored labels, without the fifth of the documents held out."""
    return toxicity.fit_toxicity(
        _table(spark, folder, "documents"), _table(spark, folder, "labels").where(fold(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_stored_toxicity(spark, folder))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by its lines."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = line_quality.fit_line_field(docs, _table(spark, folder, "labels").where(fold(5) != 0))
    return line_quality.score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the known ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.fit_languages(docs.where(fold(4) != 2), vocabulary)
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its class of near-duplicates."""
    return near_duplicates.find_classes(_table(spark, folder, "documents")).select("doc_id", "class_id")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        _table(spark, folder, "documents"), os.path.join(vocabularies, "byte_bpe_50k.tiktoken"),
        os.path.join(vocabularies, "piece_bpe_32k.model"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return top_search.find_top(vectors, queries, 20)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The short code of every vector and how much it loses."""
    return vector_codes.compress_vectors(
        _table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"))
