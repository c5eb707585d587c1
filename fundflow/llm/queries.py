"""The corpus operators applied to whole tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import (
    decontaminate,
    embedding_dedup,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    quality_classifier,
    quality_rules,
    toxicity,
    url_filter,
)
from fundflow.llm.words import word_array
from fundflow.sources import read_table

#: Sites with a fixed verdict, by host and start of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, n_deleted: every document without the runs of lines that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("row.doc_id", "text", "n_deleted")


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, host, path, rule, verdict and the terms counted, for every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules=SITE_RULES)


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document, with the verdicts of the base policy and of the current one."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v2").alias("kept"),
        "failure_bits",
    )


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken, finish_time: what the mix takes of every document, in its order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select(
        "doc_id", "source", F.size(word_array(F.col("text"))).alias("words"), F.xxhash64("text").alias("text_hash")
    )
    queue = mixing.fair_queue(sized, F.col("source"), F.col("words"), [F.col("doc_id"), F.col("text_hash")])
    return queue.select("row.doc_id", "size", "source_size", "target", "taken", "finish_time").orderBy("finish_time")


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those shared with the benchmark, and the benchmark items found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return leaks.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def ngram_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, class_id, n_links, keeper: every document with its class of similar texts and its links."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ngram_join.similar_texts(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links", "keeper")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels and text are kept from training: its id falls into the fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely every document is of good quality."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality_classifier.score_quality(docs, labels, ~_held_out(5, 0))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely every document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), ~_held_out(3, 1))
    return scored.select("row.doc_id", "score").select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the personal data found in it: counts by kind, a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("certain", 256).alias("base_sha256"), "spans"
    )


def embedding_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id, n_links, component_id, kept: every vector with its near-duplicates of the same label."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
