"""The corpus pipeline: cleans and mixes ``documents`` for language-model training.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it
keeps; its result is written to shared storage and read again by the next one.
Stages judge everything they are given, and rows that they keep have the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm import decontaminate, line_dedup, mixing, ngram_join, toxicity
from fundflow.llm.words import word_array
from fundflow.sources import read_table

#: Toxicity score from which on a document is rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC``; the model learns from all labels."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") < TOXIC).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier; those with nothing else in them go."""
    deduped = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_deleted") > 0) & (F.size(word_array(F.col("text"))) == 0)
    return _with_text(deduped.where(~emptied), docs.columns)


def _with_text(deduped: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with the new text, and its length where they carry one."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return deduped.select(
        *[F.when(F.col("n_deleted") > 0, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in columns]
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken`` words and ``repeats``, in the order of the mix.

    A document is to be read ``repeats`` times, and the last time only as far as ``taken`` goes.
    These two columns replace any of the same name.
    """
    size = F.size(word_array(F.col("text")))
    queue = mixing.fair_queue(docs, F.col("source"), size, [F.col("doc_id"), F.col("text")])
    taken = queue.where("taken > 0").orderBy("finish_time")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("taken", "repeats")]
    return taken.select(*own, "taken", F.ceil(F.col("taken") / F.col("size")).alias("repeats"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each written and read again."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
