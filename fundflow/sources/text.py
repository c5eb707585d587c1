"""Readers for the line-oriented text layouts the fund and news jobs exchange."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.text import strip_blanks


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a delimited line, empty ones included; quotes mean nothing."""
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


def read_positional(
    spark: SparkSession,
    path: str,
    fields: dict[str, int],
    sep: str = ",",
    min_fields: int = 0,
) -> DataFrame:
    """Scan delimited lines and pick fields by position (negative counts from the end).

    Trailing empty fields are dropped first, as a positional text parser does,
    so ``-1`` is the last non-empty field of a ragged line.  Lines with fewer
    than ``min_fields`` fields are left out.
    """
    raw = spark.read.text(path)
    parts = F.split(F.regexp_replace(F.col("value"), _regex_literal(sep) + "+$", ""), _regex_literal(sep), -1)
    staged = raw.select(parts.alias("_f"))
    if min_fields:
        staged = staged.filter(F.size("_f") >= min_fields)
    return staged.select(
        *[
            (F.get(F.col("_f"), i) if i >= 0 else F.element_at(F.col("_f"), i)).alias(name)
            for name, i in fields.items()
        ]
    )


def read_keyed_text(spark: SparkSession, path: str, value_names: list[str]) -> DataFrame:
    """Scan ``key<TAB>v1,v2,...`` lines into string columns ``key`` and ``value_names``.

    Lines without exactly one tab-separated key and the expected number of
    comma-separated values are skipped.
    """
    raw = spark.read.text(path)
    kv = raw.select(F.split(F.col("value"), "\t", -1).alias("_kv"))
    kv = kv.filter(F.size("_kv") == 2).select(
        F.get(F.col("_kv"), 0).alias("key"),
        F.split(F.get(F.col("_kv"), 1), ",", -1).alias("_v"),
    )
    kv = kv.filter(F.size("_v") == len(value_names))
    return kv.select("key", *[F.get(F.col("_v"), i).alias(n) for i, n in enumerate(value_names)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Scan CSV; with no schema the types are inferred (one extra pass over the data)."""
    reader = spark.read.option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word list file, one entry per line: stripped of blanks and tabs, lower-cased, distinct."""
    words = spark.read.text(path).select(F.lower(strip_blanks("value")).alias("word"))
    return words.filter(F.col("word") != "").distinct()
