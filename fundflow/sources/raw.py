"""Readers for the fund's and the news feed's original CSV files.

They turn the raw deliveries into the table layouts the analyses use, so a
report can run straight from the CSV files:

* the daily balance export (ten positional fields per line, header line
  first) becomes ``ledger_lines`` and, through ``fundflow.plans.ingest``,
  the typed ledger with a quarantine of bad lines;
* the profile file (header with ``user_id`` and ``City`` among its columns);
* the yield file (``yyyyMMdd`` date, daily yield, seven-day yield);
* the headline file (story id, headline, publication time, ticker; quoted
  headlines may hold commas).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import parse_compact_date
from fundflow.schemas import LEDGER_AMOUNTS, LEDGER_FIELDS


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines as ``ledger_lines``: line_id, file_name, line_no, line.

    line_id is unique and increases through each file; line_no is left null,
    because numbering lines inside a file would need a pass over each whole
    file in one task.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profiles as ``user_profiles`` (user_id, sex, city_id); a missing sex column gives null."""
    raw = spark.read.option("header", True).csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    city = by_lower.get("city_id") or by_lower.get("city")
    sex = by_lower.get("sex")
    return raw.select(
        F.col(by_lower["user_id"]).try_cast("bigint").alias("user_id"),
        (F.col(sex).try_cast("int") if sex else F.lit(None).cast("int")).alias("sex"),
        (F.col(city).try_cast("bigint") if city else F.lit(None).cast("bigint")).alias("city_id"),
    )


def read_yields_csv(spark: SparkSession, path: str) -> DataFrame:
    """Yields as ``fund_yields``; fields by position, unparseable yields become null."""
    raw = spark.read.option("header", True).csv(path)
    date, daily, seven = raw.columns[:3]
    return raw.select(
        parse_compact_date(F.col(date)).alias("report_date"),
        F.col(daily).try_cast("double").alias("daily_yield"),
        F.col(seven).try_cast("double").alias("yield_7d"),
    ).filter(F.col("report_date").isNotNull())


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """A typed ledger delivery as ``fund_ledger``: the ten fields of the export, blank amounts null, no load time."""
    raw = spark.read.option("header", True).csv(path)
    user, date, *amounts = raw.columns[:LEDGER_FIELDS]
    return raw.select(
        F.col(user).try_cast("bigint").alias("user_id"),
        parse_compact_date(F.col(date)).alias("report_date"),
        *[F.col(c).try_cast("bigint").alias(name) for c, name in zip(amounts, LEDGER_AMOUNTS, strict=True)],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )


def _text_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    """A CSV reader that returns text unchanged; only without ``line_breaks`` in values can files be split."""
    reader = spark.read.option("header", True).option("escape", '"').option("lineSep", "\n")
    # A null marker that never occurs in text keeps "" from being read as null.
    return reader.option("multiLine", line_breaks).option("nullValue", "\u0000")


def read_stop_words_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stop words as ``stop_words``: the first field of each line."""
    raw = _text_reader(spark, line_breaks=True).csv(path)
    return raw.select(F.col(raw.columns[0]).alias("word"))


def read_headlines_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Headlines as ``news_headlines``; quoted fields may hold commas and doubled quotes.

    An unquoted empty field is null and a quoted ``""`` is the empty string,
    so empty tickers and missing tickers stay apart.  A feed whose headlines hold
    line breaks needs ``line_breaks``, and then each of its files is read by one task.
    """
    raw = _text_reader(spark, line_breaks).csv(path)
    ident, headline, published, stock = raw.columns[:4]
    return raw.select(
        F.col(ident).try_cast("bigint").alias("headline_id"),
        F.col(headline).alias("headline"),
        F.col(published).alias("published"),
        F.col(stock).alias("stock"),
    )
