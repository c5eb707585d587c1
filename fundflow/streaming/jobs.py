"""Streaming jobs over the project tables read as file streams.

Every job takes the tables folder, reads the table as a stream (each new part
file is new input), runs until all available input is processed, and returns
the running result as published so far.  Calling a job again with the same
``out_dir`` resumes from its checkpoint and processes only new files.  With
``every="1 minute"`` a job instead starts its query in the background (named
after the job in ``spark.streams.active``) and returns the result published so
far; read it again later for newer totals.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.config import fresh_dir
from fundflow.functions.dates import in_month
from fundflow.plans.cities import city_daily_totals
from fundflow.plans.ingest import accepted_rows, classify_lines, rejected_rows
from fundflow.plans.ledger import amount, daily_totals
from fundflow.plans.news import TEXT_FIELDS, ticker_mentions, word_rows
from fundflow.plans.users import active_rows
from fundflow.plans.versions import VERSION_KEY, outdated_rows
from fundflow.schemas import INGESTED_LEDGER, LEDGER_REJECTS
from fundflow.sources.tables import read_table, stream_table
from fundflow.streaming.runner import (
    latest_versions,
    publish_changes,
    run_available,
    run_update_stream,
    summed_partials,
)

DAILY_FLOW = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("total_purchase", T.LongType()),
        T.StructField("total_redeem", T.LongType()),
    ]
)
COUNTED_DAILY_FLOW = T.StructType(DAILY_FLOW.fields + [T.StructField("n_rows", T.LongType())])
LISTED_ROWS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("purchase", T.LongType()),
        T.StructField("redeem", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
CITY_DAILY_FLOW = T.StructType([T.StructField("city_id", T.LongType())] + DAILY_FLOW.fields)
USER_ACTIVE_DAYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("active_days", T.LongType())])
USER_MONTH_DAYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("days", T.LongType())])
TICKER_MENTIONS = T.StructType([T.StructField("stock", T.StringType()), T.StructField("mentions", T.LongType())])
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("occurrences", T.LongType())])


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or fresh_dir(spark, name)
    return f"{out}/changes", f"{out}/checkpoint"


def daily_flow_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Daily purchase and redemption totals kept current as ledger rows arrive.

    No watermark: a row for an old date updates that date's totals whenever it
    comes.  The state holds one row per date.
    """
    changes, checkpoint = _dirs(spark, "daily_flow_stream", out_dir)
    ledger = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger)
    totals = daily_totals(ledger)
    run_update_stream(totals, changes, checkpoint, ["report_date"], DAILY_FLOW, every, "daily_flow_stream")
    return latest_versions(spark, changes, ["report_date"], DAILY_FLOW).orderBy("report_date")


def daily_flow_corrections_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Daily totals kept current as ledger rows and notices of corrections arrive, in any order.

    One query sums all ledger rows per date.  The other joins ledger rows to the listed
    versions that point to them; its state keeps both sides, as either may come first and
    however late.  What a later version replaces is taken out of its date's totals when the
    result is read, so no order of arrival matters.
    """
    out = out_dir or fresh_dir(spark, "daily_flow_corrections_stream")
    name = "daily_flow_corrections_stream"
    ledger = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger)
    totals = ledger.groupBy("report_date").agg(
        F.sum(amount("total_purchase_amt")).alias("total_purchase"),
        F.sum(amount("total_redeem_amt")).alias("total_redeem"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    run_update_stream(totals, f"{out}/totals", f"{out}/checkpoint-totals", ["report_date"], COUNTED_DAILY_FLOW, every, name)

    rows = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger).select(
        *VERSION_KEY, amount("total_purchase_amt").alias("purchase"), amount("total_redeem_amt").alias("redeem")
    )
    keys = ["entry_id", *VERSION_KEY]
    versions = stream_table(spark, data_dir, "ledger_versions", max_files_per_trigger).select(*keys).dropDuplicates(keys)
    publish = publish_changes(f"{out}/listed", keys, LISTED_ROWS, summed=True)

    def write(batch: DataFrame, epoch: int) -> None:
        summed = batch.groupBy(*keys).agg(
            F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"), F.count(F.lit(1)).alias("n_rows")
        )
        publish(summed, epoch)

    listed = rows.join(versions, VERSION_KEY)
    run_available(listed.writeStream.foreachBatch(write), f"{out}/checkpoint-listed", every, f"{name}_versions")
    return read_corrected_daily_flow(spark, out)


def read_corrected_daily_flow(spark: SparkSession, out: str) -> DataFrame:
    """The running result of ``daily_flow_corrections_stream``, readable between its batches."""
    totals = latest_versions(spark, f"{out}/totals", ["report_date"], COUNTED_DAILY_FLOW)
    listed = summed_partials(spark, f"{out}/listed", ["entry_id", *VERSION_KEY], LISTED_ROWS)
    # A row that several entries list is taken out once.
    amounts = listed.groupBy(*VERSION_KEY).agg(*[F.max(c).alias(c) for c in ["purchase", "redeem", "n_rows"]])
    replaced = (
        amounts.join(outdated_rows(listed), VERSION_KEY)
        .groupBy("report_date")
        .agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"), F.sum("n_rows").alias("n_replaced"))
    )
    left = totals.join(replaced, "report_date", "left").where("n_rows > coalesce(n_replaced, 0)")
    return left.select(
        "report_date",
        (F.col("total_purchase") - F.coalesce("purchase", F.lit(0))).alias("total_purchase"),
        (F.col("total_redeem") - F.coalesce("redeem", F.lit(0))).alias("total_redeem"),
    ).orderBy("report_date")


def city_daily_flow_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Daily flow per city: streamed ledger rows joined to the fixed profile table.

    Each micro-batch is joined and summed per (city, date); the batch's partial
    sums go to ``partials/epoch=<id>`` with overwrite.  The running totals are the
    sums of all published partials.
    """
    out = out_dir or fresh_dir(spark, "city_daily_flow_stream")
    ledger = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger)
    profiles = read_table(spark, data_dir, "user_profiles")

    keys = ["city_id", "report_date"]
    publish = publish_changes(f"{out}/partials", keys, CITY_DAILY_FLOW, summed=True)

    def write(batch: DataFrame, epoch: int) -> None:
        publish(city_daily_totals(batch, profiles), epoch)

    run_available(ledger.writeStream.foreachBatch(write), f"{out}/checkpoint", every, "city_daily_flow_stream")
    return summed_partials(spark, f"{out}/partials", ["city_id", "report_date"], CITY_DAILY_FLOW).orderBy(
        F.asc_nulls_first("city_id"), "report_date"
    )


def user_active_days_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Running count of money-moving rows per user."""
    changes, checkpoint = _dirs(spark, "user_active_days_stream", out_dir)
    ledger = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger)
    counts = active_rows(ledger).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
    run_update_stream(counts, changes, checkpoint, ["user_id"], USER_ACTIVE_DAYS, every, "user_active_days_stream")
    return latest_versions(spark, changes, ["user_id"], USER_ACTIVE_DAYS).orderBy(F.desc("active_days"), "user_id")


def monthly_active_users_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str = "2014-08",
    min_days: int = 5,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Users of the month with rows on at least ``min_days`` distinct dates.

    The state keeps one bit per day of the month for each user, so a repeated
    row or a second row on a seen date adds no day, whenever it arrives.  Bits
    combine before the shuffle, however many rows an account has.
    """
    changes, checkpoint = _dirs(spark, "monthly_active_users_stream", out_dir)
    ledger = stream_table(spark, data_dir, "fund_ledger", max_files_per_trigger)
    days = (
        ledger.filter(in_month("report_date", month))
        .groupBy("user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, day(report_date))")).alias("seen"))
        .select("user_id", F.bit_count("seen").cast("bigint").alias("days"))
    )
    run_update_stream(days, changes, checkpoint, ["user_id"], USER_MONTH_DAYS, every, "monthly_active_users_stream")
    per_user = latest_versions(spark, changes, ["user_id"], USER_MONTH_DAYS)
    return per_user.filter(F.col("days") >= min_days).agg(F.count(F.lit(1)).alias("active_users"))


def ticker_mentions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Running rows per ticker as the news feed arrives."""
    changes, checkpoint = _dirs(spark, "ticker_mentions_stream", out_dir)
    headlines = stream_table(spark, data_dir, "news_headlines", max_files_per_trigger)
    run_update_stream(
        ticker_mentions(headlines), changes, checkpoint, ["stock"], TICKER_MENTIONS, every, "ticker_mentions_stream"
    )
    return latest_versions(spark, changes, ["stock"], TICKER_MENTIONS).orderBy("stock")


def headline_words_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Running occurrences of every kept headline word."""
    changes, checkpoint = _dirs(spark, "headline_words_stream", out_dir)
    headlines = stream_table(spark, data_dir, "news_headlines", max_files_per_trigger)
    stop_words = read_table(spark, data_dir, "stop_words")
    counts = word_rows(headlines, stop_words, TEXT_FIELDS).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    run_update_stream(counts, changes, checkpoint, ["word"], WORD_COUNTS, every, "headline_words_stream")
    return latest_versions(spark, changes, ["word"], WORD_COUNTS).orderBy(F.desc("occurrences"), "word")


def ledger_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate export lines as they arrive into the ledger and quarantine tables.

    Each micro-batch writes its accepted rows to ``ledger/epoch=<id>`` and its
    rejected lines to ``rejects/epoch=<id>`` with overwrite, so a batch
    replayed after a restart replaces its own output instead of adding to it.
    """
    out = out_dir or fresh_dir(spark, "ledger_ingest_stream")
    lines = stream_table(spark, data_dir, "ledger_lines", max_files_per_trigger)

    def write(batch: DataFrame, epoch: int) -> None:
        classified = classify_lines(batch).persist()
        accepted_rows(classified).write.mode("overwrite").parquet(f"{out}/ledger/epoch={epoch}")
        rejected_rows(classified).write.mode("overwrite").parquet(f"{out}/rejects/epoch={epoch}")
        classified.unpersist()

    run_available(lines.writeStream.foreachBatch(write), f"{out}/checkpoint", every, "ledger_ingest_stream")
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str, rejects: bool = False) -> DataFrame:
    """The ledger (or quarantine) table written by ``ledger_ingest_stream``."""
    schema = LEDGER_REJECTS if rejects else INGESTED_LEDGER
    path = f"{out}/{'rejects' if rejects else 'ledger'}"
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return table.select(*[f.name for f in schema.fields]).orderBy("line_id")
