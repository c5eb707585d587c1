"""The original CSV layouts read back into the table layouts, exactly."""

import pytest
from pyspark.sql import functions as F

from fundflow.plans import ingest
from fundflow.functions.dates import compact_date
from fundflow.sources import (
    read_export_lines,
    read_headlines_csv,
    read_ledger_csv,
    read_profiles_csv,
    read_stop_words_csv,
    read_table,
    read_yields_csv,
    write_csv,
)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_export_lines_ingest_like_the_table(spark, odd, scratch):
    lines = read_table(spark, odd, "ledger_lines")
    lines.orderBy("line_id").select("line").write.text(f"{scratch}/export")
    raw = read_export_lines(spark, f"{scratch}/export")
    assert raw.count() == lines.count()
    cols = ["user_id", "report_date", "balance", "total_purchase_amt", "total_redeem_amt", "alt_outflow_amt"]
    _same(ingest.ledger_ingest(raw).select(cols), ingest.ledger_ingest(lines).select(cols))
    _same(ingest.ledger_rejects(raw).select("line", "reason"), ingest.ledger_rejects(lines).select("line", "reason"))


def test_profiles_csv(spark, odd, scratch):
    profiles = read_table(spark, odd, "user_profiles")
    profiles.select("user_id", "sex", F.col("city_id").alias("City")).write.option("header", True).csv(f"{scratch}/p")
    _same(read_profiles_csv(spark, f"{scratch}/p"), profiles)


def test_yields_csv(spark, odd, scratch):
    yields = read_table(spark, odd, "fund_yields")
    yields.select(F.date_format("report_date", "yyyyMMdd").alias("mfd_date"), "daily_yield", "yield_7d").write.option(
        "header", True
    ).csv(f"{scratch}/y")
    _same(read_yields_csv(spark, f"{scratch}/y"), yields)


def test_headlines_csv_keeps_commas_quotes_and_newlines(spark, odd, scratch):
    heads = read_table(spark, odd, "news_headlines")
    write_csv(heads, f"{scratch}/h")
    _same(read_headlines_csv(spark, f"{scratch}/h", line_breaks=True), heads)


def test_headlines_without_line_breaks_read_from_split_files(spark, scratch):
    rows = [(1, 'a "b", c\\', "2014-01-01", "X"), (2, " padded ", None, ""), (3, "", "2014-01-02", "y")]
    heads = spark.createDataFrame(rows, "headline_id long, headline string, published string, stock string")
    write_csv(heads, f"{scratch}/plain")
    _same(read_headlines_csv(spark, f"{scratch}/plain"), heads)


def test_ledger_csv(spark, odd, scratch):
    ledger = read_table(spark, odd, "fund_ledger").drop("loaded_at")
    write_csv(ledger.withColumn("report_date", compact_date("report_date")), f"{scratch}/ledger")
    back = read_ledger_csv(spark, f"{scratch}/ledger")
    assert back.schema["loaded_at"].dataType.typeName() == "timestamp_ntz"
    _same(back.drop("loaded_at"), ledger)


def test_stop_words_csv(spark, scratch):
    words = spark.createDataFrame([("the",), (" a ",), ('q"',), ("x,y",)], "word string")
    write_csv(words, f"{scratch}/words")
    _same(read_stop_words_csv(spark, f"{scratch}/words"), words)
