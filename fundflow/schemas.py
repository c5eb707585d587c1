"""Declared layouts of the project tables and of the raw ledger export."""

from __future__ import annotations

from pyspark.sql import types as T

#: Amount columns of the ledger, in the positional order of the fund's CSV export
#: (fields 2 to 9 of a data line).
LEDGER_AMOUNTS = [
    "balance",
    "aux3_amt",
    "total_purchase_amt",
    "direct_purchase_amt",
    "aux6_amt",
    "aux7_amt",
    "total_redeem_amt",
    "alt_outflow_amt",
]

#: Number of comma-separated fields a ledger data line must carry.
LEDGER_FIELDS = 2 + len(LEDGER_AMOUNTS)

FUND_LEDGER = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in LEDGER_AMOUNTS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

LEDGER_VERSIONS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("city_id", T.LongType()),
    ]
)

LEDGER_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

NEWS_HEADLINES = T.StructType(
    [
        T.StructField("headline_id", T.LongType()),
        T.StructField("headline", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("stock", T.StringType()),
    ]
)

FUND_YIELDS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("daily_yield", T.DoubleType()),
        T.StructField("yield_7d", T.DoubleType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLES = {
    "fund_ledger": FUND_LEDGER,
    "ledger_versions": LEDGER_VERSIONS,
    "user_profiles": USER_PROFILES,
    "ledger_lines": LEDGER_LINES,
    "news_headlines": NEWS_HEADLINES,
    "fund_yields": FUND_YIELDS,
    "stop_words": STOP_WORDS,
}

#: Typed ledger rows produced by ingesting export lines.
INGESTED_LEDGER = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
    ]
    + [T.StructField(c, T.LongType()) for c in LEDGER_AMOUNTS]
)

LEDGER_REJECTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
