"""Validating raw ledger export lines into typed rows and a quarantine.

A line is split at every comma (quotes mean nothing).  A line whose first
field is exactly ``user_id`` is a header and is dropped wherever it occurs.
Any other line is accepted when it has at least ten fields, an integer user
id, a real ``yyyyMMdd`` date and integer-or-empty amounts (empty is 0);
otherwise it is rejected with the first failed check as its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import parse_compact_date
from fundflow.functions.numbers import parse_integer
from fundflow.schemas import LEDGER_AMOUNTS
from fundflow.sources.text import split_fields

#: Reject reasons, in the order the checks are applied.
REASONS = ["short", "bad_user_id", "bad_date", "bad_amount"]


#: An integer field (see ``fundflow.functions.numbers.INTEGER_FIELD``), unanchored.
_INT = " *-?[0-9]{1,18} *"

# Checks on the raw line, each a single anchored pattern, so that deciding a
# line's fate never splits it; only accepted lines are split into fields.
_HEADER = r"^user_id(,|\z)"
_AT_LEAST_TEN_FIELDS = "^([^,]*,){9}"
_USER_ID = f"^{_INT},"
_DATE_FIELD = r"^[^,]*,(?!0000)[0-9]{8}(,|\z)"
_AMOUNTS = rf"^[^,]*,[^,]*(,({_INT})?){{8}}(,|\z)"


def _second_field(line):
    return F.substring_index(F.substring_index(line, ",", 2), ",", -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, accepted, rejected), ``reason`` and the typed fields."""
    line = F.col("line")
    real_date = line.rlike(_DATE_FIELD) & F.try_to_date(_second_field(line), "yyyyMMdd").isNotNull()
    reason = (
        F.when(~line.rlike(_AT_LEAST_TEN_FIELDS), "short")
        .when(~line.rlike(_USER_ID), "bad_user_id")
        .when(~real_date, "bad_date")
        .when(~line.rlike(_AMOUNTS), "bad_amount")
    )
    header = line.rlike(_HEADER)
    staged = lines.select(
        *lines.columns,
        F.when(header, "header").when(reason.isNull(), "accepted").otherwise("rejected").alias("kind"),
        F.when(~header, reason).alias("reason"),
    )
    fields = split_fields(line)

    def field(i: int):
        return F.get(fields, i)

    typed = [
        F.when(field(i + 2) == "", F.lit(0).cast("bigint")).otherwise(parse_integer(field(i + 2))).alias(name)
        for i, name in enumerate(LEDGER_AMOUNTS)
    ]
    # The typed fields are only meaningful on accepted lines; they are not
    # gated on ``kind`` so the checks above are not repeated per column.
    return staged.select(
        *staged.columns,
        parse_integer(field(0)).alias("user_id"),
        parse_compact_date(field(1)).alias("report_date"),
        *typed,
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "accepted").select(
        "line_id", "file_name", "user_id", "report_date", *LEDGER_AMOUNTS
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "rejected").select("line_id", "file_name", "line_no", "line", "reason")


def sorted_out(classified: DataFrame) -> DataFrame:
    """Accepted and rejected lines as one table told apart by ``kind``: typed fields of the one, text of the other."""
    return classified.filter(F.col("kind") != "header").select(
        "kind",
        "line_id",
        "file_name",
        "line_no",
        F.when(F.col("kind") == "rejected", F.col("line")).alias("line"),
        "reason",
        "user_id",
        "report_date",
        *LEDGER_AMOUNTS,
    )


def ledger_ingest(lines: DataFrame) -> DataFrame:
    """Typed ledger rows, one per accepted line."""
    return accepted_rows(classify_lines(lines)).orderBy("line_id")


def ledger_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor accepted, with their reason."""
    return rejected_rows(classify_lines(lines)).orderBy("line_id")


def ledger_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, accepted, rejects by reason, accepted date range."""
    c = classify_lines(lines)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    accepted = F.col("kind") == "accepted"
    return (
        c.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            count_if(F.col("kind") == "header").alias("n_headers"),
            count_if(accepted).alias("n_accepted"),
            *[count_if(F.col("reason") == r).alias("n_" + r) for r in REASONS],
            F.min(F.when(accepted, F.col("report_date"))).alias("min_report_date"),
            F.max(F.when(accepted, F.col("report_date"))).alias("max_report_date"),
        )
        .orderBy("file_name")
    )


def daily_flow_from_lines(lines: DataFrame, outflow: str = "total_redeem_amt", outflow_name: str = "total_redeem") -> DataFrame:
    """Daily inflow and outflow over accepted lines, unordered."""
    rows = accepted_rows(classify_lines(lines))
    return rows.groupBy("report_date").agg(
        F.sum("total_purchase_amt").cast("bigint").alias("total_purchase"),
        F.sum(outflow).cast("bigint").alias(outflow_name),
    )


# Reference SQL (DuckDB) over a view named ``ledger_lines``.

_CLASSIFIED_LINES = """
s AS (SELECT line_id, file_name, line_no, line, string_split(line, ',') AS f FROM ledger_lines),
c AS (
  SELECT *,
    CASE
      WHEN f[1] = 'user_id' THEN 'header'
      WHEN len(f) < 10 THEN 'short'
      WHEN NOT regexp_full_match(f[1], ' *-?[0-9]{1,18} *') THEN 'bad_user_id'
      WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR f[2] LIKE '0000%' OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'bad_date'
      WHEN len(list_filter(f[3:10], lambda v: NOT (v = '' OR regexp_full_match(v, ' *-?[0-9]{1,18} *')))) > 0 THEN 'bad_amount'
      ELSE 'accepted'
    END AS status
  FROM s),
a AS (
  SELECT line_id, file_name, TRY_CAST(trim(f[1]) AS BIGINT) AS user_id,
         CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS report_date,
         CASE WHEN f[3] = '' THEN 0 ELSE TRY_CAST(trim(f[3]) AS BIGINT) END AS balance,
         CASE WHEN f[4] = '' THEN 0 ELSE TRY_CAST(trim(f[4]) AS BIGINT) END AS aux3_amt,
         CASE WHEN f[5] = '' THEN 0 ELSE TRY_CAST(trim(f[5]) AS BIGINT) END AS total_purchase_amt,
         CASE WHEN f[6] = '' THEN 0 ELSE TRY_CAST(trim(f[6]) AS BIGINT) END AS direct_purchase_amt,
         CASE WHEN f[7] = '' THEN 0 ELSE TRY_CAST(trim(f[7]) AS BIGINT) END AS aux6_amt,
         CASE WHEN f[8] = '' THEN 0 ELSE TRY_CAST(trim(f[8]) AS BIGINT) END AS aux7_amt,
         CASE WHEN f[9] = '' THEN 0 ELSE TRY_CAST(trim(f[9]) AS BIGINT) END AS total_redeem_amt,
         CASE WHEN f[10] = '' THEN 0 ELSE TRY_CAST(trim(f[10]) AS BIGINT) END AS alt_outflow_amt
  FROM c WHERE status = 'accepted')
"""

LEDGER_INGEST_SQL = "WITH " + _CLASSIFIED_LINES + "SELECT * FROM a ORDER BY line_id"

LEDGER_REJECTS_SQL = (
    "WITH " + _CLASSIFIED_LINES
    + "SELECT line_id, file_name, line_no, line, status AS reason FROM c "
    + "WHERE status NOT IN ('header', 'accepted') ORDER BY line_id"
)

LEDGER_INGEST_SUMMARY_SQL = (
    "WITH " + _CLASSIFIED_LINES
    + """SELECT c.file_name, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE status = 'header') AS n_headers,
       COUNT(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       COUNT(*) FILTER (WHERE status = 'short') AS n_short,
       COUNT(*) FILTER (WHERE status = 'bad_user_id') AS n_bad_user_id,
       COUNT(*) FILTER (WHERE status = 'bad_date') AS n_bad_date,
       COUNT(*) FILTER (WHERE status = 'bad_amount') AS n_bad_amount,
       MIN(CASE WHEN status = 'accepted' THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END) AS min_report_date,
       MAX(CASE WHEN status = 'accepted' THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END) AS max_report_date
FROM c GROUP BY c.file_name ORDER BY c.file_name"""
)

DAILY_FLOW_FROM_LINES_SQL = (
    "WITH " + _CLASSIFIED_LINES
    + """SELECT report_date, CAST(SUM(total_purchase_amt) AS BIGINT) AS total_purchase,
       CAST(SUM(total_redeem_amt) AS BIGINT) AS total_redeem
FROM a GROUP BY report_date ORDER BY report_date"""
)

DAILY_FLOW_ALT_OUTFLOW_SQL = (
    "WITH " + _CLASSIFIED_LINES
    + """SELECT report_date, CAST(SUM(total_purchase_amt) AS BIGINT) AS total_purchase,
       CAST(SUM(alt_outflow_amt) AS BIGINT) AS total_outflow
FROM a GROUP BY report_date ORDER BY report_date"""
)

WEEKDAY_AVG_FLOW_FROM_LINES_SQL = (
    "WITH " + _CLASSIFIED_LINES
    + """, d AS (SELECT report_date, SUM(total_purchase_amt) AS tp, SUM(total_redeem_amt) AS tr FROM a GROUP BY report_date)
SELECT dayname(report_date) AS weekday,
       CAST((SUM(tp) - SUM(tp) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_purchase,
       CAST((SUM(tr) - SUM(tr) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_redeem
FROM d GROUP BY 1 ORDER BY 1"""
)
