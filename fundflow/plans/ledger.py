"""Daily, monthly and load-time views of the fund ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import as_date, date_spine, month_start


def amount(c: str):
    """A ledger amount with a blank (null) counted as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def daily_totals(ledger: DataFrame, outflow: str = "total_redeem_amt", outflow_name: str = "total_redeem") -> DataFrame:
    """Inflow and outflow summed per report date, unordered.

    Every row counts (repeats, corrections, many rows of one account on one
    day).  The aggregate combines map-side first, so a busy date costs one
    partial row per task in the shuffle.
    """
    return ledger.groupBy("report_date").agg(
        F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
        F.sum(amount(outflow)).cast("bigint").alias(outflow_name),
    )


def daily_flow(ledger: DataFrame) -> DataFrame:
    """report_date, total_purchase, total_redeem; dates without rows are absent."""
    return daily_totals(ledger).orderBy("report_date")


def daily_net_flow(daily: DataFrame) -> DataFrame:
    """Net flow per date and its running total over the dates present.

    The running sum is a window over the daily table, one row per calendar
    day, so its single ordered partition is bounded by the calendar.
    """
    net = daily.select("report_date", (F.col("total_purchase") - F.col("total_redeem")).alias("net_flow"))
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select(
        "report_date",
        F.col("net_flow").cast("bigint").alias("net_flow"),
        F.sum("net_flow").over(running).cast("bigint").alias("cumulative_net_flow"),
    ).orderBy("report_date")


def monthly_flow(ledger: DataFrame) -> DataFrame:
    """Purchases, redemptions and distinct users per calendar month."""
    return (
        ledger.groupBy(month_start("report_date").alias("month_start"))
        .agg(
            F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
            F.sum(amount("total_redeem_amt")).cast("bigint").alias("total_redeem"),
            F.countDistinct("user_id").alias("n_users"),
        )
        .orderBy("month_start")
    )


def calendar_gaps(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Days in [start, end] on which the ledger has no row at all."""
    in_range = F.col("report_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    present = ledger.where(in_range).select("report_date").distinct()
    spine = date_spine(ledger.sparkSession, start, end)
    return spine.join(present, "report_date", "left_anti").orderBy("report_date")


def ledger_load_lag(ledger: DataFrame) -> DataFrame:
    """Rows and inflow by days between report date and the load date."""
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("report_date")).cast("int")
    return (
        ledger.groupBy(lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
        )
        .orderBy("lag_days")
    )


def daily_active_users(ledger: DataFrame) -> DataFrame:
    """Distinct users and rows per report date."""
    return (
        ledger.groupBy("report_date")
        .agg(F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("report_date")
    )


LEDGER_COLUMNS = [
    "user_id",
    "report_date",
    "balance",
    "aux3_amt",
    "total_purchase_amt",
    "direct_purchase_amt",
    "aux6_amt",
    "aux7_amt",
    "total_redeem_amt",
    "alt_outflow_amt",
    "loaded_at",
]


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """(user, date) pairs on several rows: all rows, and distinct versions.

    A struct of all columns is never null, and grouping treats null fields as
    equal, so two rows with nulls in the same places are one version.
    """
    return (
        ledger.groupBy("user_id", "report_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*LEDGER_COLUMNS)).alias("n_versions"),
        )
        .filter(F.col("n_rows") >= 2)
        .orderBy(F.desc("n_rows"), "user_id", "report_date")
    )


# Reference SQL (DuckDB) over views named like the tables, restating each
# analysis independently of the plans above; the tests compare the two.

DAILY_FLOW_SQL = """
SELECT report_date,
       CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
       CAST(SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_redeem
FROM fund_ledger GROUP BY report_date ORDER BY report_date
"""

DAILY_NET_FLOW_SQL = """
WITH d AS (
  SELECT report_date,
         CAST(SUM(COALESCE(total_purchase_amt, 0)) - SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS net_flow
  FROM fund_ledger GROUP BY report_date)
SELECT report_date, net_flow,
       CAST(SUM(net_flow) OVER (ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_net_flow
FROM d ORDER BY report_date
"""

MONTHLY_FLOW_SQL = """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
       CAST(SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_redeem,
       COUNT(DISTINCT user_id) AS n_users
FROM fund_ledger GROUP BY 1 ORDER BY 1
"""

CALENDAR_GAPS_SQL = """
SELECT CAST(d AS DATE) AS report_date
FROM generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY) AS s(d)
WHERE CAST(d AS DATE) NOT IN (SELECT report_date FROM fund_ledger)
ORDER BY 1
"""

LEDGER_LOAD_LAG_SQL = """
SELECT CAST(CAST(loaded_at AS DATE) - report_date AS INTEGER) AS lag_days,
       COUNT(*) AS n_rows,
       CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase
FROM fund_ledger GROUP BY 1 ORDER BY 1
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT report_date, COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_rows
FROM fund_ledger GROUP BY report_date ORDER BY report_date
"""

LEDGER_DUPLICATE_KEYS_SQL = """
SELECT user_id, report_date, COUNT(*) AS n_rows,
       COUNT(DISTINCT (user_id, report_date, balance, aux3_amt, total_purchase_amt, direct_purchase_amt,
                       aux6_amt, aux7_amt, total_redeem_amt, alt_outflow_amt, loaded_at)) AS n_versions
FROM fund_ledger GROUP BY user_id, report_date HAVING COUNT(*) >= 2
ORDER BY n_rows DESC, user_id, report_date
"""
