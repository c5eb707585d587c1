"""Balances carried forward: the size of the fund per day, and monthly account statements.

The ledger has a row for a user only on some days.  Between two of them the last
known balance holds.  All work per user is done on at most one row per calendar day
or month, so the omnibus account costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.plans.ledger import amount


def daily_fund_balance(ledger: DataFrame) -> DataFrame:
    """report_date, n_users, total_balance for every calendar day of the ledger.

    A user's balance on a date is that of the latest load, the largest if several
    remain, and holds until the user's next date with a balance.  Only its changes
    are summed per date: an amount is added where it begins and taken off where the
    next one does.  Running sums over the dates give the totals.
    """
    known = F.when(F.col("balance").isNotNull(), F.struct("loaded_at", "balance"))
    balances = ledger.groupBy("user_id", "report_date").agg(F.max(known)["balance"].alias("balance"))
    earlier = Window.partitionBy("user_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last("balance", ignorenulls=True).over(earlier)
    # A date without a balance changes nothing but still counts as a date of the ledger.
    changes = balances.select(
        "report_date",
        F.when(F.col("balance").isNotNull(), F.col("balance") - F.coalesce(last, F.lit(0))).alias("change"),
        (F.col("balance").isNotNull() & last.isNull()).cast("int").alias("new"),
    )
    daily = changes.groupBy("report_date").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    # One row per calendar day at most, so a single ordered partition is enough.
    by_date = Window.orderBy("report_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("report_date").over(by_date), 1), F.col("report_date"))
    totals = daily.select(
        F.sequence("report_date", until).alias("days"),
        F.sum("new").over(so_far).cast("bigint").alias("n_users"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("total_balance"),
    )
    return totals.select(F.explode("days").alias("report_date"), "n_users", "total_balance").orderBy("report_date")


def user_monthly_statement(ledger: DataFrame) -> DataFrame:
    """user_id, month_start, opening_balance, total_purchase, total_redeem, closing_balance, unexplained.

    One row per user and month with ledger rows.  The closing balance is the last one
    known at the month's end, carried over months that state none; the opening balance
    is the closing one of the user's previous row.  ``unexplained`` is the change of
    the balance that purchases and redemptions do not account for.
    """
    known = F.when(F.col("balance").isNotNull(), F.struct("report_date", "loaded_at", "balance"))
    months = ledger.groupBy("user_id", month_start("report_date").alias("month_start")).agg(
        F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
        F.sum(amount("total_redeem_amt")).cast("bigint").alias("total_redeem"),
        F.max(known)["balance"].alias("stated"),
    )
    by_month = Window.partitionBy("user_id").orderBy("month_start")
    closed = months.withColumn(
        "closing_balance",
        F.last("stated", ignorenulls=True).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).withColumn("opening_balance", F.lag("closing_balance").over(by_month))
    change = F.col("closing_balance") - F.col("opening_balance")
    return closed.select(
        "user_id",
        "month_start",
        "opening_balance",
        "total_purchase",
        "total_redeem",
        "closing_balance",
        (change - F.col("total_purchase") + F.col("total_redeem")).alias("unexplained"),
    ).orderBy("user_id", "month_start")


# Reference SQL (DuckDB) over views named like the tables.  It looks every balance up
# for every day or month, where the plans above work with changes and windows.

DAILY_FUND_BALANCE_SQL = """
WITH best AS (
  SELECT user_id, report_date, balance FROM fund_ledger WHERE balance IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, report_date ORDER BY loaded_at DESC, balance DESC) = 1),
days AS (
  SELECT CAST(unnest(generate_series(MIN(report_date), MAX(report_date), INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM fund_ledger),
users AS (SELECT DISTINCT user_id FROM best),
held AS (
  SELECT d.report_date, d.user_id, b.balance
  FROM (SELECT report_date, user_id FROM days CROSS JOIN users) d
  ASOF JOIN best b ON d.user_id = b.user_id AND d.report_date >= b.report_date)
SELECT days.report_date, COUNT(held.user_id) AS n_users, CAST(COALESCE(SUM(held.balance), 0) AS BIGINT) AS total_balance
FROM days LEFT JOIN held ON days.report_date = held.report_date
GROUP BY days.report_date ORDER BY days.report_date
"""

USER_MONTHLY_STATEMENT_SQL = """
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
         CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
         CAST(SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_redeem
  FROM fund_ledger GROUP BY 1, 2),
best AS (
  SELECT user_id, report_date, balance FROM fund_ledger WHERE balance IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, report_date ORDER BY loaded_at DESC, balance DESC) = 1),
c AS (
  SELECT m.*, (SELECT arg_max(b.balance, b.report_date) FROM best b
               WHERE b.user_id = m.user_id AND b.report_date < m.month_start + INTERVAL 1 MONTH) AS closing_balance
  FROM m),
o AS (SELECT *, LAG(closing_balance) OVER (PARTITION BY user_id ORDER BY month_start) AS opening_balance FROM c)
SELECT user_id, month_start, opening_balance, total_purchase, total_redeem, closing_balance,
       closing_balance - opening_balance - total_purchase + total_redeem AS unexplained
FROM o ORDER BY user_id, month_start
"""
