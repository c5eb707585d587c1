"""Per-user activity, cohorts, balances and flow rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import in_month, month_index, month_start
from fundflow.operators.ranking import global_rank, top_k
from fundflow.plans.ledger import amount


def active_rows(ledger: DataFrame) -> DataFrame:
    """Rows with money movement: a direct purchase or a redemption above 0."""
    return ledger.filter((amount("direct_purchase_amt") > 0) | (amount("total_redeem_amt") > 0))


def active_row_counts(ledger: DataFrame) -> DataFrame:
    """user_id, active_days: active rows per user (rows, not distinct dates), unordered."""
    return active_rows(ledger).groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))


def user_active_days(ledger: DataFrame) -> DataFrame:
    """``active_row_counts``, most active users first."""
    return active_row_counts(ledger).orderBy(F.desc("active_days"), "user_id")


def user_month_days(ledger: DataFrame) -> DataFrame:
    """(user_id, month_start, active_days, n_rows), unordered.

    The distinct count first deduplicates (user, month, date) map-side, so the
    omnibus account ships at most one row per date and task.
    """
    return ledger.groupBy("user_id", month_start("report_date").alias("month_start")).agg(
        F.countDistinct("report_date").alias("active_days"), F.count(F.lit(1)).alias("n_rows")
    )


def user_monthly_active_days(ledger: DataFrame) -> DataFrame:
    return user_month_days(ledger).orderBy("user_id", "month_start")


def monthly_active_users(ledger: DataFrame, month: str = "2014-08", min_days: int = 5) -> DataFrame:
    """One row: users with rows on at least ``min_days`` distinct dates of the month."""
    days = (
        ledger.filter(in_month("report_date", month))
        .groupBy("user_id")
        .agg(F.countDistinct("report_date").alias("days"))
    )
    return days.filter(F.col("days") >= min_days).agg(F.count(F.lit(1)).alias("active_users"))


def monthly_active_users_by_month(ledger: DataFrame, min_days: int = 5) -> DataFrame:
    """Active users per month; months where nobody qualifies show 0."""
    return (
        user_month_days(ledger)
        .groupBy("month_start")
        .agg(F.sum(F.when(F.col("active_days") >= min_days, 1).otherwise(0)).cast("bigint").alias("active_users"))
        .orderBy("month_start")
    )


def user_activity_span(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy("user_id")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.countDistinct("report_date").alias("n_dates"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .orderBy("user_id")
    )


def daily_new_users(ledger: DataFrame) -> DataFrame:
    """Users first seen per date and the running number of users seen."""
    first = ledger.groupBy("user_id").agg(F.min("report_date").alias("report_date"))
    new = first.groupBy("report_date").agg(F.count(F.lit(1)).alias("n_new"))
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.select(
        "report_date", "n_new", F.sum("n_new").over(running).cast("bigint").alias("cumulative_users")
    ).orderBy("report_date")


def monthly_retention(ledger: DataFrame) -> DataFrame:
    """Cohort by first month; users of each cohort active in each later month.

    A user's active months are bounded by the calendar, not by the data, so
    one row per user carries all of them; the set is built map-side, and the
    omnibus account costs one small set per task.  One shuffle by user gives
    every user's cohort and months.
    """
    per_user = ledger.groupBy("user_id").agg(F.collect_set(month_start("report_date")).alias("_months"))
    cells = per_user.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("activity_month"))
    active = cells.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("n_users"))
    # Every cohort user is active in the cohort's own month, so that cell is the
    # cohort size; a window over the small cohort table reads it off.
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("n_users"))).over(per_cohort)
    return active.select(
        "cohort_month",
        "activity_month",
        (month_index("activity_month") - month_index("cohort_month")).cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "n_users",
    ).orderBy("cohort_month", "activity_month")


def user_balance_latest(ledger: DataFrame) -> DataFrame:
    """Each user's latest row: latest date, then latest load, then largest balance.

    ``max`` of a struct compares field by field with nulls lowest and combines
    map-side, so the omnibus account costs one partial row per task.
    """
    latest = ledger.groupBy("user_id").agg(F.max(F.struct("report_date", "loaded_at", "balance")).alias("_m"))
    return latest.select(
        "user_id",
        F.col("_m.report_date").alias("last_date"),
        F.col("_m.balance").alias("balance"),
        F.col("_m.loaded_at").alias("loaded_at"),
    ).orderBy("user_id")


def user_total_flow(ledger: DataFrame) -> DataFrame:
    """Purchases plus redemptions per user over every row, blanks as 0."""
    return ledger.groupBy("user_id").agg(
        F.sum(amount("total_purchase_amt") + amount("total_redeem_amt")).cast("bigint").alias("total_flow")
    )


def user_flow_rank(ledger: DataFrame) -> DataFrame:
    """Every user ranked 1..n by total flow descending, then user_id."""
    ranked = global_rank(user_total_flow(ledger), [F.desc("total_flow"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "total_flow").sortWithinPartitions("rank")


def month_user_flow(ledger: DataFrame) -> DataFrame:
    """(month_start, user_id, total_flow) where a row with a blank amount adds nothing."""
    return ledger.groupBy(month_start("report_date").alias("month_start"), "user_id").agg(
        F.sum(F.col("total_purchase_amt") + F.col("total_redeem_amt")).alias("total_flow")
    )


def top_users_by_flow(ledger: DataFrame, month: str = "2014-08", n: int = 10) -> DataFrame:
    """The ``n`` users with the largest flow in the month, across all cities."""
    flows = (
        ledger.filter(in_month("report_date", month))
        .groupBy("user_id")
        .agg(F.sum(F.col("total_purchase_amt") + F.col("total_redeem_amt")).alias("total_flow"))
    )
    top = top_k(flows, [F.desc_nulls_last("total_flow"), F.asc("user_id")], n)
    return top.select("rank", "user_id", "total_flow").orderBy("rank")


def monthly_distinct_users_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per month (relative sd ``rsd``)."""
    return (
        ledger.groupBy(month_start("report_date").alias("month_start"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"))
        .orderBy("month_start")
    )


# Reference SQL (DuckDB) over views named like the tables.

USER_ACTIVE_DAYS_SQL = """
SELECT user_id, COUNT(*) AS active_days FROM fund_ledger
WHERE COALESCE(direct_purchase_amt, 0) > 0 OR COALESCE(total_redeem_amt, 0) > 0
GROUP BY user_id ORDER BY active_days DESC, user_id
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT COUNT(*) AS active_users FROM (
  SELECT user_id FROM fund_ledger
  WHERE report_date >= DATE '2014-08-01' AND report_date < DATE '2014-09-01'
  GROUP BY user_id HAVING COUNT(DISTINCT report_date) >= 5)
"""

MONTHLY_ACTIVE_USERS_BY_MONTH_SQL = """
SELECT month_start, CAST(SUM(CASE WHEN days >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS active_users FROM (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, user_id,
         COUNT(DISTINCT report_date) AS days
  FROM fund_ledger GROUP BY 1, 2)
GROUP BY month_start ORDER BY month_start
"""

USER_MONTHLY_ACTIVE_DAYS_SQL = """
SELECT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       COUNT(DISTINCT report_date) AS active_days, COUNT(*) AS n_rows
FROM fund_ledger GROUP BY 1, 2 ORDER BY 1, 2
"""

USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, MIN(report_date) AS first_date, MAX(report_date) AS last_date,
       COUNT(DISTINCT report_date) AS n_dates, COUNT(*) AS n_rows
FROM fund_ledger GROUP BY user_id ORDER BY user_id
"""

DAILY_NEW_USERS_SQL = """
WITH f AS (SELECT user_id, MIN(report_date) AS report_date FROM fund_ledger GROUP BY user_id),
     n AS (SELECT report_date, COUNT(*) AS n_new FROM f GROUP BY report_date)
SELECT report_date, n_new,
       CAST(SUM(n_new) OVER (ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_users
FROM n ORDER BY report_date
"""

MONTHLY_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', report_date) AS DATE) AS activity_month FROM fund_ledger),
     c AS (SELECT user_id, MIN(activity_month) AS cohort_month FROM m GROUP BY user_id),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, m.activity_month,
       CAST((year(m.activity_month) * 12 + month(m.activity_month))
            - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS n_users
FROM m JOIN c USING (user_id) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""

USER_BALANCE_LATEST_SQL = """
SELECT user_id, report_date AS last_date, balance, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
           ORDER BY report_date DESC, loaded_at DESC, balance DESC NULLS LAST) AS rn
  FROM fund_ledger)
WHERE rn = 1 ORDER BY user_id
"""

USER_FLOW_RANK_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY total_flow DESC, user_id) AS rank, user_id, total_flow FROM (
  SELECT user_id, CAST(SUM(COALESCE(total_purchase_amt, 0) + COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_flow
  FROM fund_ledger GROUP BY user_id)
ORDER BY rank
"""

TOP_USERS_BY_FLOW_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY total_flow DESC NULLS LAST, user_id) AS rank, user_id, total_flow FROM (
  SELECT user_id, CAST(SUM(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow
  FROM fund_ledger WHERE report_date >= DATE '2014-08-01' AND report_date < DATE '2014-09-01'
  GROUP BY user_id)
ORDER BY rank LIMIT 10
"""
