"""How long purchased money stays in the fund, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _inflow(c: str):
    """An amount with null and negative values counted as 0."""
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))


def money_holding_time(ledger: DataFrame) -> DataFrame:
    """days_held, redeemed, remaining: money by the days between its purchase and its redemption.

    ``remaining`` is money that was never redeemed, by its age on the ledger's last date.
    A redemption takes the user's oldest purchased money; what it asks beyond that was in
    the fund before the ledger began and is left out.

    A user's purchases, one after the other, are stretches of a line of money, and so is
    what redemptions take.  Cutting the line at the ends of both gives pieces with one
    purchase date and one redemption date each, so nothing is matched pair by pair.  A
    user has at most one row per calendar day.
    """
    daily = ledger.groupBy("user_id", "report_date").agg(
        F.sum(_inflow("total_purchase_amt")).alias("bought"), F.sum(_inflow("total_redeem_amt")).alias("asked")
    )
    by_date = Window.partitionBy("user_id").orderBy("report_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = daily.withColumn("purchased", F.sum("bought").over(so_far)).withColumn("wanted", F.sum("asked").over(so_far))
    # Whenever more was asked than was there, the excess is lost to all later redemptions too.
    excess = F.greatest(F.max(F.col("wanted") - F.col("purchased")).over(so_far), F.lit(0))
    taken = summed.withColumn("taken", F.col("wanted") - excess)

    no_date = F.lit(None).cast("date")
    ends = F.array(
        F.struct(F.col("purchased").alias("end"), F.when(F.col("bought") > 0, F.col("report_date")).alias("bought_on"), no_date.alias("redeemed_on")),
        F.struct(F.col("taken").alias("end"), no_date.alias("bought_on"), F.when(F.col("asked") > 0, F.col("report_date")).alias("redeemed_on")),
    )
    cuts = taken.select("user_id", F.inline(ends)).where("bought_on IS NOT NULL OR redeemed_on IS NOT NULL")
    # From the far end of the line: the nearest end at or beyond a piece names its date, the earliest of several.
    downwards = Window.partitionBy("user_id").orderBy(F.desc("end"), F.desc(F.coalesce("bought_on", "redeemed_on")))
    beyond = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cuts.select(
        (F.col("end") - F.coalesce(F.lead("end").over(downwards), F.lit(0))).alias("money"),
        F.last("bought_on", ignorenulls=True).over(beyond).alias("bought_on"),
        F.last("redeemed_on", ignorenulls=True).over(beyond).alias("redeemed_on"),
    ).where("money > 0")
    last_date = ledger.agg(F.max("report_date")).scalar()
    stayed = pieces.select("money", "redeemed_on", F.date_diff(F.coalesce("redeemed_on", last_date), "bought_on").alias("days_held"))
    return (
        stayed.groupBy("days_held")
        .agg(
            F.coalesce(F.sum(F.when(F.col("redeemed_on").isNotNull(), F.col("money"))), F.lit(0)).cast("bigint").alias("redeemed"),
            F.coalesce(F.sum(F.when(F.col("redeemed_on").isNull(), F.col("money"))), F.lit(0)).cast("bigint").alias("remaining"),
        )
        .orderBy("days_held")
    )


# Reference SQL (DuckDB) over views named like the tables: every purchase against every
# redemption of its user, by how far their stretches of money overlap.

MONEY_HOLDING_TIME_SQL = """
WITH d AS (
  SELECT user_id, report_date, SUM(GREATEST(COALESCE(total_purchase_amt, 0), 0)) AS p,
         SUM(GREATEST(COALESCE(total_redeem_amt, 0), 0)) AS r
  FROM fund_ledger GROUP BY 1, 2),
s AS (
  SELECT *, SUM(p) OVER w AS bought, SUM(r) OVER w AS asked FROM d
  WINDOW w AS (PARTITION BY user_id ORDER BY report_date ROWS UNBOUNDED PRECEDING)),
t AS (
  SELECT *, asked + LEAST(0, MIN(bought - asked) OVER (PARTITION BY user_id ORDER BY report_date ROWS UNBOUNDED PRECEDING)) AS taken
  FROM s),
u AS (SELECT *, COALESCE(LAG(taken) OVER (PARTITION BY user_id ORDER BY report_date), 0) AS taken_before FROM t),
out AS (
  SELECT b.report_date AS bought_on, o.report_date AS redeemed_on,
         LEAST(b.bought, o.taken) - GREATEST(b.bought - b.p, o.taken_before) AS money
  FROM u b JOIN u o ON b.user_id = o.user_id AND LEAST(b.bought, o.taken) > GREATEST(b.bought - b.p, o.taken_before)),
kept AS (
  SELECT report_date AS bought_on, LEAST(p, bought - MAX(taken) OVER (PARTITION BY user_id)) AS money FROM u),
a AS (
  SELECT redeemed_on - bought_on AS days_held, money AS redeemed, 0 AS remaining FROM out
  UNION ALL
  SELECT (SELECT MAX(report_date) FROM fund_ledger) - bought_on, 0, money FROM kept WHERE money > 0)
SELECT CAST(days_held AS INTEGER) AS days_held, CAST(SUM(redeemed) AS BIGINT) AS redeemed, CAST(SUM(remaining) AS BIGINT) AS remaining
FROM a GROUP BY 1 ORDER BY 1
"""
