"""City-of-residence reports: ledger rows joined to user profiles.

Every report here follows one join rule: a ledger row joins each profile row
of its user, so a user without a profile drops out, a user with k profile rows
counts k times, and a null city_id is a group of its own.  Monthly and one-day
reports reduce the ledger to a few rows per user before the join (sums and counts
are distributive), so the join and the shuffle after it carry per-user rows, not
the omnibus account's raw rows; reports per day join the rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import in_month, weekday_name
from fundflow.functions.numbers import round_half_up_ratio
from fundflow.operators.joins import join_cities, profile_cities, salted_join
from fundflow.operators.ranking import top_n_per_group
from fundflow.plans.ledger import amount
from fundflow.plans.users import month_user_flow


def _weighted(c: str):
    return F.col(c) * F.col("copies")


def city_daily_totals(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """(city_id, report_date, total_purchase, total_redeem), unordered.

    A user has about one row a day, so summing per user and date first would
    only shuffle the ledger once more.  Rows meet the profiles directly; adaptive
    execution broadcasts those when they are small and else splits the omnibus
    account.
    """
    flows = ledger.select(
        "user_id", "report_date", amount("total_purchase_amt").alias("p"), amount("total_redeem_amt").alias("r")
    )
    return (
        join_cities(flows, profiles)
        .groupBy("city_id", "report_date")
        .agg(
            F.sum(_weighted("p")).cast("bigint").alias("total_purchase"),
            F.sum(_weighted("r")).cast("bigint").alias("total_redeem"),
        )
    )


def city_daily_flow(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    return city_daily_totals(ledger, profiles).orderBy(F.asc_nulls_first("city_id"), "report_date")


def city_weekday_avg_flow(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per city and weekday, the truncated mean of the city's daily totals."""
    daily = city_daily_totals(ledger, profiles)
    return (
        daily.groupBy("city_id", weekday_name("report_date").alias("weekday"))
        .agg(
            F.expr("sum(total_purchase) div count(1)").alias("avg_purchase"),
            F.expr("sum(total_redeem) div count(1)").alias("avg_redeem"),
        )
        .orderBy(F.asc_nulls_first("city_id"), "weekday")
    )


def _balance_sums(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("user_id").agg(
        F.sum("balance").alias("sb"), F.count("balance").alias("nb")
    )


def _city_balance(per_user: DataFrame, profiles: DataFrame, keys: list[str]) -> DataFrame:
    grouped = join_cities(per_user, profiles).groupBy(*keys, "city_id").agg(
        F.sum(_weighted("sb")).alias("s"), F.sum(_weighted("nb")).alias("n")
    )
    return grouped.select(*keys, "city_id", round_half_up_ratio(F.col("s"), F.col("n")).alias("avg_balance"))


def city_avg_balance(ledger: DataFrame, profiles: DataFrame, day: str = "2014-03-01") -> DataFrame:
    """Mean balance per city on one day, exactly rounded half up to 2 decimals."""
    on_day = ledger.filter(F.col("report_date") == F.lit(day).cast("date"))
    result = _city_balance(_balance_sums(on_day), profiles, [])
    return result.orderBy(F.desc_nulls_last("avg_balance"), F.asc_nulls_first("city_id"))


def city_avg_balance_by_day(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    balances = ledger.select(
        "user_id", "report_date", F.col("balance").alias("sb"), F.col("balance").isNotNull().cast("bigint").alias("nb")
    )
    result = _city_balance(balances, profiles, ["report_date"])
    return result.orderBy("report_date", F.asc_nulls_first("city_id"))


def _city_month_flow(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    flows = month_user_flow(ledger)
    return (
        join_cities(flows, profiles)
        .groupBy("month_start", "city_id", "user_id")
        .agg(F.sum(_weighted("total_flow")).cast("bigint").alias("total_flow"))
    )


def user_city_month_flow(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (month, city, user) flow: the table top-user reports cut from."""
    return _city_month_flow(ledger, profiles).select("month_start", "city_id", "user_id", "total_flow").orderBy(
        "month_start", F.asc_nulls_first("city_id"), "user_id"
    )


def _flow_order() -> list:
    return [F.desc_nulls_last("total_flow"), F.asc("user_id")]


def city_top_users_ranked(ledger: DataFrame, profiles: DataFrame, month: str = "2014-08", n: int = 3) -> DataFrame:
    """city_id, rank, user_id, total_flow: each city's first ``n`` users of the month."""
    in_range = ledger.filter(in_month("report_date", month))
    flows = _city_month_flow(in_range, profiles)
    return top_n_per_group(flows, ["city_id"], _flow_order(), n).select("city_id", "rank", "user_id", "total_flow")


def city_top_users(ledger: DataFrame, profiles: DataFrame, month: str = "2014-08", n: int = 3) -> DataFrame:
    """Each city's first ``n`` users by flow in the month; the rank is not output."""
    ranked = city_top_users_ranked(ledger, profiles, month, n)
    return ranked.orderBy(F.asc_nulls_first("city_id"), "rank").select("city_id", "user_id", "total_flow")


def city_top_users_monthly(ledger: DataFrame, profiles: DataFrame, n: int = 3) -> DataFrame:
    """``city_top_users`` for every month of the ledger, with the rank."""
    top = top_n_per_group(_city_month_flow(ledger, profiles), ["month_start", "city_id"], _flow_order(), n)
    return top.select("month_start", "city_id", "rank", "user_id", "total_flow").orderBy(
        "month_start", F.asc_nulls_first("city_id"), "rank"
    )


def city_monthly_active_users(
    ledger: DataFrame, profiles: DataFrame, month: str = "2014-08", min_days: int = 5
) -> DataFrame:
    """Active users of the month, counted once in each distinct city of the user."""
    active = (
        ledger.filter(in_month("report_date", month))
        .groupBy("user_id")
        .agg(F.countDistinct("report_date").alias("days"))
        .filter(F.col("days") >= min_days)
        .select("user_id")
    )
    cities = profiles.select("user_id", "city_id").distinct()
    return (
        active.join(cities, "user_id")
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .orderBy(F.asc_nulls_first("city_id"))
    )


def day_balances(ledger: DataFrame, day: str) -> DataFrame:
    """(user_id, balance) of every ledger row of ``day`` with a balance."""
    on_day = ledger.filter((F.col("report_date") == F.lit(day).cast("date")) & F.col("balance").isNotNull())
    return on_day.select("user_id", "balance")


def city_balance_quantiles_approx(
    ledger: DataFrame, profiles: DataFrame, day: str = "2014-03-01", accuracy: int = 10000, hot_users: list | dict | None = None
) -> DataFrame:
    """Approximate p50, p90 and p99 balance per city on one day.

    This report needs every balance, not a per-user sum, so raw rows meet the
    profiles; ``hot_users`` (a list from ``fundflow.operators.joins.hot_keys``
    or a dict of salt counts from ``salts_for``) are spread over several join
    tasks.  ``percentile_approx`` keeps a mergeable
    summary per task, so a city holding most users is summarised map-side;
    rank error is at most 1/accuracy.  A user's balances count once per
    profile copy.
    """
    joined = salted_join(day_balances(ledger, day), profile_cities(profiles), "user_id", hot_users or [])
    weighted = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], accuracy)
    return (
        weighted.groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "city_id",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
        .orderBy(F.asc_nulls_first("city_id"))
    )


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Users with several profile rows, and how many distinct cities they name."""
    return (
        profiles.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("city_id").alias("n_cities"))
        .filter(F.col("n_rows") > 1)
        .orderBy("user_id")
    )


def orphan_ledger_users(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ledger users with no profile row, with the rows and flow they carry."""
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
        F.sum(amount("total_redeem_amt")).cast("bigint").alias("total_redeem"),
    )
    known = profiles.select("user_id").distinct()
    return per_user.join(known, "user_id", "left_anti").orderBy("user_id")


def city_flow_concentration(ledger: DataFrame, profiles: DataFrame, n: int = 3) -> DataFrame:
    """Per month and city: how much of the city's flow its ``n`` largest users carry.

    month_start, city_id, n_users, total_flow, top_flow (sum of the first ``n``
    users' flow in the city_top_users order) and top_share = top_flow /
    total_flow.  A high share means the city's money movement hangs on a few
    accounts.  Users whose flow is null count as users but add no flow.
    """
    flows = _city_month_flow(ledger, profiles)
    keys = ["month_start", "city_id"]
    # A large city's users are never sorted in one task: the top-n cut keeps at
    # most n rows per city and map task before its shuffle, and the totals are
    # combined map-side.  Both feed one aggregation, so a null city stays a group.
    every_user = flows.select(
        *keys, F.lit(1).alias("_user"), "total_flow", F.lit(None).cast("bigint").alias("_top")
    )
    top_users = top_n_per_group(flows, keys, _flow_order(), n).select(
        *keys, F.lit(None).cast("int").alias("_user"), F.lit(None).cast("bigint").alias("total_flow"),
        F.col("total_flow").alias("_top"),
    )
    return (
        every_user.unionByName(top_users)
        .groupBy(*keys)
        .agg(
            F.count("_user").alias("n_users"),
            F.sum("total_flow").cast("bigint").alias("total_flow"),
            F.sum("_top").cast("bigint").alias("top_flow"),
        )
        .withColumn("top_share", F.try_divide(F.col("top_flow").cast("double"), F.col("total_flow").cast("double")))
        .orderBy("month_start", F.asc_nulls_first("city_id"))
    )


# Reference SQL (DuckDB) over views named like the tables.  The join is the
# plain row-level inner join; the plans above reach the same numbers after
# pre-aggregating the ledger per user.  Half-up rounding is done in integers.

CITY_DAILY_FLOW_SQL = """
SELECT p.city_id, l.report_date,
       CAST(SUM(COALESCE(l.total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
       CAST(SUM(COALESCE(l.total_redeem_amt, 0)) AS BIGINT) AS total_redeem
FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

CITY_WEEKDAY_AVG_FLOW_SQL = """
WITH d AS (
  SELECT p.city_id, l.report_date,
         SUM(COALESCE(l.total_purchase_amt, 0)) AS tp, SUM(COALESCE(l.total_redeem_amt, 0)) AS tr
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id GROUP BY 1, 2)
SELECT city_id, dayname(report_date) AS weekday,
       CAST((SUM(tp) - SUM(tp) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_purchase,
       CAST((SUM(tr) - SUM(tr) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_redeem
FROM d GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

CITY_AVG_BALANCE_SQL = """
WITH j AS (
  SELECT p.city_id, SUM(l.balance) AS s, COUNT(l.balance) AS n
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id
  WHERE l.report_date = DATE '2014-03-01' GROUP BY p.city_id)
SELECT city_id,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100.0 END AS avg_balance
FROM j ORDER BY avg_balance DESC NULLS LAST, city_id NULLS FIRST
"""

CITY_AVG_BALANCE_BY_DAY_SQL = """
WITH j AS (
  SELECT l.report_date, p.city_id, SUM(l.balance) AS s, COUNT(l.balance) AS n
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id GROUP BY 1, 2)
SELECT report_date, city_id,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100.0 END AS avg_balance
FROM j ORDER BY report_date, city_id NULLS FIRST
"""

USER_CITY_MONTH_FLOW_SQL = """
SELECT CAST(date_trunc('month', l.report_date) AS DATE) AS month_start, p.city_id, l.user_id,
       CAST(SUM(l.total_purchase_amt + l.total_redeem_amt) AS BIGINT) AS total_flow
FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id
GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3
"""

CITY_TOP_USERS_SQL = """
WITH f AS (
  SELECT p.city_id, l.user_id, CAST(SUM(l.total_purchase_amt + l.total_redeem_amt) AS BIGINT) AS total_flow
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id
  WHERE l.report_date >= DATE '2014-08-01' AND l.report_date < DATE '2014-09-01'
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY total_flow DESC NULLS LAST, user_id) AS rk FROM f)
SELECT city_id, user_id, total_flow FROM r WHERE rk <= 3 ORDER BY city_id NULLS FIRST, rk
"""

CITY_TOP_USERS_MONTHLY_SQL = """
WITH f AS (
  SELECT CAST(date_trunc('month', l.report_date) AS DATE) AS month_start, p.city_id, l.user_id,
         CAST(SUM(l.total_purchase_amt + l.total_redeem_amt) AS BIGINT) AS total_flow
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start, city_id
                                   ORDER BY total_flow DESC NULLS LAST, user_id) AS rank FROM f)
SELECT month_start, city_id, rank, user_id, total_flow FROM r WHERE rank <= 3
ORDER BY month_start, city_id NULLS FIRST, rank
"""

CITY_MONTHLY_ACTIVE_USERS_SQL = """
WITH a AS (
  SELECT user_id FROM fund_ledger
  WHERE report_date >= DATE '2014-08-01' AND report_date < DATE '2014-09-01'
  GROUP BY user_id HAVING COUNT(DISTINCT report_date) >= 5),
c AS (SELECT DISTINCT user_id, city_id FROM user_profiles)
SELECT c.city_id, COUNT(*) AS active_users FROM a JOIN c USING (user_id)
GROUP BY c.city_id ORDER BY c.city_id NULLS FIRST
"""

PROFILE_CONFLICTS_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT city_id) AS n_cities
FROM user_profiles GROUP BY user_id HAVING COUNT(*) > 1 ORDER BY user_id
"""

ORPHAN_LEDGER_USERS_SQL = """
SELECT user_id, COUNT(*) AS n_rows,
       CAST(SUM(COALESCE(total_purchase_amt, 0)) AS BIGINT) AS total_purchase,
       CAST(SUM(COALESCE(total_redeem_amt, 0)) AS BIGINT) AS total_redeem
FROM fund_ledger WHERE user_id NOT IN (SELECT user_id FROM user_profiles)
GROUP BY user_id ORDER BY user_id
"""

CITY_FLOW_CONCENTRATION_SQL = """
WITH f AS (
  SELECT CAST(date_trunc('month', l.report_date) AS DATE) AS month_start, p.city_id, l.user_id,
         SUM(l.total_purchase_amt + l.total_redeem_amt) AS total_flow
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start, city_id
                                   ORDER BY total_flow DESC NULLS LAST, user_id) AS pos FROM f)
SELECT month_start, city_id, COUNT(*) AS n_users, CAST(SUM(total_flow) AS BIGINT) AS total_flow,
       CAST(SUM(CASE WHEN pos <= 3 THEN total_flow END) AS BIGINT) AS top_flow,
       CASE WHEN SUM(total_flow) <> 0
            THEN CAST(SUM(CASE WHEN pos <= 3 THEN total_flow END) AS DOUBLE) / CAST(SUM(total_flow) AS DOUBLE) END AS top_share
FROM r GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""
