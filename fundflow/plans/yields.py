"""Fund yields against fund flows: weekday profiles, correlation and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start, weekday_name
from fundflow.operators.stats import correlation_p_value, pearson

#: The yield measures and flow measures that are paired, in report order.
YIELD_METRICS = [("daily_yield", "avg_daily_yield"), ("yield_7d", "avg_yield_7d")]
FLOW_METRICS = [("purchase", "avg_purchase"), ("redeem", "avg_redeem")]


def accepted_yields(yields: DataFrame) -> DataFrame:
    return yields.filter(F.col("daily_yield").isNotNull() & F.col("yield_7d").isNotNull())


def yield_rejects(yields: DataFrame) -> DataFrame:
    """Rows the yield averages leave out because a yield is missing."""
    return yields.filter(F.col("daily_yield").isNull() | F.col("yield_7d").isNull()).orderBy("report_date")


def weekday_avg_yield(yields: DataFrame) -> DataFrame:
    """Unrounded mean of both yields per weekday over complete rows."""
    return (
        accepted_yields(yields)
        .groupBy(weekday_name("report_date").alias("weekday"))
        .agg(F.avg("daily_yield").alias("avg_daily_yield"), F.avg("yield_7d").alias("avg_yield_7d"))
        .orderBy("weekday")
    )


def weekday_avg_flow(daily: DataFrame) -> DataFrame:
    """Truncated mean of the daily totals per weekday (a busy date weighs as one)."""
    return (
        daily.groupBy(weekday_name("report_date").alias("weekday"))
        .agg(
            F.expr("sum(total_purchase) div count(1)").alias("avg_purchase"),
            F.expr("sum(total_redeem) div count(1)").alias("avg_redeem"),
        )
        .orderBy("weekday")
    )


def weekday_yield_flow_profile(weekday_yield: DataFrame, weekday_flow: DataFrame) -> DataFrame:
    return (
        weekday_yield.join(weekday_flow, "weekday", "inner")
        .select("weekday", "avg_daily_yield", "avg_yield_7d", "avg_purchase", "avg_redeem")
        .orderBy("weekday")
    )


def weekday_yield_flow_by_month(daily: DataFrame, yields: DataFrame) -> DataFrame:
    """The weekday yield and flow profile computed for each calendar month.

    Same rules as the whole-span profile: yield means over rows with both
    yields, flow means as truncated means of the daily totals.  A month and
    weekday appear only when both sides have a row for them.  Both sides are
    grouped before the join, so the join sees at most seven rows per month.
    """
    keys = [month_start("report_date").alias("month_start"), weekday_name("report_date").alias("weekday")]
    wy = accepted_yields(yields).groupBy(*keys).agg(
        F.avg("daily_yield").alias("avg_daily_yield"), F.avg("yield_7d").alias("avg_yield_7d")
    )
    wf = daily.groupBy(*keys).agg(
        F.expr("sum(total_purchase) div count(1)").alias("avg_purchase"),
        F.expr("sum(total_redeem) div count(1)").alias("avg_redeem"),
    )
    return (
        wy.join(wf, ["month_start", "weekday"], "inner")
        .select("month_start", "weekday", "avg_daily_yield", "avg_yield_7d", "avg_purchase", "avg_redeem")
        .orderBy("month_start", "weekday")
    )


def _pairs(profile: DataFrame, key: str) -> DataFrame:
    """Long form: one row per key and (yield_metric, flow_metric) with x, y."""
    combos = [
        F.struct(
            F.lit(ym).alias("yield_metric"),
            F.lit(fm).alias("flow_metric"),
            F.col(yc).cast("double").alias("x"),
            F.col(fc).cast("double").alias("y"),
        )
        for ym, yc in YIELD_METRICS
        for fm, fc in FLOW_METRICS
    ]
    return profile.select(key, F.explode(F.array(*combos)).alias("_p")).select(key, "_p.*")


def _metric_grid(spark) -> DataFrame:
    rows = [(ym, fm) for ym, _ in YIELD_METRICS for fm, _ in FLOW_METRICS]
    return spark.createDataFrame(rows, "yield_metric string, flow_metric string")


def _constant(c: str):
    """Whether a side of the pairs is the same throughout, apart from the last bits of its means."""
    return F.max(c) - F.min(c) <= 1e-12 * F.max(F.abs(c))


def _pearson():
    """The correlation of the pairs; a constant side has none."""
    return F.when(~_constant("x") & ~_constant("y"), pearson("x", "y"))


def _fit_pairs(pairs: DataFrame) -> DataFrame:
    flat_x, flat_y = _constant("x"), _constant("y")
    stats = pairs.groupBy("yield_metric", "flow_metric").agg(
        F.count(F.lit(1)).alias("n"),
        _pearson().alias("pearson_r"),
        F.when(~flat_x, F.try_divide(F.covar_samp("x", "y"), F.var_samp("x"))).alias("slope"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.when(flat_y, 0.0).otherwise(F.var_samp("y")).alias("var_y"),
    )
    # Four fixed metric pairs, so every pair is reported even on empty input.
    grid = _metric_grid(pairs.sparkSession)
    return grid.join(stats, ["yield_metric", "flow_metric"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )


def yield_flow_correlation(profile: DataFrame) -> DataFrame:
    """Pearson r of weekday yield means against weekday flow means, four pairs."""
    fits = _fit_pairs(_pairs(profile, "weekday"))
    return fits.select("yield_metric", "flow_metric", "n", "pearson_r").orderBy("yield_metric", "flow_metric")


def correlation_p_value_table(profile: DataFrame) -> DataFrame:
    fits = _fit_pairs(_pairs(profile, "weekday"))
    return fits.select(
        "yield_metric",
        "flow_metric",
        "n",
        "pearson_r",
        correlation_p_value(F.col("pearson_r"), F.col("n")).alias("p_value"),
    ).orderBy("yield_metric", "flow_metric")


def yield_flow_regression(profile: DataFrame) -> DataFrame:
    """Least-squares flow = intercept + slope * yield over the weekday profile."""
    fits = _fit_pairs(_pairs(profile, "weekday"))
    return fits.select(
        "yield_metric",
        "flow_metric",
        "n",
        "slope",
        (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        # A constant flow is fitted exactly by the horizontal line: r2 = 1.
        F.when(F.col("slope").isNull(), None)
        .when(F.col("var_y") == 0, 1.0)
        .otherwise(F.col("pearson_r") * F.col("pearson_r"))
        .alias("r2"),
        correlation_p_value(F.col("pearson_r"), F.col("n")).alias("p_value"),
    ).orderBy("yield_metric", "flow_metric")


def daily_yield_flow_correlation(daily: DataFrame, yields: DataFrame) -> DataFrame:
    """Pearson r at the daily grain; a date's yields are means of its complete rows."""
    per_date = accepted_yields(yields).groupBy("report_date").agg(
        F.avg("daily_yield").alias("avg_daily_yield"), F.avg("yield_7d").alias("avg_yield_7d")
    )
    paired = per_date.join(
        daily.select(
            "report_date", F.col("total_purchase").alias("avg_purchase"), F.col("total_redeem").alias("avg_redeem")
        ),
        "report_date",
    )
    fits = _fit_pairs(_pairs(paired, "report_date"))
    return fits.select("yield_metric", "flow_metric", "n", "pearson_r").orderBy("yield_metric", "flow_metric")


def yield_flow_lagged_correlation(daily: DataFrame, yields: DataFrame, max_lag: int = 7) -> DataFrame:
    """Pearson r of each yield on day d against each flow total on day d + lag.

    A yield that leads flows shows its strongest correlation at a positive
    lag.  Each date's yields are the means of its complete rows; the yield
    side is replicated once per lag (bounded by the calendar) and equi-joined
    to the daily totals on the shifted date.
    """
    per_date = accepted_yields(yields).groupBy("report_date").agg(
        F.avg("daily_yield").alias("avg_daily_yield"), F.avg("yield_7d").alias("avg_yield_7d")
    )
    shifted = per_date.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"),
        "report_date",
        "avg_daily_yield",
        "avg_yield_7d",
    ).withColumn("flow_date", F.date_add("report_date", F.col("lag_days")))
    flows = daily.select(
        F.col("report_date").alias("flow_date"),
        F.col("total_purchase").alias("avg_purchase"),
        F.col("total_redeem").alias("avg_redeem"),
    )
    paired = shifted.join(flows, "flow_date").drop("flow_date", "report_date")
    pairs = _pairs(paired, "lag_days")
    return (
        pairs.groupBy("lag_days", "yield_metric", "flow_metric")
        .agg(F.count(F.lit(1)).alias("n"), _pearson().alias("pearson_r"))
        .select(F.col("lag_days").cast("int").alias("lag_days"), "yield_metric", "flow_metric", "n", "pearson_r")
        .orderBy("lag_days", "yield_metric", "flow_metric")
    )


# Reference SQL (DuckDB) over views named like the tables.

_WEEKDAY_FLOW_CTE = """
daily AS (
  SELECT report_date, SUM(COALESCE(total_purchase_amt, 0)) AS tp, SUM(COALESCE(total_redeem_amt, 0)) AS tr
  FROM fund_ledger GROUP BY report_date),
wf AS (
  SELECT dayname(report_date) AS weekday,
         CAST((SUM(tp) - SUM(tp) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_purchase,
         CAST((SUM(tr) - SUM(tr) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_redeem
  FROM daily GROUP BY 1),
wy AS (
  SELECT dayname(report_date) AS weekday, AVG(daily_yield) AS avg_daily_yield, AVG(yield_7d) AS avg_yield_7d
  FROM fund_yields WHERE daily_yield IS NOT NULL AND yield_7d IS NOT NULL GROUP BY 1),
prof AS (SELECT * FROM wy JOIN wf USING (weekday))
"""

WEEKDAY_AVG_FLOW_SQL = "WITH " + _WEEKDAY_FLOW_CTE + "SELECT weekday, avg_purchase, avg_redeem FROM wf ORDER BY weekday"

WEEKDAY_AVG_YIELD_SQL = "WITH " + _WEEKDAY_FLOW_CTE + "SELECT weekday, avg_daily_yield, avg_yield_7d FROM wy ORDER BY weekday"

WEEKDAY_YIELD_FLOW_PROFILE_SQL = (
    "WITH " + _WEEKDAY_FLOW_CTE
    + "SELECT weekday, avg_daily_yield, avg_yield_7d, avg_purchase, avg_redeem FROM prof ORDER BY weekday"
)

WEEKDAY_YIELD_FLOW_BY_MONTH_SQL = """
WITH daily AS (
  SELECT report_date, SUM(COALESCE(total_purchase_amt, 0)) AS tp, SUM(COALESCE(total_redeem_amt, 0)) AS tr
  FROM fund_ledger GROUP BY report_date),
wf AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, dayname(report_date) AS weekday,
         CAST((SUM(tp) - SUM(tp) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_purchase,
         CAST((SUM(tr) - SUM(tr) % COUNT(*)) // COUNT(*) AS BIGINT) AS avg_redeem
  FROM daily GROUP BY 1, 2),
wy AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, dayname(report_date) AS weekday,
         AVG(daily_yield) AS avg_daily_yield, AVG(yield_7d) AS avg_yield_7d
  FROM fund_yields WHERE daily_yield IS NOT NULL AND yield_7d IS NOT NULL GROUP BY 1, 2)
SELECT month_start, weekday, avg_daily_yield, avg_yield_7d, avg_purchase, avg_redeem
FROM wy JOIN wf USING (month_start, weekday) ORDER BY 1, 2
"""

YIELD_REJECTS_SQL = """
SELECT report_date, daily_yield, yield_7d FROM fund_yields
WHERE daily_yield IS NULL OR yield_7d IS NULL ORDER BY report_date
"""

_PAIRS = """
pairs AS (
  SELECT 'daily_yield' AS yield_metric, 'purchase' AS flow_metric, avg_daily_yield AS x, CAST(avg_purchase AS DOUBLE) AS y FROM prof
  UNION ALL SELECT 'daily_yield', 'redeem', avg_daily_yield, CAST(avg_redeem AS DOUBLE) FROM prof
  UNION ALL SELECT 'yield_7d', 'purchase', avg_yield_7d, CAST(avg_purchase AS DOUBLE) FROM prof
  UNION ALL SELECT 'yield_7d', 'redeem', avg_yield_7d, CAST(avg_redeem AS DOUBLE) FROM prof)
"""

YIELD_FLOW_CORRELATION_SQL = (
    "WITH " + _WEEKDAY_FLOW_CTE + ", " + _PAIRS
    + """SELECT yield_metric, flow_metric, COUNT(*) AS n,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson_r
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2"""
)

DAILY_YIELD_FLOW_CORRELATION_SQL = """
WITH d AS (
  SELECT report_date, SUM(COALESCE(total_purchase_amt, 0)) AS tp, SUM(COALESCE(total_redeem_amt, 0)) AS tr
  FROM fund_ledger GROUP BY report_date),
y AS (
  SELECT report_date, AVG(daily_yield) AS dy, AVG(yield_7d) AS y7 FROM fund_yields
  WHERE daily_yield IS NOT NULL AND yield_7d IS NOT NULL GROUP BY report_date),
p AS (SELECT * FROM d JOIN y USING (report_date)),
pairs AS (
  SELECT 'daily_yield' AS yield_metric, 'purchase' AS flow_metric, dy AS x, CAST(tp AS DOUBLE) AS y FROM p
  UNION ALL SELECT 'daily_yield', 'redeem', dy, CAST(tr AS DOUBLE) FROM p
  UNION ALL SELECT 'yield_7d', 'purchase', y7, CAST(tp AS DOUBLE) FROM p
  UNION ALL SELECT 'yield_7d', 'redeem', y7, CAST(tr AS DOUBLE) FROM p)
SELECT yield_metric, flow_metric, COUNT(*) AS n,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson_r
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2
"""

YIELD_FLOW_LAGGED_CORRELATION_SQL = """
WITH d AS (
  SELECT report_date, SUM(COALESCE(total_purchase_amt, 0)) AS tp, SUM(COALESCE(total_redeem_amt, 0)) AS tr
  FROM fund_ledger GROUP BY report_date),
y AS (
  SELECT report_date, AVG(daily_yield) AS dy, AVG(yield_7d) AS y7 FROM fund_yields
  WHERE daily_yield IS NOT NULL AND yield_7d IS NOT NULL GROUP BY report_date),
p AS (
  SELECT CAST(k.lag AS INTEGER) AS lag_days, y.dy, y.y7, d.tp, d.tr
  FROM y, range(0, 8) AS k(lag) JOIN d ON d.report_date = y.report_date + CAST(k.lag AS INTEGER)),
pairs AS (
  SELECT lag_days, 'daily_yield' AS yield_metric, 'purchase' AS flow_metric, dy AS x, CAST(tp AS DOUBLE) AS y FROM p
  UNION ALL SELECT lag_days, 'daily_yield', 'redeem', dy, CAST(tr AS DOUBLE) FROM p
  UNION ALL SELECT lag_days, 'yield_7d', 'purchase', y7, CAST(tp AS DOUBLE) FROM p
  UNION ALL SELECT lag_days, 'yield_7d', 'redeem', y7, CAST(tr AS DOUBLE) FROM p)
SELECT lag_days, yield_metric, flow_metric, COUNT(*) AS n,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson_r
FROM pairs GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
