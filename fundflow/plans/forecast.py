"""Straight-line trends of daily flow totals: fit, forecast and back-test.

Lines are fitted from exact sufficient statistics (n, Σx, Σy, Σxy, Σx²) with
x = days since 1970-01-01, so one aggregate fits any number of lines (per
measure, per city, per month of history) in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import as_date, epoch_day, month_start, weekday_name
from fundflow.operators.stats import line_from_sums, line_sums

#: The two measures a daily-totals table carries.
MEASURES = ["total_purchase", "total_redeem"]


def _long(daily: DataFrame, keys: list[str]) -> DataFrame:
    """One row per daily row and measure: keys, measure, x, y."""
    return daily.select(
        *keys,
        epoch_day("report_date").alias("x"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("y")) for m in MEASURES])).alias("_m"),
    ).select(*keys, "x", "_m.measure", "_m.y")


def _sums(prefix: str) -> list:
    return [F.col(prefix + name) for name in ("n", "sx", "sy", "sxy", "sxx")]


def _fit(stats: DataFrame, prefix: str = "") -> DataFrame:
    slope, intercept = line_from_sums(*_sums(prefix))
    return stats.withColumn("slope", slope).withColumn("intercept", intercept)


def trend_value(slope, intercept, x):
    """The line's value at ``x`` truncated toward zero; null when there is no line."""
    return F.when(slope.isNotNull(), (intercept + slope * x).cast("bigint"))


def flow_trend_model(daily: DataFrame) -> DataFrame:
    """measure, n_days, slope, intercept for both measures."""
    stats = _long(daily, []).groupBy("measure").agg(*line_sums(F.col("x"), F.col("y")))
    grid = daily.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    fitted = _fit(grid.join(stats, "measure", "left"))
    return fitted.select(
        "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_days"), "slope", "intercept"
    ).orderBy("measure")


def _forecast(daily: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per group of ``keys``: fit both lines and extrapolate to every day of the range.

    The range is generated per fitted group with ``sequence``; no join is needed.
    """
    stats = daily.groupBy(*keys).agg(
        *[a for m in MEASURES for a in line_sums(epoch_day("report_date"), F.col(m), prefix=m + "_")]
    )
    lines = []
    for m in MEASURES:
        slope, intercept = line_from_sums(*_sums(m + "_"))
        lines += [slope.alias(m + "_slope"), intercept.alias(m + "_intercept")]
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY")))
    spread = stats.select(*keys, *lines, days.alias("report_date"))
    x = epoch_day("report_date")
    out = [trend_value(F.col(m + "_slope"), F.col(m + "_intercept"), x).alias(m) for m in MEASURES]
    return spread.select(*keys, "report_date", *out)


def flow_forecast(daily: DataFrame, start: str = "2014-09-01", end: str = "2014-09-30") -> DataFrame:
    """Each day of [start, end] with both trend lines, truncated toward zero."""
    return _forecast(daily, [], start, end).orderBy("report_date")


def flow_forecast_by_city(city_daily: DataFrame, start: str = "2014-09-01", end: str = "2014-09-30") -> DataFrame:
    return _forecast(city_daily, ["city_id"], start, end).orderBy(F.asc_nulls_first("city_id"), "report_date")


def forecast_backtest(daily: DataFrame, min_history: int = 60) -> DataFrame:
    """Mean absolute error of each month's forecast from earlier days only.

    Monthly sufficient statistics are accumulated over earlier months with a
    window (one row per month and measure), so every test month's line is
    fitted without re-reading its history; the daily rows of each month are
    then scored against their month's line with an equi-join on the month.
    """
    rows = _long(daily, ["report_date"]).withColumn("month_start", month_start("report_date"))
    monthly = rows.groupBy("month_start", "measure").agg(*line_sums(F.col("x"), F.col("y")))
    earlier = Window.partitionBy("measure").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    history = monthly.select(
        "month_start",
        "measure",
        *[F.sum(c).over(earlier).alias("h_" + c) for c in ("n", "sx", "sy", "sxy", "sxx")],
    ).filter(F.col("h_n") >= min_history)
    models = _fit(history, prefix="h_").select("month_start", "measure", "slope", "intercept")
    predicted = trend_value(F.col("slope"), F.col("intercept"), F.col("x"))
    scored = rows.join(models, ["month_start", "measure"]).select(
        "month_start", "measure", F.abs(predicted - F.col("y")).alias("err")
    )
    return (
        scored.groupBy("month_start", "measure")
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg("err").alias("mae"))
        .orderBy("month_start", "measure")
    )


def flow_forecast_weekday(daily: DataFrame, start: str = "2014-09-01", end: str = "2014-09-30") -> DataFrame:
    """The straight-line trend plus each weekday's mean residual, for every day of [start, end].

    The trend is the line of ``flow_trend_model``; a weekday's adjustment is
    the mean of (actual - trend) over the daily rows falling on that weekday,
    0 for a weekday without history.  Values are truncated toward zero; a
    measure is null when the trend is (fewer than two distinct dates).  The
    whole-table sums run as one window over the daily rows (one row per
    calendar day), so no model row has to be joined back.
    """
    everything = Window.partitionBy("measure")
    rows = _long(daily, ["report_date"])
    stats = rows.select(
        "report_date",
        "measure",
        "x",
        "y",
        *[F.sum(c).over(everything).alias(name) for c, name in _window_sums(F.col("x"), F.col("y"))],
    )
    slope, intercept = line_from_sums(*_sums(""))
    fitted = stats.select("report_date", "measure", "y", slope.alias("slope"), intercept.alias("intercept"), "x")
    by_weekday = fitted.groupBy("measure", weekday_name("report_date").alias("weekday")).agg(
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("adjust"),
    )
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 DAY")))
    spread = by_weekday.select("measure", "weekday", "slope", "intercept", "adjust", days.alias("report_date"))
    on_weekday = spread.filter(weekday_name("report_date") == F.col("weekday"))
    trend = F.col("intercept") + F.col("slope") * epoch_day("report_date")
    value = F.when(F.col("slope").isNotNull(), (trend + F.col("adjust")).cast("bigint"))
    predicted = on_weekday.select("report_date", "measure", value.alias("v"))
    wide = predicted.groupBy("report_date").pivot("measure", MEASURES).agg(F.first("v"))
    # A weekday with no history predicts the plain trend.
    trend = _forecast(daily, [], start, end).select(
        "report_date", *[F.col(m).alias("trend_" + m) for m in MEASURES]
    )
    return (
        trend.join(wide, "report_date", "left")
        .select("report_date", *[F.coalesce(F.col(m), F.col("trend_" + m)).alias(m) for m in MEASURES])
        .orderBy("report_date")
    )


def forecast_backtest_weekday(daily: DataFrame, min_history: int = 60) -> DataFrame:
    """``forecast_backtest`` for the weekday-adjusted forecast of ``flow_forecast_weekday``.

    A weekday's mean residual over the history is mean(y) - intercept -
    slope * mean(x) over that weekday's rows, so per-(month, weekday) counts
    and sums accumulated over earlier months are enough; no history is
    re-read per test month.
    """
    rows = _long(daily, ["report_date"]).select(
        "*", month_start("report_date").alias("month_start"), weekday_name("report_date").alias("weekday")
    )
    earlier = Window.partitionBy("measure").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    monthly = rows.groupBy("month_start", "measure").agg(*line_sums(F.col("x"), F.col("y")))
    history = monthly.select(
        "month_start", "measure", *[F.sum(c).over(earlier).alias("h_" + c) for c in ("n", "sx", "sy", "sxy", "sxx")]
    ).filter(F.col("h_n") >= min_history)
    models = _fit(history, prefix="h_").select("month_start", "measure", "slope", "intercept")
    per_weekday = rows.groupBy("month_start", "measure", "weekday").agg(
        F.count("y").alias("wn"),
        F.sum(F.col("x").cast("decimal(38,0)")).alias("wsx"),
        F.sum(F.col("y").cast("decimal(38,0)")).alias("wsy"),
    )
    # Each scored row finds its weekday's history in the cell of its own month
    # and weekday; a weekday without earlier rows gets no adjustment.
    earlier_w = Window.partitionBy("measure", "weekday").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    weekday_history = per_weekday.select(
        "month_start",
        "measure",
        "weekday",
        *[F.sum(c).over(earlier_w).alias("h" + c) for c in ("wn", "wsx", "wsy")],
    )
    scored = (
        rows.join(models, ["month_start", "measure"])
        .join(weekday_history, ["month_start", "measure", "weekday"], "left")
        .withColumn(
            "adjust",
            F.coalesce(
                F.when(
                    F.col("hwn") > 0,
                    (F.col("hwsy").cast("double") - F.col("slope") * F.col("hwsx").cast("double")) / F.col("hwn")
                    - F.col("intercept"),
                ),
                F.lit(0.0),
            ),
        )
    )
    trend = F.col("intercept") + F.col("slope") * F.col("x")
    value = F.when(F.col("slope").isNotNull(), (trend + F.col("adjust")).cast("bigint"))
    return (
        scored.select("month_start", "measure", F.abs(value - F.col("y")).alias("err"))
        .groupBy("month_start", "measure")
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg("err").alias("mae"))
        .orderBy("month_start", "measure")
    )


def _window_sums(x, y):
    xd = x.cast("decimal(38,0)")
    yd = y.cast("decimal(38,0)")
    return [
        (F.when(y.isNotNull(), F.lit(1)), "n"),
        (F.when(y.isNotNull(), xd), "sx"),
        (yd, "sy"),
        (xd * yd, "sxy"),
        (F.when(y.isNotNull(), xd * xd), "sxx"),
    ]


# Reference SQL (DuckDB) over views named like the tables, using the
# engine's own least-squares aggregates.

_DAILY_X = """
d AS (
  SELECT report_date, datediff('day', DATE '1970-01-01', report_date) AS x,
         CAST(SUM(COALESCE(total_purchase_amt, 0)) AS DOUBLE) AS tp,
         CAST(SUM(COALESCE(total_redeem_amt, 0)) AS DOUBLE) AS tr
  FROM fund_ledger GROUP BY report_date)
"""

FLOW_TREND_MODEL_SQL = (
    "WITH " + _DAILY_X
    + """SELECT 'total_purchase' AS measure, COUNT(*) AS n_days, regr_slope(tp, x) AS slope, regr_intercept(tp, x) AS intercept FROM d
UNION ALL
SELECT 'total_redeem', COUNT(*), regr_slope(tr, x), regr_intercept(tr, x) FROM d
ORDER BY measure"""
)

FLOW_FORECAST_SQL = (
    "WITH " + _DAILY_X
    + """, m AS (SELECT regr_slope(tp, x) AS sp, regr_intercept(tp, x) AS ip,
                  regr_slope(tr, x) AS sr, regr_intercept(tr, x) AS ir FROM d),
g AS (SELECT CAST(s AS DATE) AS report_date FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY) t(s))
SELECT g.report_date,
       CAST(trunc(ip + sp * datediff('day', DATE '1970-01-01', g.report_date)) AS BIGINT) AS total_purchase,
       CAST(trunc(ir + sr * datediff('day', DATE '1970-01-01', g.report_date)) AS BIGINT) AS total_redeem
FROM g, m ORDER BY 1"""
)

FLOW_FORECAST_BY_CITY_SQL = """
WITH d AS (
  SELECT p.city_id, l.report_date, datediff('day', DATE '1970-01-01', l.report_date) AS x,
         CAST(SUM(COALESCE(l.total_purchase_amt, 0)) AS DOUBLE) AS tp,
         CAST(SUM(COALESCE(l.total_redeem_amt, 0)) AS DOUBLE) AS tr
  FROM fund_ledger l JOIN user_profiles p ON l.user_id = p.user_id GROUP BY 1, 2),
m AS (SELECT city_id, regr_slope(tp, x) AS sp, regr_intercept(tp, x) AS ip,
             regr_slope(tr, x) AS sr, regr_intercept(tr, x) AS ir FROM d GROUP BY city_id),
g AS (SELECT CAST(s AS DATE) AS report_date FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY) t(s))
SELECT m.city_id, g.report_date,
       CAST(trunc(ip + sp * datediff('day', DATE '1970-01-01', g.report_date)) AS BIGINT) AS total_purchase,
       CAST(trunc(ir + sr * datediff('day', DATE '1970-01-01', g.report_date)) AS BIGINT) AS total_redeem
FROM m, g ORDER BY 1 NULLS FIRST, 2
"""

FORECAST_BACKTEST_SQL = (
    "WITH " + _DAILY_X
    + """, dm AS (SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month_start FROM d),
months AS (SELECT DISTINCT month_start FROM dm),
fits AS (
  SELECT m.month_start, regr_slope(h.tp, h.x) AS sp, regr_intercept(h.tp, h.x) AS ip,
         regr_slope(h.tr, h.x) AS sr, regr_intercept(h.tr, h.x) AS ir
  FROM months m JOIN dm h ON h.report_date < m.month_start
  GROUP BY m.month_start HAVING COUNT(*) >= 60)
SELECT f.month_start, 'total_purchase' AS measure, COUNT(*) AS n_days,
       AVG(abs(CAST(trunc(f.ip + f.sp * t.x) AS BIGINT) - CAST(t.tp AS BIGINT))) AS mae
FROM fits f JOIN dm t ON t.month_start = f.month_start GROUP BY 1, 2
UNION ALL
SELECT f.month_start, 'total_redeem', COUNT(*),
       AVG(abs(CAST(trunc(f.ir + f.sr * t.x) AS BIGINT) - CAST(t.tr AS BIGINT)))
FROM fits f JOIN dm t ON t.month_start = f.month_start GROUP BY 1, 2
ORDER BY 1, 2"""
)

FLOW_FORECAST_WEEKDAY_SQL = (
    "WITH " + _DAILY_X
    + """, m AS (SELECT regr_slope(tp, x) AS sp, regr_intercept(tp, x) AS ip,
                  regr_slope(tr, x) AS sr, regr_intercept(tr, x) AS ir FROM d),
w AS (SELECT dayname(d.report_date) AS weekday, AVG(d.tp - (m.ip + m.sp * d.x)) AS ap, AVG(d.tr - (m.ir + m.sr * d.x)) AS ar
      FROM d, m GROUP BY 1),
g AS (SELECT CAST(s AS DATE) AS report_date FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY) t(s))
SELECT g.report_date,
       CAST(trunc(ip + sp * datediff('day', DATE '1970-01-01', g.report_date) + COALESCE(w.ap, 0)) AS BIGINT) AS total_purchase,
       CAST(trunc(ir + sr * datediff('day', DATE '1970-01-01', g.report_date) + COALESCE(w.ar, 0)) AS BIGINT) AS total_redeem
FROM g CROSS JOIN m LEFT JOIN w ON w.weekday = dayname(g.report_date) ORDER BY 1"""
)

FORECAST_BACKTEST_WEEKDAY_SQL = (
    "WITH " + _DAILY_X
    + """, dm AS (SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month_start, dayname(report_date) AS weekday FROM d),
months AS (SELECT DISTINCT month_start FROM dm),
fits AS (
  SELECT m.month_start, regr_slope(h.tp, h.x) AS sp, regr_intercept(h.tp, h.x) AS ip,
         regr_slope(h.tr, h.x) AS sr, regr_intercept(h.tr, h.x) AS ir
  FROM months m JOIN dm h ON h.report_date < m.month_start
  GROUP BY m.month_start HAVING COUNT(*) >= 60),
adj AS (
  SELECT f.month_start, h.weekday, AVG(h.tp - (f.ip + f.sp * h.x)) AS ap, AVG(h.tr - (f.ir + f.sr * h.x)) AS ar
  FROM fits f JOIN dm h ON h.report_date < f.month_start GROUP BY 1, 2)
SELECT f.month_start, 'total_purchase' AS measure, COUNT(*) AS n_days,
       AVG(abs(CAST(trunc(f.ip + f.sp * t.x + COALESCE(a.ap, 0)) AS BIGINT) - CAST(t.tp AS BIGINT))) AS mae
FROM fits f JOIN dm t ON t.month_start = f.month_start
LEFT JOIN adj a ON a.month_start = f.month_start AND a.weekday = t.weekday GROUP BY 1, 2
UNION ALL
SELECT f.month_start, 'total_redeem', COUNT(*),
       AVG(abs(CAST(trunc(f.ir + f.sr * t.x + COALESCE(a.ar, 0)) AS BIGINT) - CAST(t.tr AS BIGINT)))
FROM fits f JOIN dm t ON t.month_start = f.month_start
LEFT JOIN adj a ON a.month_start = f.month_start AND a.weekday = t.weekday GROUP BY 1, 2
ORDER BY 1, 2"""
)
