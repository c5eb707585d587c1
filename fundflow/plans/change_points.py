"""Dates on which the daily purchases or redemptions of a city moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewest successive dates that make a level.
MIN_DATES = 7


def best_segments(y: np.ndarray, least: int = MIN_DATES) -> list[int]:
    """Where the segments of ``y`` begin in the cut that fits best for its number of segments.

    The cut minimises the squared distances of all values to the mean of their segment,
    plus 2 v ln(n) for each segment; v, the noise, is half the mean squared step from one
    value to the next.  Of equally good cuts it takes the one with the fewest segments,
    then the one that cuts earliest.  Every cut is considered: the best continuation from
    each place is found from the end backwards.
    """
    n = len(y)
    if n < 2 * least or (y == y[0]).all():
        return [0]
    price = np.mean(np.diff(y) ** 2) * np.log(n)
    y = y - y.mean()
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    cost, count, follows = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    slack = 1e-10 * max(squares[n], price)
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        around = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(around, 0) + price + cost[ends]
        equal = ends[total <= total.min() + slack]
        end = equal[np.argmin(count[equal])]
        cost[start], count[start], follows[start] = total.min(), count[end] + 1, end
    starts = [0]
    while follows[starts[-1]] < n:
        starts.append(int(follows[starts[-1]]))
    return starts


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def segment_starts(series: pd.Series) -> pd.Series:
    """For each series of values the places, from 0, at which its segments begin."""
    return series.map(lambda y: best_segments(np.asarray(y, float)))


def flow_change_points(city_daily: DataFrame) -> DataFrame:
    """city_id, flow_metric, start_date, end_date, n_dates, mean_total: the levels of each city's daily flows.

    ``city_daily`` holds city_id, report_date, total_purchase and total_redeem.  A series
    has at most one value per calendar day, so each fits into one row; levels are found on
    a logarithmic scale, with negative totals as 0.  Dates without a total are skipped.
    """
    metrics = F.array(
        F.struct(F.lit("purchase").alias("flow_metric"), F.col("total_purchase").alias("total")),
        F.struct(F.lit("redeem").alias("flow_metric"), F.col("total_redeem").alias("total")),
    )
    totals = city_daily.select("city_id", "report_date", F.inline(metrics))
    series = totals.groupBy("city_id", "flow_metric").agg(F.array_sort(F.collect_list(F.struct("report_date", "total"))).alias("days"))
    starts = segment_starts(F.transform("days", lambda day: F.log1p(F.greatest(day["total"], F.lit(0)).cast("double"))))
    cut = series.withColumn("starts", starts).select("*", F.posexplode("starts").alias("number", "first"))
    last = F.coalesce(F.get("starts", F.col("number") + 1), F.size("days"))
    levels = cut.select("city_id", "flow_metric", F.slice("days", F.col("first") + 1, last - F.col("first")).alias("level"))
    total = F.aggregate("level", F.lit(0).cast("decimal(38,0)"), lambda so_far, day: (so_far + day["total"]).cast("decimal(38,0)"))
    return levels.select(
        "city_id",
        "flow_metric",
        F.get("level", F.lit(0))["report_date"].alias("start_date"),
        F.element_at("level", -1)["report_date"].alias("end_date"),
        F.size("level").cast("bigint").alias("n_dates"),
        (total.cast("double") / F.size("level")).alias("mean_total"),
    ).orderBy(F.asc_nulls_first("city_id"), "flow_metric", "start_date")
