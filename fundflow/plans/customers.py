"""Models of the fund's customers: who will redeem next month, and which users are alike.

Both reduce the ledger to one row per user, or per user and month, in a single
aggregation that combines map-side; the models are then fitted by MLlib on that table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import as_date, epoch_day, month_start
from fundflow.plans.ledger import amount

FEATURES = ["log_purchase", "log_redeem", "n_dates"]


def log_amount(c: str) -> Column:
    """ln(1 + amount), with a negative amount counted as 0."""
    return F.log1p(F.greatest(F.col(c), F.lit(0)))


def user_months(ledger: DataFrame) -> DataFrame:
    """user_id, month_start, the features of a month, and ``redeems_next``.

    ``redeems_next`` is 1 if the user has a row with a redemption above 0 in the next
    calendar month, else 0.  The dates of a month are kept as one bit each.
    """
    months = ledger.groupBy("user_id", month_start("report_date").alias("month_start")).agg(
        F.sum(amount("total_purchase_amt")).alias("purchase"),
        F.sum(amount("total_redeem_amt")).alias("redeem"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(report_date))"))).alias("n_dates"),
        F.max(amount("total_redeem_amt") > 0).alias("redeems"),
    )
    by_month = Window.partitionBy("user_id").orderBy("month_start")
    follows = F.lead("month_start").over(by_month) == F.add_months("month_start", 1)
    return months.select(
        "user_id",
        "month_start",
        log_amount("purchase").alias("log_purchase"),
        log_amount("redeem").alias("log_redeem"),
        F.col("n_dates").cast("double").alias("n_dates"),
        F.coalesce(follows & F.lead("redeems").over(by_month), F.lit(False)).cast("double").alias("redeems_next"),
    )


def user_redemption_forecast(months: DataFrame, month: str = "2014-08", reg_param: float = 0.01) -> DataFrame:
    """user_id, probability: how likely each user of ``month`` redeems in the month after it.

    ``months`` has the columns of ``user_months`` and is read several times, so it
    should be stored.  A logistic regression learns from all months before ``month``:
    it minimises the mean log loss plus ``reg_param`` / 2 times the squared weights of
    the unscaled features.  If all examples had the same outcome, that is the
    probability; without examples it is null.
    """
    first = F.lit(as_date(month + "-01"))
    examples = months.where(F.col("month_start") < first)
    current = months.where(F.col("month_start") == first)
    outcome = examples.agg(F.min("redeems_next").alias("low"), F.max("redeems_next").alias("high")).first()
    if outcome.low == outcome.high:
        return current.select("user_id", F.lit(outcome.low).cast("double").alias("probability")).orderBy("user_id")
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(
        labelCol="redeems_next", regParam=reg_param, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-12
    ).fit(features.transform(examples))
    scored = model.transform(features.transform(current))
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability")).orderBy("user_id")


def user_totals(ledger: DataFrame) -> DataFrame:
    """user_id, total_purchase, total_redeem, n_dates over the whole ledger."""
    # Dates are collected map-side: at most one entry per calendar day, however many rows a user has.
    return ledger.groupBy("user_id").agg(
        F.sum(amount("total_purchase_amt")).cast("bigint").alias("total_purchase"),
        F.sum(amount("total_redeem_amt")).cast("bigint").alias("total_redeem"),
        F.size(F.collect_set(epoch_day("report_date"))).cast("bigint").alias("n_dates"),
    )


def user_segments(totals: DataFrame, k: int = 5, starts: int = 12) -> DataFrame:
    """user_id, total_purchase, total_redeem, n_dates, segment: users in ``k`` segments of similar behaviour.

    ``totals`` has the columns of ``user_totals`` and is read many times, so it should
    be stored.  Purchases, redemptions and active dates are compared on a logarithmic
    scale, each with mean 0 and standard deviation 1.  k-means is run from ``starts``
    different starts and the closest fit is kept.  With at most ``k`` different
    points, each is a segment of its own.
    """
    logs = [log_amount("total_purchase"), log_amount("total_redeem"), F.log("n_dates")]
    points = totals.select("*", *[x.alias(name) for x, name in zip(logs, FEATURES[:2] + ["log_dates"])])
    names = FEATURES[:2] + ["log_dates"]
    spread = points.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in names],
        # Equal values may differ from their mean by rounding; they have no spread.
        *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"sd_{c}") for c in names],
    ).first()
    for c in names:
        sd = spread[f"sd_{c}"]
        points = points.withColumn(c, (F.col(c) - spread[f"mean_{c}"]) / sd if sd else F.lit(0.0))
    few = points.select(*names).distinct().limit(k + 1).collect()
    if len(few) <= k:
        place = F.array_position(F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(names, row)]) for row in few]), F.struct(*names))
        segmented = points.withColumn("segment", place.cast("int")) if few else points.withColumn("segment", F.lit(1))
    else:
        vectors = VectorAssembler(inputCols=names, outputCol="point").transform(points).persist()
        with ThreadPoolExecutor(max_workers=4) as pool:
            fits = list(pool.map(lambda seed: KMeans(k=k, seed=seed, featuresCol="point", maxIter=50).fit(vectors), range(starts)))
        vectors.unpersist()
        best = min(fits, key=lambda model: model.summary.trainingCost)
        segmented = best.transform(vectors).withColumn("segment", (F.col("prediction") + 1).cast("int"))
    return segmented.select("user_id", "total_purchase", "total_redeem", "n_dates", "segment").orderBy("user_id")
