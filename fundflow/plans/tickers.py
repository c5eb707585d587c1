"""How tickers make news: days on which one is suddenly in many headlines, and tickers that share headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import epoch_day
from fundflow.operators.ranking import top_k
from fundflow.plans.news import TICKER_DAILY_MENTIONS_SQL


def ticker_mention_spikes(daily: DataFrame, k: int = 100, window: int = 28) -> DataFrame:
    """rank, stock, publish_date, mentions, usual, score: the ``k`` ticker days furthest above the usual.

    ``daily`` holds stock, publish_date and mentions.  ``usual`` is the mean over the
    ``window`` calendar days before, those without a headline counted as 0; the score is
    the excess over it in units of its likely deviation.  Days whose window begins before
    the feed does are left out.  A ticker has at most one row per calendar day, so even
    the most mentioned one fits into a task.
    """
    before = Window.partitionBy("stock").orderBy(epoch_day("publish_date")).rangeBetween(-window, -1)
    usual = F.coalesce(F.sum("mentions").over(before), F.lit(0)) / F.lit(float(window))
    start = daily.agg(F.date_add(F.min("publish_date"), window)).scalar()
    scored = (
        daily.withColumn("usual", usual)
        .where(F.col("publish_date") >= start)
        .withColumn("score", F.round((F.col("mentions") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 6))
    )
    top = top_k(scored, [F.desc("score"), F.asc("stock"), F.asc("publish_date")], k)
    return top.select("rank", "stock", "publish_date", "mentions", "usual", "score").orderBy("rank")


def shared_stories(headlines: DataFrame) -> DataFrame:
    """story, stock, weight: which tickers appear under the same headline text.

    Headlines under the same set of at least two tickers are one story with their
    number as its weight; in all that follows they would behave alike.
    """
    filed = headlines.where("headline != '' AND stock != ''")
    # The set of a headline is bounded by the number of tickers and built map-side.
    stocks = filed.groupBy("headline").agg(F.array_sort(F.collect_set("stock")).alias("stocks")).where(F.size("stocks") > 1)
    stories = stocks.groupBy("stocks").agg(F.count(F.lit(1)).alias("weight"))
    return stories.select(F.md5(F.to_json("stocks")).alias("story"), F.explode("stocks").alias("stock"), "weight")


def _most_frequent(votes: DataFrame, voter: str) -> DataFrame:
    """``voter``, label: the label with the largest weight for each voter, the smallest of several."""
    counted = votes.groupBy(voter, "label").agg(F.sum("weight").alias("votes"))
    return counted.groupBy(voter).agg(F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label"))


def ticker_communities(stories: DataFrame, folder: str, rounds: int = 20) -> DataFrame:
    """stock, community, n_stocks: groups of tickers that keep appearing under the same headlines.

    ``stories`` has the columns of ``shared_stories`` and is read in every round, so it
    should be stored.  Each ticker starts with its own name as label.  In a round, every
    story takes the most frequent label of its tickers and then every ticker that of its
    stories.  No pair of tickers is ever listed.  The labels of each round are written
    below ``folder``; once a round changes none, all later ones would not either.
    """
    spark = stories.sparkSession
    labels = stories.select("stock", F.col("stock").alias("label")).distinct()
    for number in range(rounds):
        of_stories = _most_frequent(stories.join(labels, "stock").withColumn("weight", F.lit(1)), "story")
        of_stocks = _most_frequent(stories.join(of_stories, "story"), "stock")
        marked = of_stocks.join(labels.withColumnRenamed("label", "before"), "stock")
        marked.select("stock", "label", (F.col("label") != F.col("before")).alias("changed")).write.parquet(f"{folder}/round-{number}")
        labels = spark.read.parquet(f"{folder}/round-{number}")
        if labels.where("changed").isEmpty():
            break
        labels = labels.drop("changed")
    named = labels.select("stock", F.col("label").alias("community"))
    sizes = named.groupBy("community").agg(F.count(F.lit(1)).alias("n_stocks"))
    return named.join(sizes, "community").select("stock", "community", "n_stocks").orderBy("community", "stock")


# Reference SQL (DuckDB) over views named like the tables.

TICKER_MENTION_SPIKES_SQL = f"""
WITH d AS ({TICKER_DAILY_MENTIONS_SQL}),
u AS (
  SELECT d.*, (SELECT COALESCE(SUM(e.mentions), 0) FROM d e
               WHERE e.stock = d.stock AND e.publish_date BETWEEN d.publish_date - 28 AND d.publish_date - 1) / 28.0 AS usual
  FROM d WHERE d.publish_date >= (SELECT MIN(publish_date) + 28 FROM d)),
s AS (SELECT *, round((mentions - usual) / sqrt(usual + 1), 6) AS score FROM u)
SELECT ROW_NUMBER() OVER (ORDER BY score DESC, stock, publish_date) AS rank, stock, publish_date, mentions,
       CAST(usual AS DOUBLE) AS usual, CAST(score AS DOUBLE) AS score
FROM s ORDER BY rank LIMIT 100
"""
