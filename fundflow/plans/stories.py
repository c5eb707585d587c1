"""The headline feed as a table of stories: cleaned, with repeats traced, and with missing tickers filled in."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.operators.ranking import top_n_per_group

#: White space in the feed: spaces, tabs, line feeds and carriage returns.
WHITE_SPACE = " \t\n\r"
#: A date and time followed by a UTC offset.
PUBLISHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"


def _stripped(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(WHITE_SPACE))


def cleaned_stories(headlines: DataFrame) -> DataFrame:
    """headline_id, published_at, stock, headline, reason: one row per story; accepted ones have no ``reason``.

    Rows that share a ``headline_id`` are copies of one story.
    """
    stories = headlines.dropDuplicates(["headline_id"])
    moment = F.when(F.col("published").rlike(PUBLISHED), F.try_to_timestamp("published", F.lit("yyyy-MM-dd HH:mm:ssxxx")))
    cleaned = stories.select(
        "headline_id",
        moment.alias("published_at"),
        F.translate(_stripped("stock"), string.ascii_lowercase, string.ascii_uppercase).alias("stock"),
        F.regexp_replace(_stripped("headline"), f"[{WHITE_SPACE}]+", " ").alias("headline"),
    )
    reason = (
        F.when(F.coalesce("headline", F.lit("")) == "", "no headline")
        .when(F.coalesce("stock", F.lit("")) == "", "no ticker")
        .when(F.col("published_at").isNull(), "no time of publication")
    )
    return cleaned.withColumn("reason", reason)


def traced_stories(accepted: DataFrame) -> DataFrame:
    """headline_id, published_at, stock, headline, first_id: stories with the first one of the same headline.

    Most headlines occur once.  Repeated ones are found by a 128-bit hash, so the
    texts themselves are neither grouped nor sorted.
    """
    hashed = accepted.withColumn("text_hash", F.md5("headline"))
    first = F.min(F.struct("published_at", "headline_id"))["headline_id"]
    repeated = hashed.groupBy("text_hash").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashed.join(repeated, "text_hash", "left").select(
        "headline_id", "published_at", "stock", "headline", F.coalesce("first", "headline_id").alias("first_id")
    )


def _features(stories: DataFrame, column: str) -> DataFrame:
    """``column`` with every word of each headline and every pair of neighbouring words, and their places."""
    words = stories.select(column, F.array_remove(F.split("headline", r"[^\p{L}\p{N}]+"), "").alias("words"))
    # The last word has no neighbour and makes no pair.
    both = F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda a, b: F.array(a, F.concat(a, F.lit(" "), b)))
    placed = words.select(column, F.posexplode(both).alias("place", "both"))
    return placed.select(column, "place", F.explode("both").alias("feature")).where("feature IS NOT NULL")


def missing_ticker_fill(headlines: DataFrame, least_share: float = 0.2) -> DataFrame:
    """headline_id, stock: the most likely ticker of every story that has a headline but no ticker.

    Stories with a ticker show which words, and pairs of words, point to which ticker:
    names and ticker symbols do, common words don't.  A word votes for the tickers that
    carry at least ``least_share`` of its occurrences, with the square of that share; rare
    words are trusted less, and words further on in a headline count less, as the story is
    filed under the first company it names.  Without any vote the most frequent ticker is
    taken.  Tickers are returned exactly as stored.
    """

    def blank(c: str) -> Column:
        return F.trim(F.coalesce(F.col(c), F.lit(""))) == ""

    stories = headlines.select("headline_id", "headline", "stock").dropDuplicates(["headline_id"]).where(~blank("headline"))
    filed, unfiled = stories.where(~blank("stock")), stories.where(blank("stock"))
    counts = _features(filed, "stock").groupBy("feature", "stock").agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / least_share tickers of a word pass, so the number of votes is bounded.
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    share = F.col("n") / (F.col("total") + 1)
    pointing = counts.join(totals, "feature").withColumn("share", share).where(share >= least_share)
    votes = _features(unfiled, "headline_id").join(pointing, "feature")
    scored = votes.groupBy("headline_id", "stock").agg(F.sum(F.pow("share", F.lit(2)) / (1 + F.col("place") / 4)).alias("score"))
    best = top_n_per_group(scored, ["headline_id"], [F.desc("score"), F.asc("stock")], 1)
    usual = filed.groupBy("stock").agg(F.count(F.lit(1)).alias("n")).agg(F.min(F.struct(-F.col("n"), "stock"))["stock"]).scalar()
    return (
        unfiled.select("headline_id")
        .join(best.select("headline_id", "stock"), "headline_id", "left")
        .select("headline_id", F.coalesce("stock", usual).alias("stock"))
        .orderBy("headline_id")
    )


# Reference SQL (DuckDB) over views named like the tables.

NEWS_INGEST_SQL = r"""
WITH one AS (SELECT DISTINCT ON (headline_id) * FROM news_headlines),
c AS (
  SELECT headline_id, translate(trim(stock, E' \t\n\r'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS stock,
         regexp_replace(trim(headline, E' \t\n\r'), '[ \t\n\r]+', ' ', 'g') AS headline,
         CASE WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d')
              THEN try_strptime(substr(published, 1, 19), '%Y-%m-%d %H:%M:%S')
                   - to_seconds(CAST(substr(published, 20, 1) || '1' AS INTEGER)
                                * (3600 * CAST(substr(published, 21, 2) AS INTEGER) + 60 * CAST(substr(published, 24, 2) AS INTEGER)))
         END AS published_at
  FROM one)
SELECT headline_id, published_at, stock, headline,
       FIRST_VALUE(headline_id) OVER (PARTITION BY headline ORDER BY published_at, headline_id) AS first_id
FROM c WHERE stock <> '' AND headline <> '' AND published_at IS NOT NULL ORDER BY headline_id
"""
