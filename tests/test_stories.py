"""Story table, filled tickers and holding times on made-up rows and on held-out tickers."""

import datetime as dt
import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

import tables as T
from fundflow import jobs, schemas
from fundflow.plans import holding, stories
from fundflow.sources import read_table


def test_news_ingest_tells_stories_from_rejects(spark, scratch):
    rows = [
        (1, "  Acme\t beats\n", "2020-06-05 10:30:00-04:00", " acm "),
        (1, "  Acme\t beats\n", "2020-06-05 10:30:00-04:00", " acm "),
        (2, "Acme beats", "2020-06-05 10:00:00-05:00", "BLT"),
        (3, "Acme beats", "2020-06-05 14:30:00+00:00", "ZZ"),
        (4, "Acme Beats", "2020-02-29 00:00:00-04:00", "é1"),
        (5, "\u00a0", "2021-02-28 23:59:59-04:00", "a"),
        (6, "bad day", "2021-02-29 10:00:00-04:00", "A"),
        (7, "no offset", "2021-02-28 10:00:00", "A"),
        (8, " \r\n", "2021-02-28 10:00:00-04:00", "A"),
        (9, "no ticker", "2021-02-28 10:00:00-04:00", "\t"),
        (10, None, None, None),
    ]
    spark.createDataFrame(rows, schemas.NEWS_HEADLINES).write.parquet(f"{scratch}/in/news_headlines.parquet")
    got = jobs.news_ingest_job(spark, f"{scratch}/in", f"{scratch}/out").drop("published_at").collect()
    assert [tuple(r) for r in got] == [
        (1, "ACM", "Acme beats", 1),
        (2, "BLT", "Acme beats", 1),
        (3, "ZZ", "Acme beats", 1),
        (4, "é1", "Acme Beats", 4),
        (5, "A", "\u00a0", 5),
    ]
    rejects = {r.headline_id: r.reason for r in spark.read.parquet(f"{scratch}/out/rejects").collect()}
    assert rejects == {
        6: "no time of publication", 7: "no time of publication", 8: "no headline", 9: "no ticker", 10: "no headline",
    }


def test_most_held_out_tickers_are_found_again(spark, data_root):
    feed = read_table(spark, f"{data_root}/sf0.1", "news_headlines")
    known = (F.trim(F.coalesce("headline", F.lit(""))) != "") & (F.trim(F.coalesce("stock", F.lit(""))) != "")
    hidden = known & (F.pmod(F.xxhash64("headline_id"), F.lit(10)) == 3)
    truth = {r.headline_id: r.stock for r in feed.where(hidden).select("headline_id", "stock").distinct().collect()}
    left = feed.where(~hidden & known).groupBy("stock").agg(F.count_distinct("headline_id").alias("n")).where("n >= 10")
    often = {r.stock for r in left.collect()}
    filled = {r.headline_id: r.stock for r in stories.missing_ticker_fill(feed.withColumn("stock", F.when(~hidden, F.col("stock")))).collect()}
    judged = [i for i, stock in truth.items() if stock in often]
    assert len(judged) > 500
    assert sum(filled[i] == truth[i] for i in judged) / len(judged) > 0.85


def test_tickers_are_filled_for_every_story_without_one(spark):
    rows = [(1, "Acme wins", None, "ACM"), (2, "Acme loses", None, None), (2, "Acme loses", None, None), (3, "unheard of", None, " "), (4, None, None, None)]
    feed = spark.createDataFrame(rows, schemas.NEWS_HEADLINES)
    assert [tuple(r) for r in stories.missing_ticker_fill(feed).collect()] == [(2, "ACM"), (3, "ACM")]
    assert [tuple(r) for r in stories.missing_ticker_fill(feed.where("stock IS NULL")).collect()] == [(2, None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_holding_time_matches_a_queue(spark, seed):
    rnd = random.Random(seed)
    rows = [
        (rnd.randrange(4), T.d("20140101") + dt.timedelta(days=rnd.randrange(30)), rnd.choice([None, -5, 0, 10, 25]), rnd.choice([None, -1, 0, 12, 30]))
        for _ in range(120)
    ]
    redeemed, remaining = Counter(), Counter()
    last = max(r[1] for r in rows)
    for user in range(4):
        queue = deque()
        for day in sorted({r[1] for r in rows if r[0] == user}):
            own = [r for r in rows if r[:2] == (user, day)]
            queue.append([day, sum(max(0, r[2] or 0) for r in own)])
            wanted = sum(max(0, r[3] or 0) for r in own)
            while wanted and queue:
                bought, money = queue[0]
                part = min(money, wanted)
                redeemed[(day - bought).days] += part
                wanted -= part
                queue[0][1] -= part
                if not queue[0][1]:
                    queue.popleft()
        for bought, money in queue:
            remaining[(last - bought).days] += money
    expected = [(n, redeemed[n], remaining[n]) for n in range(31) if redeemed[n] or remaining[n]]
    ledger = spark.createDataFrame(
        [(user, day, 0, 0, p, 0, 0, 0, r, 0, T.ts("20140301")) for user, day, p, r in rows], schemas.FUND_LEDGER
    )
    assert [tuple(r) for r in holding.money_holding_time(ledger).collect()] == expected
