"""Change points, ticker communities, spikes and phrases against exhaustive search and brute force."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from fundflow import jobs, schemas
from fundflow.plans import change_points, phrases, tickers


def objective(y, starts):
    """What the cut of ``y`` at ``starts`` costs."""
    price = np.mean(np.diff(y) ** 2) * math.log(len(y))
    return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(y, starts[1:]))


def exhaustive(y, least):
    cuts = [
        [0, *cut]
        for m in range(len(y) // least)
        for cut in itertools.combinations(range(1, len(y)), m)
        if all(b - a >= least for a, b in itertools.pairwise([0, *cut, len(y)]))
    ]
    return min(cuts, key=lambda starts: (round(objective(y, starts), 9), len(starts), starts))


def test_segments_equal_exhaustive_search():
    rnd = np.random.default_rng(1)
    for _ in range(60):
        n = int(rnd.integers(6, 15))
        y = rnd.choice([0.0, 3.0, 8.0], n // 3 + 1).repeat(3)[:n] + rnd.choice([0, 1e-3, 1]) * rnd.normal(size=n)
        if (y != y[0]).any():
            assert change_points.best_segments(y, least=3) == exhaustive(y, 3)


def test_segments_of_short_constant_and_stepped_series():
    assert change_points.best_segments(np.arange(13.0)) == [0]
    assert change_points.best_segments(np.full(50, 2.5)) == [0]
    noise = np.random.default_rng(2).normal(size=90) * 0.1
    assert change_points.best_segments(np.repeat([1.0, 5.0, 2.0], 30) + noise) == [0, 30, 60]


def test_flow_change_points_by_city(spark):
    first = dt.date(2014, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(40) if i != 5]
    rows = [(None, day, 100 if i < 20 else 10_000, -5) for i, day in enumerate(days)] + [(3, first, 7, 8)]
    daily = spark.createDataFrame(rows, "city_id bigint, report_date date, total_purchase bigint, total_redeem bigint")
    got = [tuple(r) for r in change_points.flow_change_points(daily.repartition(3)).collect()]
    assert got == [
        (None, "purchase", days[0], days[19], 20, 100.0),
        (None, "purchase", days[20], days[-1], 19, 10_000.0),
        (None, "redeem", days[0], days[-1], 39, -5.0),
        (3, "purchase", first, first, 1, 7.0),
        (3, "redeem", first, first, 1, 8.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_change_points_cover_every_series(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    levels = defaultdict(list)
    for r in jobs.flow_change_points_job(spark, path).collect():
        levels[r.city_id, r.flow_metric].append(r)
    daily = defaultdict(dict)
    for r in jobs.city_daily_flow_job(spark, path).collect():
        daily[r.city_id, "purchase"][r.report_date] = r.total_purchase
        daily[r.city_id, "redeem"][r.report_date] = r.total_redeem
    assert levels.keys() == daily.keys()
    for key, own in levels.items():
        dates = sorted(daily[key])
        y = np.log1p([max(0, daily[key][day]) for day in dates])
        starts = [dates.index(level.start_date) for level in own]
        assert starts == change_points.best_segments(y)
        for level, start, end in zip(own, starts, [*starts[1:], len(dates)]):
            assert level.end_date == dates[end - 1] and level.n_dates == end - start
            assert math.isclose(level.mean_total, sum(daily[key][day] for day in dates[start:end]) / (end - start), rel_tol=1e-12)


def communities_by_hand(rows, rounds=20):
    stories = defaultdict(set)
    for headline, stock in rows:
        if headline and stock:
            stories[headline].add(stock)
    stories = {headline: stocks for headline, stocks in stories.items() if len(stocks) > 1}
    label = {stock: stock for stocks in stories.values() for stock in stocks}

    def most_frequent(labels):
        counted = Counter(labels)
        return min(counted, key=lambda name: (-counted[name], name))

    for _ in range(rounds):
        of_story = {headline: most_frequent(label[s] for s in stocks) for headline, stocks in stories.items()}
        votes = defaultdict(list)
        for headline, stocks in stories.items():
            for stock in stocks:
                votes[stock].append(of_story[headline])
        label = {stock: most_frequent(own) for stock, own in votes.items()}
    size = Counter(label.values())
    return sorted((name, stock, size[name]) for stock, name in label.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT headline, stock FROM '{path}/news_headlines.parquet'").fetchall()
    got = [(r.community, r.stock, r.n_stocks) for r in jobs.ticker_communities_job(spark, path).collect()]
    assert got == communities_by_hand(rows) and got


def headlines(spark, rows):
    return spark.createDataFrame([(i, text, day, stock) for i, (text, day, stock) in enumerate(rows)], schemas.NEWS_HEADLINES)


def test_communities_find_planted_groups(spark, scratch):
    rnd = random.Random(3)
    groups = [[f"{name}{i}" for i in range(6)] for name in "ABC"]
    rows = [(f"story {n}", None, stock) for n in range(90) for stock in rnd.sample(groups[n % 3], 4) for _ in range(2)]
    rows += [("story bridging two", None, "A0"), ("story bridging two", None, "B0"), ("alone", None, "Z"), (None, None, "Z"), ("", None, "A0")]
    stories = tickers.shared_stories(headlines(spark, rows)).checkpoint()
    got = tickers.ticker_communities(stories, scratch).collect()
    assert {tuple(sorted(r.stock for r in got if r.community == name)) for name in {r.community for r in got}} == {tuple(g) for g in groups}
    assert all(r.n_stocks == 6 for r in got)


def test_spikes_count_missing_days_as_zero(spark):
    day = dt.date(2020, 1, 1)
    rows = [("ACM", day, 1), ("ACM", day + dt.timedelta(27), 99), ("ACM", day + dt.timedelta(28), 15), ("ACM", day + dt.timedelta(56), 2), ("NEW", day + dt.timedelta(28), 3)]
    got = tickers.ticker_mention_spikes(spark.createDataFrame(rows, "stock string, publish_date date, mentions bigint")).collect()
    assert [(r.rank, r.stock, r.usual) for r in got] == [(1, "ACM", 100 / 28), (2, "NEW", 0.0), (3, "ACM", 15 / 28)]
    assert got[1].score == 3.0 and got[0].score == round((15 - 100 / 28) / math.sqrt(100 / 28 + 1), 6)


def test_phrases_of_a_small_feed(spark):
    texts = ["Joint venture, joint venture!", "a joint 7 venture", "joint the venture", "New venture", "joint deal", None, "", "venture"]
    feed = headlines(spark, [(text, None, None) for text in texts])
    stops = spark.createDataFrame([("the",)], schemas.STOP_WORDS)
    pairs = {(r.word1, r.word2): r.occurrences for r in phrases.word_pairs(feed, stops).collect()}
    # The comma and the space part two tokens only; "7" and "the" stand between others.
    assert pairs == {("joint", "venture"): 2, ("venture", "joint"): 1, ("new", "venture"): 1, ("joint", "deal"): 1}
    assert [(r.word1, r.word2) for r in phrases.headline_phrases(phrases.word_pairs(feed, stops)).collect()] == [
        ("venture", "joint"), ("joint", "deal"), ("new", "venture"), ("joint", "venture"),
    ]
    assert phrases.headline_phrases(phrases.word_pairs(feed.where("false"), stops)).count() == 0
