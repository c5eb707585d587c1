"""Approximate analyses checked against exact counts on the sample tables."""

import math

import pytest
from pyspark.sql import functions as F

from fundflow import schemas
from fundflow.operators.joins import hot_keys
from fundflow.plans import cities, news, users
from fundflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_top_words_within_bounds(spark, data):
    heads, stops = read_table(spark, data, "news_headlines"), read_table(spark, data, "stop_words")
    exact = {r.word: r.occurrences for r in news.word_counts(heads, stops).collect()}
    n = sum(exact.values())
    k = 100
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    got = news.approx_top_words(heads, stops, k).collect()
    assert [r.rank for r in got] == list(range(1, min(k, len(exact)) + 1))
    listed = {r.word: r.est_occurrences for r in got}
    for w, e in listed.items():
        assert abs(e - exact[w]) <= 0.001 * n
        assert exact[w] >= kth - 0.002 * n
    for w, c in exact.items():
        if c > kth + 0.002 * n:
            assert w in listed


def test_monthly_distinct_users_within_five_percent(spark, data):
    ledger = read_table(spark, data, "fund_ledger")
    exact = {
        r.m: r.n
        for r in ledger.groupBy(F.trunc("report_date", "month").alias("m")).agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.month_start: r.approx_users for r in users.monthly_distinct_users_approx(ledger).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_city_balance_quantiles_rank_error(spark, data):
    ledger, profiles = read_table(spark, data, "fund_ledger"), read_table(spark, data, "user_profiles")
    day = ledger.filter("report_date = date'2014-03-01' and balance is not null").select("user_id", "balance")
    joined = day.join(profiles.select("user_id", "city_id"), "user_id").collect()
    by_city = {}
    for r in joined:
        by_city.setdefault(r.city_id, []).append(r.balance)
    hot = hot_keys(cities.day_balances(ledger, "2014-03-01"), "user_id", 0.01)
    assert 1 in hot
    got = cities.city_balance_quantiles_approx(ledger, profiles, "2014-03-01", hot_users=hot).collect()
    assert {r.city_id for r in got} == set(by_city)
    for r in got:
        values = by_city[r.city_id]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= math.ceil(q * n) + 0.01 * n
            assert at_most >= math.ceil(q * n) - 0.01 * n


def test_approx_top_words_of_evenly_spread_words(spark):
    # Made-up words, each of which occurs once.
    rows = [(i, f"word{''.join(chr(97 + int(c)) for c in str(i))}", None, None) for i in range(5000)]
    heads = spark.createDataFrame(rows, schemas.NEWS_HEADLINES)
    stops = spark.createDataFrame([("the",)], "word string")
    got = news.approx_top_words(heads, stops, 100).collect()
    assert [r.rank for r in got] == list(range(1, 101))
    assert len({r.word for r in got}) == 100
