"""Redemption forecast and user segments against fits in numpy, on given and on small made-up tables."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

import tables as T
from fundflow import jobs, schemas
from fundflow.plans import customers


def month_after(first):
    return dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)


def forecast_by_hand(rows, month):
    """user -> probability, by Newton's method on rows of (user, date, purchase, redemption)."""
    months = defaultdict(list)
    for user, day, purchase, redeem in rows:
        months[user, day.replace(day=1)].append((day, purchase or 0, redeem or 0))
    x = {
        key: [1.0, math.log1p(max(0, sum(r[1] for r in own))), math.log1p(max(0, sum(r[2] for r in own))), len({r[0] for r in own})]
        for key, own in months.items()
    }
    redeems = {key for key, own in months.items() if any(r[2] > 0 for r in own)}
    examples = [key for key in x if key[1] < month]
    features = np.array([x[key] for key in examples], float)
    target = np.array([(user, month_after(first)) in redeems for user, first in examples], float)
    weights, penalty = np.zeros(4), 0.01 * np.diag([0.0, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (p - target) / len(target) + penalty @ weights
        weights -= np.linalg.solve((features.T * p * (1 - p)) @ features / len(target) + penalty, slope)
    return {user: 1 / (1 + math.exp(-np.dot(x[user, first], weights))) for user, first in x if first == month}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_redemption_forecast_is_the_regularised_optimum(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = duckdb.sql(
        f"SELECT user_id, report_date, total_purchase_amt, total_redeem_amt FROM '{path}/fund_ledger.parquet'"
    ).fetchall()
    expected = forecast_by_hand(rows, dt.date(2014, 8, 1))
    got = {r.user_id: r.probability for r in jobs.user_redemption_forecast_job(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[user] - expected[user]) for user in expected) < 1e-5


def ledger_of(spark, rows):
    """Ledger rows from (user, yyyymmdd, purchase, redemption)."""
    return spark.createDataFrame(
        [(user, T.d(day), 0, 0, purchase, 0, 0, 0, redeem, 0, T.ts(day)) for user, day, purchase, redeem in rows], schemas.FUND_LEDGER
    )


def test_redemption_forecast_without_two_outcomes(spark):
    never = ledger_of(spark, [(1, "20140601", 5, 0), (1, "20140801", 5, 9), (2, "20140802", 1, None)])
    got = customers.user_redemption_forecast(customers.user_months(never)).collect()
    assert [tuple(r) for r in got] == [(1, 0.0), (2, 0.0)]
    always = ledger_of(spark, [(1, "20140701", 5, 0), (1, "20140801", None, 9)])
    assert customers.user_redemption_forecast(customers.user_months(always)).first().probability == 1.0
    new = ledger_of(spark, [(1, "20140801", 5, 0)])
    assert customers.user_redemption_forecast(customers.user_months(new)).first().probability is None


def test_a_redemption_after_a_gap_is_not_next_month(spark):
    rows = [(1, "20131231", 5, 0), (1, "20140101", 5, 1), (1, "20140301", 5, 1), (1, "20140301", -20, 0)]
    got = [tuple(r) for r in customers.user_months(ledger_of(spark, rows)).orderBy("month_start").collect()]
    assert [r[5] for r in got] == [1.0, 0.0, 0.0]
    assert got[2][2:5] == (0.0, math.log(2), 1.0)


def spread(points, segments):
    """The sum of squared distances of the points to the mean of their segment."""
    return sum(((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum() for s in set(segments.tolist()))


def scaled(rows):
    logs = np.log(np.array([[1 + max(0, r.total_purchase), 1 + max(0, r.total_redeem), r.n_dates] for r in rows], float))
    sd = logs.std(axis=0)
    return (logs - logs.mean(axis=0)) / np.where(sd > 1e-12, sd, 1)


def best_spread(points, k, starts=200):
    """The smallest spread that Lloyd's method finds from many random starts."""
    rnd, best = np.random.default_rng(1), math.inf
    for _ in range(starts):
        centres = points[rnd.choice(len(points), k, replace=False)]
        for _ in range(30):
            nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, spread(points, nearest))
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_close_to_the_best_ones(spark, data_root, folder):
    rows = jobs.user_segments_job(spark, f"{data_root}/{folder}").collect()
    assert {r.segment for r in rows} == {1, 2, 3, 4, 5}
    points = scaled(rows)
    assert spread(points, np.array([r.segment for r in rows])) <= 1.05 * best_spread(points, 5)


def test_segments_of_few_points_match_exhaustive_search(spark):
    rows = [(user, f"201401{day:02d}", user**2 * 10, user % 3) for user in range(1, 8) for day in range(1, 1 + user % 4 + 1)]
    got = customers.user_segments(customers.user_totals(ledger_of(spark, rows)), k=3).collect()
    points = scaled(got)
    best = min(spread(points, np.array(s)) for s in itertools.product(range(3), repeat=len(got)))
    assert spread(points, np.array([r.segment for r in got])) <= 1.25 * best


def test_at_most_k_distinct_points_are_segments_of_their_own(spark):
    rows = [(1, "20140101", 5, 0), (2, "20140103", 5, -3), (3, "20140101", 7, None), (4, "20140101", None, 0), (4, "20140101", None, 0)]
    got = {r.user_id: r.segment for r in customers.user_segments(customers.user_totals(ledger_of(spark, rows))).collect()}
    assert got[1] == got[2] and len(set(got.values())) == 3 and set(got.values()) <= {1, 2, 3, 4, 5}
    assert customers.user_segments(customers.user_totals(ledger_of(spark, rows[:1]))).first().segment == 1
    assert customers.user_segments(customers.user_totals(ledger_of(spark, []))).count() == 0
