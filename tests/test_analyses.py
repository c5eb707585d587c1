"""Analyses on small hand-made tables, with results worked out by hand."""

import datetime as dt
import math

import numpy as np

import tables as T
from fundflow.plans import cities, forecast, ingest, ledger, news, users, yields


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(s):
    return T.d(s)


def test_ticker_mention_rank(spark):
    got = rows(news.ticker_mention_rank(T.headlines(spark)))
    assert got == [(1, "ACM", 2), (2, "BLT", 1), (3, "Z", 1)]


def test_headline_top_words_all_fields_and_stop_words(spark):
    got = rows(news.headline_top_words(T.headlines(spark), T.stop_words(spark), k=6))
    assert got == [(1, "acm", 2), (2, "acme", 2), (3, "beats", 2), (4, "bolt", 2), (5, "blt", 1), (6, "caf", 1)]
    everything = rows(news.headline_top_words(T.headlines(spark), T.stop_words(spark), k=100))
    assert len(everything) == 15
    assert not {w for _, w, _ in everything} & {"and", "the", "q3", "s", "z", "52"}


def test_headline_token_rows_positions(spark):
    got = rows(news.headline_token_rows(T.headlines(spark), T.stop_words(spark)).filter("headline_id = 1"))
    assert sorted(got) == sorted(
        [
            (1, "headline", 1, "acme"),
            (1, "headline", 2, "bolt"),
            (1, "headline", 3, "mid"),
            (1, "headline", 4, "day"),
            (1, "headline", 5, "movers"),
            (1, "stock", 1, "blt"),
        ]
    )


def test_stop_word_list_normalises(spark):
    sw = spark.createDataFrame([(" The",), ("THE",), ("the\t",), ("  ",), ("",), ("Of Course",)], "word string")
    assert rows(news.stop_word_list(sw)) == [("of course",), ("the",)]


def test_daily_flow_and_alternate_outflow(spark):
    got = rows(ledger.daily_flow(T.ledger(spark)))
    assert got == [
        (D("20140301"), 20, 3),
        (D("20140801"), 30, 0),
        (D("20140802"), 1, 30),
        (D("20140803"), 0, 0),
        (D("20140804"), 20, 4),
        (D("20140808"), 5, 1),
    ]
    alt = rows(ledger.daily_totals(T.ledger(spark), "alt_outflow_amt", "total_outflow").orderBy("report_date"))
    assert [r[2] for r in alt] == [1, 0, 7, 0, 2, 1]


def test_daily_flow_counts_null_amounts_as_zero(spark):
    df = T.ledger(spark).unionByName(
        spark.createDataFrame(
            [(4, D("20140804"), None, None, None, None, None, None, None, None, dt.datetime(2014, 8, 5))],
            T.ledger(spark).schema,
        )
    )
    got = dict((r[0], (r[1], r[2])) for r in rows(ledger.daily_flow(df)))
    assert got[D("20140804")] == (20, 4)


def test_weekday_avg_flow_truncates_mean_of_daily_totals(spark):
    got = rows(yields.weekday_avg_flow(ledger.daily_totals(T.ledger(spark))))
    assert got == [("Friday", 17, 0), ("Monday", 20, 4), ("Saturday", 10, 16), ("Sunday", 0, 0)]


def test_weekday_avg_flow_truncates_toward_zero(spark):
    daily = spark.createDataFrame(
        [(D("20140804"), -7, 7), (D("20140811"), 0, 0)], "report_date date, total_purchase bigint, total_redeem bigint"
    )
    assert rows(yields.weekday_avg_flow(daily)) == [("Monday", -3, 3)]


def test_user_active_days(spark):
    got = rows(users.user_active_days(T.ledger(spark)))
    assert got == [(1, 4), (2, 3), (3, 1), (4, 1), (5, 1), (9, 1)]


def test_weekday_avg_yield_rejects_incomplete_rows(spark):
    got = rows(yields.weekday_avg_yield(T.yields(spark)))
    assert got == [("Friday", 2.0, 5.5), ("Monday", 2.0, 5.5), ("Saturday", 1.0, 4.0), ("Sunday", 1.0, 4.5)]
    assert [r[0] for r in rows(yields.yield_rejects(T.yields(spark)))] == [D("20140809"), D("20140810")]


def test_yield_flow_correlation_matches_numpy(spark):
    weekday_flow = yields.weekday_avg_flow(ledger.daily_totals(T.ledger(spark)))
    profile = yields.weekday_yield_flow_profile(yields.weekday_avg_yield(T.yields(spark)), weekday_flow)
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(yields.yield_flow_correlation(profile))}
    p = rows(profile)
    cols = {"daily_yield": 1, "yield_7d": 2, "purchase": 3, "redeem": 4}
    for (ym, fm), (n, r) in got.items():
        x = np.array([row[cols[ym]] for row in p], dtype=float)
        y = np.array([row[cols[fm]] for row in p], dtype=float)
        assert n == 4
        assert math.isclose(r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    assert round(got[("daily_yield", "purchase")][1], 4) == 0.8774
    assert round(got[("yield_7d", "redeem")][1], 4) == -0.675


def test_correlation_p_value_matches_t_distribution(spark):
    weekday_flow = yields.weekday_avg_flow(ledger.daily_totals(T.ledger(spark)))
    profile = yields.weekday_yield_flow_profile(yields.weekday_avg_yield(T.yields(spark)), weekday_flow)
    for _, _, n, r, p in rows(yields.correlation_p_value_table(profile)):
        # n = 4 gives 2 degrees of freedom, whose two-sided tail is 1 - |t| / sqrt(2 + t^2).
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert math.isclose(p, 1 - abs(t) / math.sqrt(2 + t * t), rel_tol=1e-9, abs_tol=1e-12)


def test_monthly_active_users(spark):
    assert rows(users.monthly_active_users(T.ledger(spark), "2014-08", 5)) == [(1,)]
    assert rows(users.monthly_active_users(T.ledger(spark), "2014-08", 2)) == [(1,)]
    assert rows(users.monthly_active_users(T.ledger(spark), "2014-08", 1)) == [(5,)]
    assert rows(users.monthly_active_users(T.ledger(spark), "2013-01", 1)) == [(0,)]


def test_city_avg_balance(spark):
    got = rows(cities.city_avg_balance(T.ledger(spark), T.profiles(spark), "2014-03-01"))
    assert got == [(200, 700.0), (100, 117.33)]


def test_city_avg_balance_rounds_half_up_exactly(spark):
    # Balances 1 and 2 average 1.5 per hundred... 1.005 cannot be held exactly in binary.
    ledger_rows = T.ledger(spark).limit(0).unionByName(
        spark.createDataFrame(
            [
                (1, D("20140301"), 1005, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 3, 2)),
                (2, D("20140301"), 1006, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 3, 2)),
                (5, D("20140301"), None, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 3, 2)),
            ],
            T.ledger(spark).schema,
        )
    )
    profs = spark.createDataFrame([(1, 0, 100), (2, 0, 100), (2, 0, 100), (5, 0, None)], "user_id long, sex int, city_id long")
    # City 100: 1005 once and 1006 twice -> 3017 / 3 = 1005.666... -> 1005.67; null city: all balances null.
    got = rows(cities.city_avg_balance(ledger_rows, profs, "2014-03-01"))
    assert got == [(100, 1005.67), (None, None)]


def test_city_top_users_breaks_ties_by_user(spark):
    got = rows(cities.city_top_users(T.ledger(spark), T.profiles(spark), "2014-08", 3))
    assert got == [(100, 3, 30), (100, 1, 20), (100, 2, 20), (200, 5, 1)]


def test_flow_forecast_truncates_toward_zero(spark):
    got = rows(forecast.flow_forecast(T.daily_tail(spark), "2014-09-01", "2014-09-02"))
    assert got == [(D("20140901"), 17, -1), (D("20140902"), 19, -5)]


def test_flow_trend_model_single_date_is_null(spark):
    daily = T.daily_tail(spark).limit(1)
    got = rows(forecast.flow_trend_model(daily))
    assert got == [("total_purchase", 1, None, None), ("total_redeem", 1, None, None)]
    assert rows(forecast.flow_forecast(daily, "2014-09-01", "2014-09-01")) == [(D("20140901"), None, None)]


def test_ledger_lines_classification(spark):
    c = {r.line_no: (r.kind, r.reason) for r in ingest.classify_lines(T.lines(spark)).collect()}
    assert c[1] == ("header", None) and c[4] == ("header", None)
    assert c[2] == ("accepted", None) and c[3] == ("accepted", None) and c[11] == ("accepted", None)
    assert c[5] == ("rejected", "bad_amount")
    assert c[6] == ("rejected", "short") and c[7] == ("rejected", "short") and c[10] == ("rejected", "short")
    assert c[8] == ("rejected", "bad_user_id")
    assert c[9] == ("rejected", "bad_date") and c[12] == ("rejected", "bad_date")
    assert c[13] == ("rejected", "bad_amount")
    ingested = {r.line_id: r for r in ingest.ledger_ingest(T.lines(spark)).collect()}
    assert ingested[2].total_purchase_amt == 0 and ingested[2].total_redeem_amt == 7
    assert ingested[10].user_id == 8 and ingested[10].total_purchase_amt == 3 and ingested[10].total_redeem_amt == -2


def test_ledger_ingest_summary_adds_up(spark):
    (s,) = rows(ingest.ledger_ingest_summary(T.lines(spark)))
    assert s[1:8] == (13, 2, 3, 3, 1, 2, 2)
    assert s[1] == sum(s[2:8])
    assert s[8:] == (D("20140801"), D("20140802"))


def test_daily_flow_from_lines(spark):
    got = rows(ingest.daily_flow_from_lines(T.lines(spark)).orderBy("report_date"))
    assert got == [(D("20140801"), 10, 7), (D("20140802"), 3, -2)]


def test_user_balance_latest_prefers_latest_load_then_largest_balance(spark):
    base = T.ledger(spark).schema
    df = spark.createDataFrame(
        [
            (1, D("20140801"), 5, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 8, 2)),
            (1, D("20140801"), 7, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 8, 3)),
            (1, D("20140801"), None, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 8, 3)),
            (2, D("20140801"), None, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 8, 3)),
            (2, D("20140731"), 9, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 9, 3)),
        ],
        base,
    )
    assert rows(users.user_balance_latest(df)) == [
        (1, D("20140801"), 7, dt.datetime(2014, 8, 3)),
        (2, D("20140801"), None, dt.datetime(2014, 8, 3)),
    ]


def test_ledger_duplicate_keys_tells_repeats_from_versions(spark):
    base = T.ledger(spark)
    first = base.filter("user_id = 1 and report_date = date'2014-08-01'")
    df = base.unionByName(first).unionByName(first.withColumn("balance", base.balance * 0 + 1))
    got = rows(ledger.ledger_duplicate_keys(df))
    assert got == [(1, D("20140801"), 3, 2), (2, D("20140801"), 2, 2)]


def test_monthly_retention_and_new_users(spark):
    got = rows(users.monthly_retention(T.ledger(spark)))
    # March cohort: users 1, 2, 3, 5, 9; of them 1, 2, 3, 5 come back in August; user 4 starts in August.
    assert got == [
        (D("20140301"), D("20140301"), 0, 5, 5),
        (D("20140301"), D("20140801"), 5, 5, 4),
        (D("20140801"), D("20140801"), 0, 1, 1),
    ]
    new = rows(users.daily_new_users(T.ledger(spark)))
    assert new == [(D("20140301"), 5, 5), (D("20140804"), 1, 6)]


def test_regression_on_constant_and_short_profiles(spark):
    profile = spark.createDataFrame(
        [("Monday", 1.0, 4.0, 10, 5), ("Tuesday", 2.0, 4.0, 20, 5), ("Wednesday", 3.0, 4.0, 40, 5)],
        "weekday string, avg_daily_yield double, avg_yield_7d double, avg_purchase bigint, avg_redeem bigint",
    )
    got = {(r.yield_metric, r.flow_metric): r for r in yields.yield_flow_regression(profile).collect()}
    fit = got[("daily_yield", "purchase")]
    assert math.isclose(fit.slope, 15.0) and math.isclose(fit.intercept, -6.666666666666667)
    assert math.isclose(fit.r2, np.corrcoef([1, 2, 3], [10, 20, 40])[0, 1] ** 2)
    flat = got[("daily_yield", "redeem")]
    assert flat.slope == 0.0 and flat.r2 == 1.0 and flat.p_value is None
    constant_yield = got[("yield_7d", "purchase")]
    assert constant_yield.slope is None and constant_yield.intercept is None and constant_yield.r2 is None
    short = yields.yield_flow_correlation(profile.limit(1)).collect()
    assert len(short) == 4 and all(r.n == 1 and r.pearson_r is None for r in short)


def test_flow_forecast_weekday_matches_brute_force(spark, data_root):
    from fundflow.sources import read_table

    daily = ledger.daily_totals(read_table(spark, f"{data_root}/sf0.01", "fund_ledger")).collect()
    got = {r.report_date: r for r in forecast.flow_forecast_weekday(spark.createDataFrame(daily), "2014-09-01", "2014-09-14").collect()}
    epoch = dt.date(1970, 1, 1)
    x = np.array([(r.report_date - epoch).days for r in daily], dtype=float)
    weekdays = [r.report_date.weekday() for r in daily]
    for measure in ("total_purchase", "total_redeem"):
        y = np.array([getattr(r, measure) for r in daily], dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        adjust = {w: resid[[i for i, d in enumerate(weekdays) if d == w]].mean() for w in set(weekdays)}
        for day, row in got.items():
            exact = intercept + slope * (day - epoch).days + adjust.get(day.weekday(), 0.0)
            assert abs(getattr(row, measure) - math.trunc(exact)) <= (1 if abs(exact - round(exact)) < 1e-6 * abs(exact) else 0)
    assert sorted(got) == [dt.date(2014, 9, d) for d in range(1, 15)]


def test_long_stop_lists_take_the_join_path_with_the_same_result(spark, data_root):
    from fundflow.sources import read_table

    heads = read_table(spark, f"{data_root}/odd", "news_headlines")
    short = read_table(spark, f"{data_root}/odd", "stop_words")
    # The real list plus 2,500 made-up entries pushes it past the inline limit.
    padding = spark.createDataFrame([(f"filler{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}",) for i in range(2500)], "word string")
    long = short.unionByName(padding)
    assert news.stop_set(long) is None and news.stop_set(short) is not None
    assert sorted(news.word_counts(heads, long).collect()) == sorted(news.word_counts(heads, short).collect())
    assert sorted(news.headline_token_rows(heads, long).collect()) == sorted(news.headline_token_rows(heads, short).collect())


def test_city_flow_concentration_with_one_dominant_city(spark):
    import random

    rnd = random.Random(11)
    # City 1 holds most users; user 900 has two profile rows for city 2, users
    # 950-952 have no city, and users 960-961 move money only with a blank side.
    city = {u: 1 for u in range(1, 41)} | {u: 2 for u in range(500, 504)} | {950: None, 951: None, 952: None}
    city |= {960: 1, 961: 2}
    profile_rows = [(u, c) for u, c in city.items()] + [(900, 2), (900, 2)]
    ledger_rows = []
    for u in city.keys() | {900}:
        for day in ("20140703", "20140720", "20140805"):
            if u in (960, 961):
                ledger_rows.append((u, D(day), 100, None))
            else:
                # Small amounts make ties at the top-three cut likely.
                ledger_rows.append((u, D(day), rnd.choice([0, 5, 10, None]), rnd.choice([0, 5, 10])))
    led = spark.createDataFrame(ledger_rows, "user_id long, report_date date, total_purchase_amt long, total_redeem_amt long")
    prof = spark.createDataFrame(profile_rows, "user_id long, city_id long")

    flow = {}
    for u, day, p, r in ledger_rows:
        key = (day.replace(day=1), u)
        flow.setdefault(key, None)
        if p is not None and r is not None:
            flow[key] = (flow[key] or 0) + p + r
    copies = {}
    for u, c in profile_rows:
        copies[(u, c)] = copies.get((u, c), 0) + 1
    groups = {}
    for (m, u), f in flow.items():
        for (pu, c), k in copies.items():
            if pu == u:
                groups.setdefault((m, c), []).append((u, None if f is None else f * k))
    expected = {}
    for (m, c), members in groups.items():
        flows = [f for _, f in members if f is not None]
        ordered = sorted(members, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        top = [f for _, f in ordered[:3] if f is not None]
        total = sum(flows) if flows else None
        top_flow = sum(top) if top else None
        share = None if total in (None, 0) or top_flow is None else top_flow / total
        expected[(m, c)] = (len(members), total, top_flow, share)

    got = {(r.month_start, r.city_id): (r.n_users, r.total_flow, r.top_flow, r.top_share) for r in cities.city_flow_concentration(led, prof).collect()}
    assert got.keys() == expected.keys()
    for key, (n, total, top, share) in expected.items():
        assert got[key][:3] == (n, total, top), key
        assert (got[key][3] is None and share is None) or math.isclose(got[key][3], share)


def test_lagged_correlation_of_a_constant_yield_is_null(spark):
    days = [dt.date(2014, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    daily = spark.createDataFrame([(day, i * i, 5) for i, day in enumerate(days)], "report_date date, total_purchase bigint, total_redeem bigint")
    # Means of 1 to 7 equal values differ in their last bits.
    same = spark.createDataFrame([(day, 1.1, 4.0 + i % 3) for i, day in enumerate(days) for _ in range(1 + i % 7)], T.yields(spark).schema)
    got = {(r.yield_metric, r.flow_metric): r.pearson_r for r in yields.yield_flow_lagged_correlation(daily, same, max_lag=0).collect()}
    assert got[("daily_yield", "purchase")] is None and got[("yield_7d", "redeem")] is None
    assert got[("yield_7d", "purchase")] is not None
