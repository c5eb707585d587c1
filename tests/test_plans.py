"""Physical plans: pushed filters, pruned columns, partial aggregation, no Python on hot paths."""

import re

import pytest

from fundflow.plans import cities, ledger, news, users
from fundflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


def test_month_filter_reaches_the_scan(spark, data):
    p = plan(users.monthly_active_users(read_table(spark, data, "fund_ledger"), "2014-08", 5))
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date,2014-08-01)" in p
    assert "ReadSchema: struct<user_id:bigint,report_date:date>" in p


def test_daily_flow_reads_three_columns_and_combines_map_side(spark, data):
    p = plan(ledger.daily_flow(read_table(spark, data, "fund_ledger")))
    assert "ReadSchema: struct<report_date:date,total_purchase_amt:bigint,total_redeem_amt:bigint>" in p
    assert "partial_sum" in p


@pytest.mark.parametrize("report", [cities.city_daily_flow, cities.city_avg_balance_by_day])
def test_daily_city_reports_join_before_they_aggregate(spark, data, report):
    df = report(read_table(spark, data, "fund_ledger"), read_table(spark, data, "user_profiles"))
    lines = [x.strip() for x in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    join = next(i for i, x in enumerate(lines) if "Join Inner" in x)
    # The only aggregate below the join is that of the profiles: the ledger is shuffled once at most.
    assert sum("Aggregate [" in x for x in lines[join:]) == 1
    assert lines[join + 1].startswith(":- Project [user_id")


@pytest.mark.parametrize("analysis", [news.headline_top_words, news.ticker_top_words, news.word_headline_frequency])
def test_word_counts_stay_in_the_jvm(spark, data, analysis):
    p = plan(analysis(read_table(spark, data, "news_headlines"), read_table(spark, data, "stop_words")))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_top_words_use_a_bounded_top_k(spark, data):
    df = news.headline_top_words(read_table(spark, data, "news_headlines"), read_table(spark, data, "stop_words"))
    assert "TakeOrderedAndProject" in plan(df)


def test_headline_frequency_shuffles_words_with_repeated_ids_only(spark, data):
    df = news.word_headline_frequency(read_table(spark, data, "news_headlines"), read_table(spark, data, "stop_words"))
    p = plan(df)
    assert re.search(r"hashpartitioning\(word#\d+, repeated_id#", p)
    assert not re.search(r"hashpartitioning\(word#\d+, headline_id#", p)


def test_day_filter_reaches_the_scan_for_city_balances(spark, data):
    df = cities.city_avg_balance(read_table(spark, data, "fund_ledger"), read_table(spark, data, "user_profiles"))
    assert "EqualTo(report_date,2014-03-01)" in plan(df)


def test_analyses_have_no_python(spark, data):
    ledger_table = read_table(spark, data, "fund_ledger")
    for df in [users.user_flow_rank(ledger_table), users.monthly_retention(ledger_table), ledger.ledger_duplicate_keys(ledger_table)]:
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_concentration_cuts_each_city_to_its_top_users_before_the_shuffle(spark, data):
    df = cities.city_flow_concentration(read_table(spark, data, "fund_ledger"), read_table(spark, data, "user_profiles"))
    p = plan(df)
    # A partial group limit before the exchange and a final one after it.
    assert p.count("WindowGroupLimit") >= 2


def test_calendar_gaps_read_only_their_range(spark, data):
    p = plan(ledger.calendar_gaps(read_table(spark, data, "fund_ledger"), "2013-07-01", "2014-08-31"))
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date,2013-07-01)" in p
