"""Every exact analysis against its DuckDB reference SQL, on two table folders.

``sf0.01`` is a regular sample; ``odd`` carries nulls, repeated rows and
repeated keys.  Streaming jobs must end with the same result as the batch SQL.
"""

import pytest

from fundflow import jobs
from fundflow.plans import (
    balances,
    cities,
    forecast,
    holding,
    ingest,
    ledger,
    news,
    phrases,
    stories,
    tickers,
    users,
    versions,
    yields,
)
from fundflow.streaming import jobs as stream_jobs

from compare import assert_matches, duck

CASES = {
    "daily_flow": (jobs.daily_flow_job, ledger.DAILY_FLOW_SQL),
    "daily_flow_alt_outflow": (jobs.daily_flow_alt_outflow_job, ingest.DAILY_FLOW_ALT_OUTFLOW_SQL),
    "daily_flow_from_lines": (jobs.daily_flow_from_lines_job, ingest.DAILY_FLOW_FROM_LINES_SQL),
    "weekday_avg_flow": (jobs.weekday_avg_flow_job, yields.WEEKDAY_AVG_FLOW_SQL),
    "weekday_avg_flow_from_lines": (jobs.weekday_avg_flow_from_lines_job, ingest.WEEKDAY_AVG_FLOW_FROM_LINES_SQL),
    "user_active_days": (jobs.user_active_days_job, users.USER_ACTIVE_DAYS_SQL),
    "weekday_avg_yield": (jobs.weekday_avg_yield_job, yields.WEEKDAY_AVG_YIELD_SQL),
    "monthly_active_users": (jobs.monthly_active_users_job, users.MONTHLY_ACTIVE_USERS_SQL),
    "city_avg_balance": (jobs.city_avg_balance_job, cities.CITY_AVG_BALANCE_SQL),
    "city_top_users": (jobs.city_top_users_job, cities.CITY_TOP_USERS_SQL),
    "flow_forecast": (jobs.flow_forecast_job, forecast.FLOW_FORECAST_SQL),
    "yield_flow_correlation": (jobs.yield_flow_correlation_job, yields.YIELD_FLOW_CORRELATION_SQL),
    "ticker_mention_rank": (jobs.ticker_mention_rank_job, news.TICKER_MENTION_RANK_SQL),
    "headline_top_words": (jobs.headline_top_words_job, news.HEADLINE_TOP_WORDS_SQL),
    "ledger_ingest": (jobs.ledger_ingest_job, ingest.LEDGER_INGEST_SQL),
    "ledger_rejects": (jobs.ledger_rejects_job, ingest.LEDGER_REJECTS_SQL),
    "ledger_ingest_summary": (jobs.ledger_ingest_summary_job, ingest.LEDGER_INGEST_SUMMARY_SQL),
    "stop_word_list": (jobs.stop_word_list_job, news.STOP_WORD_LIST_SQL),
    "yield_rejects": (jobs.yield_rejects_job, yields.YIELD_REJECTS_SQL),
    "flow_trend_model": (jobs.flow_trend_model_job, forecast.FLOW_TREND_MODEL_SQL),
    "calendar_gaps": (jobs.calendar_gaps_job, ledger.CALENDAR_GAPS_SQL),
    "user_city_month_flow": (jobs.user_city_month_flow_job, cities.USER_CITY_MONTH_FLOW_SQL),
    "user_flow_rank": (jobs.user_flow_rank_job, users.USER_FLOW_RANK_SQL),
    "user_monthly_active_days": (jobs.user_monthly_active_days_job, users.USER_MONTHLY_ACTIVE_DAYS_SQL),
    "daily_active_users": (jobs.daily_active_users_job, ledger.DAILY_ACTIVE_USERS_SQL),
    "user_activity_span": (jobs.user_activity_span_job, users.USER_ACTIVITY_SPAN_SQL),
    "daily_new_users": (jobs.daily_new_users_job, users.DAILY_NEW_USERS_SQL),
    "monthly_retention": (jobs.monthly_retention_job, users.MONTHLY_RETENTION_SQL),
    "daily_net_flow": (jobs.daily_net_flow_job, ledger.DAILY_NET_FLOW_SQL),
    "daily_yield_flow_correlation": (jobs.daily_yield_flow_correlation_job, yields.DAILY_YIELD_FLOW_CORRELATION_SQL),
    "ticker_daily_mentions": (jobs.ticker_daily_mentions_job, news.TICKER_DAILY_MENTIONS_SQL),
    "ticker_monthly_top": (jobs.ticker_monthly_top_job, news.TICKER_MONTHLY_TOP_SQL),
    "ticker_top_words": (jobs.ticker_top_words_job, news.TICKER_TOP_WORDS_SQL),
    "word_headline_frequency": (jobs.word_headline_frequency_job, news.WORD_HEADLINE_FREQUENCY_SQL),
    "duplicate_headlines": (jobs.duplicate_headlines_job, news.DUPLICATE_HEADLINES_SQL),
    "flow_forecast_by_city": (jobs.flow_forecast_by_city_job, forecast.FLOW_FORECAST_BY_CITY_SQL),
    "forecast_backtest": (jobs.forecast_backtest_job, forecast.FORECAST_BACKTEST_SQL),
    "ledger_load_lag": (jobs.ledger_load_lag_job, ledger.LEDGER_LOAD_LAG_SQL),
    "city_top_users_monthly": (jobs.city_top_users_monthly_job, cities.CITY_TOP_USERS_MONTHLY_SQL),
    "monthly_active_users_by_month": (jobs.monthly_active_users_by_month_job, users.MONTHLY_ACTIVE_USERS_BY_MONTH_SQL),
    "user_balance_latest": (jobs.user_balance_latest_job, users.USER_BALANCE_LATEST_SQL),
    "weekday_yield_flow_profile": (jobs.weekday_yield_flow_profile_job, yields.WEEKDAY_YIELD_FLOW_PROFILE_SQL),
    "ledger_duplicate_keys": (jobs.ledger_duplicate_keys_job, ledger.LEDGER_DUPLICATE_KEYS_SQL),
    "profile_conflicts": (jobs.profile_conflicts_job, cities.PROFILE_CONFLICTS_SQL),
    "orphan_ledger_users": (jobs.orphan_ledger_users_job, cities.ORPHAN_LEDGER_USERS_SQL),
    "headline_token_rows": (jobs.headline_token_rows_job, news.HEADLINE_TOKEN_ROWS_SQL),
    "monthly_flow": (jobs.monthly_flow_job, ledger.MONTHLY_FLOW_SQL),
    "city_daily_flow": (jobs.city_daily_flow_job, cities.CITY_DAILY_FLOW_SQL),
    "city_weekday_avg_flow": (jobs.city_weekday_avg_flow_job, cities.CITY_WEEKDAY_AVG_FLOW_SQL),
    "city_monthly_active_users": (jobs.city_monthly_active_users_job, cities.CITY_MONTHLY_ACTIVE_USERS_SQL),
    "city_avg_balance_by_day": (jobs.city_avg_balance_by_day_job, cities.CITY_AVG_BALANCE_BY_DAY_SQL),
    "top_users_by_flow": (jobs.top_users_by_flow_job, users.TOP_USERS_BY_FLOW_SQL),
    "yield_flow_lagged_correlation": (jobs.yield_flow_lagged_correlation_job, yields.YIELD_FLOW_LAGGED_CORRELATION_SQL),
    "city_flow_concentration": (jobs.city_flow_concentration_job, cities.CITY_FLOW_CONCENTRATION_SQL),
    "weekday_yield_flow_by_month": (jobs.weekday_yield_flow_by_month_job, yields.WEEKDAY_YIELD_FLOW_BY_MONTH_SQL),
    "ticker_weekday_mentions": (jobs.ticker_weekday_mentions_job, news.TICKER_WEEKDAY_MENTIONS_SQL),
    "flow_forecast_weekday": (jobs.flow_forecast_weekday_job, forecast.FLOW_FORECAST_WEEKDAY_SQL),
    "forecast_backtest_weekday": (jobs.forecast_backtest_weekday_job, forecast.FORECAST_BACKTEST_WEEKDAY_SQL),
    "daily_fund_balance": (jobs.daily_fund_balance_job, balances.DAILY_FUND_BALANCE_SQL),
    "user_monthly_statement": (jobs.user_monthly_statement_job, balances.USER_MONTHLY_STATEMENT_SQL),
    "daily_flow_latest_versions": (jobs.daily_flow_latest_versions_job, versions.DAILY_FLOW_LATEST_VERSIONS_SQL),
    "money_holding_time": (jobs.money_holding_time_job, holding.MONEY_HOLDING_TIME_SQL),
    "news_ingest": (jobs.news_ingest_job, stories.NEWS_INGEST_SQL),
    "ticker_mention_spikes": (jobs.ticker_mention_spikes_job, tickers.TICKER_MENTION_SPIKES_SQL),
    "headline_phrases": (jobs.headline_phrases_job, phrases.HEADLINE_PHRASES_SQL),
    "daily_flow_stream": (stream_jobs.daily_flow_stream, ledger.DAILY_FLOW_SQL),
    "daily_flow_corrections_stream": (
        stream_jobs.daily_flow_corrections_stream,
        versions.DAILY_FLOW_LATEST_VERSIONS_SQL,
    ),
    "city_daily_flow_stream": (stream_jobs.city_daily_flow_stream, cities.CITY_DAILY_FLOW_SQL),
    "monthly_active_users_stream": (stream_jobs.monthly_active_users_stream, users.MONTHLY_ACTIVE_USERS_SQL),
    "user_active_days_stream": (stream_jobs.user_active_days_stream, users.USER_ACTIVE_DAYS_SQL),
    "ticker_mentions_stream": (stream_jobs.ticker_mentions_stream, news.TICKER_MENTIONS_SQL),
    "headline_words_stream": (stream_jobs.headline_words_stream, news.HEADLINE_WORD_COUNTS_SQL),
    "ledger_ingest_stream": (stream_jobs.ledger_ingest_stream, ingest.LEDGER_INGEST_SQL),
}

#: Results whose row order is not part of the result.
UNORDERED = {"headline_token_rows"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    assert_matches(job(spark, path), con, sql, ordered=name not in UNORDERED, rel=1e-9)
