"""Laws the analyses must obey whatever the row order or partitioning."""

import pytest
from pyspark.sql import functions as F

from fundflow.plans import balances, cities, ingest, ledger, news, users, versions
from fundflow.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark, data_root):
    path = f"{data_root}/odd"
    return {t: read_table(spark, path, t) for t in ["fund_ledger", "user_profiles", "ledger_lines", "news_headlines", "stop_words"]}


def _shuffled(df, n=5):
    return df.repartition(n, F.rand(11)).sortWithinPartitions(F.rand(12))


def test_daily_totals_equal_ledger_sums(odd):
    led = odd["fund_ledger"]
    daily = ledger.daily_flow(led).agg(F.sum("total_purchase"), F.sum("total_redeem")).first()
    raw = led.agg(F.sum(F.coalesce("total_purchase_amt", F.lit(0))), F.sum(F.coalesce("total_redeem_amt", F.lit(0)))).first()
    assert tuple(daily) == tuple(raw)


@pytest.mark.parametrize(
    "analysis",
    [
        ledger.daily_flow,
        users.user_active_days,
        users.user_flow_rank,
        users.user_balance_latest,
        ledger.ledger_duplicate_keys,
        balances.daily_fund_balance,
        balances.user_monthly_statement,
    ],
)
def test_ledger_results_do_not_depend_on_partitioning(odd, analysis):
    led = odd["fund_ledger"]
    assert analysis(led).collect() == analysis(_shuffled(led)).collect()


def test_city_results_do_not_depend_on_partitioning(odd):
    led, prof = odd["fund_ledger"], odd["user_profiles"]
    assert cities.city_top_users_monthly(led, prof).collect() == cities.city_top_users_monthly(_shuffled(led), _shuffled(prof, 3)).collect()


def test_ticker_ranks_are_a_permutation(odd):
    heads = odd["news_headlines"]
    ranked = news.ticker_mention_rank(_shuffled(heads)).collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    filed = heads.filter((F.col("stock").isNotNull()) & (F.col("stock") != "")).count()
    assert sum(r.mentions for r in ranked) == filed
    assert ranked == news.ticker_mention_rank(heads).collect()


def test_token_rows_count_to_word_totals(odd):
    heads, stops = odd["news_headlines"], odd["stop_words"]
    per_word = news.headline_token_rows(heads, stops).groupBy("word").count()
    counts = news.word_counts(heads, stops)
    assert per_word.join(counts, "word", "full_outer").filter("count is null or occurrences is null or count != occurrences").count() == 0


def test_lines_split_into_headers_accepted_and_rejected(odd):
    lines = odd["ledger_lines"]
    c = ingest.classify_lines(lines)
    kinds = {r.kind: r["count"] for r in c.groupBy("kind").count().collect()}
    assert sum(kinds.values()) == lines.count()
    assert kinds["rejected"] == ingest.ledger_rejects(lines).count()
    assert kinds["accepted"] == ingest.ledger_ingest(lines).count()


def test_monthly_active_users_shrinks_with_min_days(odd):
    led = odd["fund_ledger"]
    counts = [users.monthly_active_users(led, "2014-08", m).first().active_users for m in range(1, 8)]
    assert counts == sorted(counts, reverse=True)
    distinct = led.filter("report_date >= date'2014-08-01' and report_date < date'2014-09-01'").select("user_id").distinct().count()
    assert counts[0] == distinct


def test_fund_balance_ends_with_the_latest_balances_and_ignores_repeats(odd):
    led = odd["fund_ledger"].where("balance IS NOT NULL")
    daily = balances.daily_fund_balance(led).collect()
    assert daily[-1].total_balance == users.user_balance_latest(led).agg(F.sum("balance")).first()[0]
    assert [r.n_users for r in daily] == sorted(r.n_users for r in daily)
    assert (daily[-1].report_date - daily[0].report_date).days == len(daily) - 1
    assert balances.daily_fund_balance(led.unionByName(led)).collect() == daily


def test_totals_without_listed_versions_are_the_daily_ones(odd, spark, data_root):
    led, listed = odd["fund_ledger"], read_table(spark, f"{data_root}/odd", "ledger_versions")
    assert versions.daily_flow_latest_versions(led, listed.where("false")).collect() == ledger.daily_flow(led).collect()
    latest = versions.daily_flow_latest_versions(led, listed).collect()
    assert versions.daily_flow_latest_versions(led, listed.unionByName(listed)).collect() == latest != ledger.daily_flow(led).collect()
