"""Ranking, top-k, join and statistics operators against brute force."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundflow.operators.joins import salted_join
from fundflow.operators.ranking import global_rank, top_k, top_n_per_group
from fundflow.operators.stats import correlation_p_value, student_t_two_sided_p


def test_global_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(7)
    # Many ties on the measure, one dominant value, and a null key.
    data = [(i, rnd.choice([0, 0, 0, 1, 2, 3, 50])) for i in range(3000)] + [(None, 2)]
    df = spark.createDataFrame(data, "k long, v long")
    ranked = global_rank(df, [F.desc("v"), F.asc_nulls_first("k")], partitions=7).collect()
    expected = sorted(data, key=lambda r: (-r[1], -math.inf if r[0] is None else r[0]))
    got = sorted(((r.rank, r.k, r.v) for r in ranked))
    assert [g[0] for g in got] == list(range(1, len(data) + 1))
    assert [(g[1], g[2]) for g in got] == expected


def test_global_rank_on_empty_input(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert global_rank(df, [F.asc("k")]).count() == 0


def test_top_k_and_top_n_per_group(spark):
    data = [(g, i, (i * 7) % 5) for g in ("a", "b", None) for i in range(20)]
    df = spark.createDataFrame(data, "g string, i long, v long")
    order = [F.desc("v"), F.asc("i")]
    top = [(r.rank, r.i) for r in top_k(df.filter("g = 'a'"), order, 4).orderBy("rank").collect()]
    brute = sorted([r for r in data if r[0] == "a"], key=lambda r: (-r[2], r[1]))[:4]
    assert top == [(n + 1, r[1]) for n, r in enumerate(brute)]
    per = top_n_per_group(df, ["g"], order, 3).collect()
    assert len(per) == 9
    for g in ("a", "b", None):
        mine = sorted((r.rank, r.i) for r in per if r.g == g)
        brute = sorted([r for r in data if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert mine == [(n + 1, r[1]) for n, r in enumerate(brute)]


def test_top_n_per_group_plans_a_partial_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = top_n_per_group(df, ["g"], [F.desc("v")], 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("dof", [1, 2, 3, 4, 5, 6, 9, 12])
def test_student_t_tail_against_numeric_integration(spark, dof):
    t_values = [0.0, 0.3, 1.0, 2.5, 7.0]
    df = spark.createDataFrame([(t, dof) for t in t_values], "t double, dof long")
    got = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), F.col("dof")).alias("p")).collect()]
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))

    def density(x):
        return c * (1 + x * x / dof) ** (-(dof + 1) / 2)

    for t, p in zip(t_values, got):
        # Two-sided tail = 1 - 2 * integral of the density from 0 to t (Simpson's rule).
        n = 20000
        h = t / n
        s = density(0) + density(t) + sum((4 if i % 2 else 2) * density(i * h) for i in range(1, n))
        assert math.isclose(p, 1 - 2 * s * h / 3, abs_tol=1e-9)


def test_p_values_of_strong_correlations_keep_their_digits(spark):
    # For 5 degrees of freedom the tail is 1 - 2/π (θ + sin θ cos θ (1 + 2/3 cos² θ)), here summed to 60 digits.
    from decimal import Decimal, getcontext

    getcontext().prec = 60

    def exact(r: str) -> float:
        # With u = sqrt(1 - r²): p = 2/π (asin u - r u (1 + 2/3 u²)).
        r = Decimal(r)
        u = (1 - r * r).sqrt()
        asin, term = Decimal(0), u
        for n in range(200):
            asin += term / (2 * n + 1)
            term *= u * u * (2 * n + 1) / (2 * n + 2)
        pi = Decimal("3.14159265358979323846264338327950288419716939937510582097494")
        return float(2 / pi * (asin - r * u * (1 + u * u * 2 / 3)))

    rs = ["0.8", "0.99", "0.99999", "0.999999"]
    df = spark.createDataFrame([(float(r), 7) for r in rs], "r double, n bigint")
    got = [row.p for row in df.select(correlation_p_value(F.col("r"), F.col("n")).alias("p")).collect()]
    for r, p in zip(rs, got, strict=True):
        assert math.isclose(p, exact(r), rel_tol=1e-6)


def test_salted_join_refuses_joins_that_would_repeat_rows(spark):
    df = spark.createDataFrame([(1, 2)], "k int, v int")
    for how in ("right", "outer"):
        with pytest.raises(ValueError):
            salted_join(df, df.select("k"), "k", [1], how=how)


def test_trend_fit_agrees_with_mllib(spark, data_root):
    from pyspark.ml.regression import LinearRegression

    from fundflow.operators.stats import time_features
    from fundflow.plans import forecast, ledger
    from fundflow.sources import read_table

    daily = ledger.daily_totals(read_table(spark, f"{data_root}/sf0.01", "fund_ledger"))
    ours = {r.measure: r for r in forecast.flow_trend_model(daily).collect()}
    features = time_features(daily, "report_date")
    assert features.columns == daily.columns + ["features"]
    for measure in ("total_purchase", "total_redeem"):
        model = LinearRegression(labelCol=measure, solver="normal").fit(features.withColumn(measure, features[measure].cast("double")))
        assert math.isclose(model.coefficients[0], ours[measure].slope, rel_tol=1e-6)
        assert math.isclose(model.intercept, ours[measure].intercept, rel_tol=1e-6)


def test_register_tables_exposes_sql(spark, data_root):
    from fundflow.sources import register_tables

    register_tables(spark, f"{data_root}/sf0.001", ["fund_yields"])
    assert spark.sql("SELECT COUNT(*) AS n FROM fund_yields").first().n > 0


def test_salted_join_equals_plain_join(spark):
    from fundflow.operators.joins import hot_keys, salted_join

    big = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 60)] + [(None, 0)], "user_id long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "z")], "user_id long, city string")
    hot = hot_keys(big, "user_id", 0.05)
    assert hot == [1]
    salted = sorted(tuple(r) for r in salted_join(big, small, "user_id", hot, salts=8).collect())
    plain = sorted(tuple(r) for r in big.join(small, "user_id").collect())
    assert salted == plain and len(plain) == 1001
    # Per-key salt counts, including a key that is hot but has no partner.
    per_key = sorted(tuple(r) for r in salted_join(big, small, "user_id", {1: 5, 3: 3, 7: 2}).collect())
    assert per_key == plain


def test_salt_counts_follow_the_measured_rows(spark):
    from fundflow.operators.joins import hot_key_counts, salts_for

    big = spark.createDataFrame([(1,)] * 300 + [(2,)] * 30 + [(k,) for k in range(3, 100)], "user_id long")
    assert hot_key_counts(big, "user_id", 0.05) == {1: 300, 2: 30}
    assert salts_for({1: 300, 2: 30}, rows_per_task=10, min_salts=4, max_salts=16) == {1: 16, 2: 4}
    assert salts_for({1: 3_000_000_000}) == {1: 3000}


def test_candidate_word_regex_equals_split_and_filter(spark):
    from fundflow.functions.text import candidate_words, is_candidate_word, raw_tokens

    # Made-up headline texts with digits glued to words, underscores, accents, CJK and emoji.
    texts = [
        "Acme Q3 beats; 52-week high_low__ x y zz",
        "Café Zürich's a1b2 __ _a b_ 東京 stocks 📈 up",
        "  tabs\tand\t\tspaces  ",
        "KK kelvin İstanbul",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(candidate_words("t").alias("a"), F.filter(raw_tokens("t"), is_candidate_word).alias("b")).collect()
    for r in got:
        assert r.a == r.b or (r.a == [] and r.b is None)


def test_global_rank_output_is_in_rank_order_without_a_final_shuffle(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("v"), F.col("id").alias("k"))
    ranked = global_rank(df, [F.desc("v"), F.asc("k")], partitions=6).sortWithinPartitions("rank")
    assert [r["rank"] for r in ranked.collect()] == list(range(1, 5001))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" not in plan


def test_spread_small_scan_only_touches_small_inputs(spark):
    from fundflow.sources.tables import spread_small_scan

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread_small_scan(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread_small_scan(many) is many
    # Fewer tasks than cores but more than the limit: a large input on a big
    # cluster is not shuffled just to use every core.
    few = spark.range(100).repartition(2)
    assert spread_small_scan(few, max_scan_tasks=1) is few
    assert spread_small_scan(few, max_scan_tasks=2).rdd.getNumPartitions() == cores


def test_broadcast_if_small_checks_the_size(spark):
    from fundflow.operators.joins import broadcast_if_small

    small = spark.range(10)
    big = spark.range(100)
    left = spark.range(1000).withColumnRenamed("id", "k")
    plan_small = left.join(broadcast_if_small(small, 50).withColumnRenamed("id", "k"), "k")._jdf.queryExecution().logical().toString()
    plan_big = left.join(broadcast_if_small(big, 50).withColumnRenamed("id", "k"), "k")._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan_small.lower() and "broadcast" not in plan_big.lower()


def test_half_up_ratio_matches_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from fundflow.functions.numbers import round_half_up_ratio

    rnd = random.Random(5)
    # Totals near .xx5 boundaries, negative totals and huge totals.
    cases = [(1005 + rnd.randrange(-3, 4), 1000) for _ in range(20)]
    cases += [(rnd.randrange(-10**15, 10**15), rnd.randrange(1, 10**6)) for _ in range(200)]
    cases += [(-2005, 1000), (2005, 1000), (1, 3), (2, 3), (0, 7), (5, 0)]
    df = spark.createDataFrame(cases, "t long, n long")
    got = [r.v for r in df.select(round_half_up_ratio(F.col("t"), F.col("n")).alias("v")).collect()]
    for (t, n), v in zip(cases, got):
        if n == 0:
            assert v is None
        else:
            exact = (Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert v == float(exact), (t, n, v, exact)


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    from fundflow.operators.joins import salted_join

    big = spark.range(20000).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("v"))
    small = spark.createDataFrame([(1, "a")], "user_id long, city string")
    # A shuffled join, as for a profile table too large to broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(big, small, "user_id", [1], salts=16).select(F.spark_partition_id().alias("p"))
        per_task = [r["count"] for r in joined.groupBy("p").count().collect()]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 20000
    assert len(per_task) >= 4 and max(per_task) < 0.5 * 20000


@settings(max_examples=5, deadline=None, database=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=300),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 8)), st.integers(0, 3)), max_size=20),
    st.dictionaries(st.integers(0, 8), st.integers(1, 9), max_size=5),
    st.sampled_from(["inner", "left"]),
)
def test_salted_join_equals_plain_join_on_random_rows(spark, big_keys, small_rows, salts, how):
    from fundflow.operators.joins import salted_join

    # Repeated big rows share a salt; keys may be null, hot keys may lack partners.
    big = spark.createDataFrame([(k, i % 7) for i, k in enumerate(big_keys)], "user_id long, v long")
    small = spark.createDataFrame(small_rows, "user_id long, city long")
    plain = sorted(big.join(small, "user_id", how).collect(), key=repr)
    assert sorted(salted_join(big, small, "user_id", salts, how=how).collect(), key=repr) == plain
