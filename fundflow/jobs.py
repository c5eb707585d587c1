"""Job functions: read the project tables from a folder, run one analysis,
write its report, and return the typed result.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that deliver a report write it under ``out_dir``
(default: a new folder under the session's ``spark.checkpoint.dir``) in the
layout downstream consumers read, and return the result from a Parquet copy
written next to it, so collecting the result does not run the plan again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundflow.config import fresh_dir
from fundflow.functions.dates import compact_date, parse_compact_date
from fundflow.functions.numbers import fixed2
from fundflow.operators.joins import hot_key_counts, salts_for
from fundflow.plans import (
    balances,
    change_points,
    cities,
    customers,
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
from fundflow.sources.sinks import write_csv, write_keyed_text, write_lines
from fundflow.sources.tables import read_table, spread_small_scan
from fundflow.sources.text import read_keyed_text


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_ledger")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_versions")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every line is split and checked by several regular expressions; a
    # delivery stored as one row group would otherwise parse on one core.
    return spread_small_scan(read_table(spark, data_dir, "ledger_lines"))


def _headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_headlines")


def _headlines_to_tokenise(spark: SparkSession, data_dir: str) -> DataFrame:
    # Tokenising is the heavy part of the word jobs; keep all cores busy.
    return spread_small_scan(_headlines(spark, data_dir))


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _yields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_yields")


def _store(result: DataFrame, path: str, order: list) -> DataFrame:
    """Write the result as Parquet once and return it read back, ordered."""
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path).orderBy(*order)


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to shared storage and read back, for plans that read it several times."""
    path = f"{fresh_dir(table.sparkSession, name)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or fresh_dir(spark, name)


# ---------------------------------------------------------------- daily totals


def write_daily_totals_csv(daily: DataFrame, path: str) -> None:
    """Daily totals as one CSV file with a header, dates as ``yyyyMMdd``, in date order.

    One row per calendar day, so a single output file stays small at any scale.
    """
    formatted = daily.select(
        compact_date("report_date").alias("report_date"), "total_purchase", "total_redeem"
    )
    write_csv(formatted, path, header=True, order_by=["report_date"], single_file=True)


def read_daily_totals_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).schema(
        "report_date string, total_purchase bigint, total_redeem bigint"
    ).csv(path)
    return raw.select(parse_compact_date("report_date").alias("report_date"), "total_purchase", "total_redeem")


def daily_flow_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily purchase and redemption totals, written as the daily-totals CSV."""
    out = _out(spark, "daily_flow", out_dir)
    write_daily_totals_csv(ledger.daily_totals(_ledger(spark, data_dir)), f"{out}/daily_flow")
    return read_daily_totals_csv(spark, f"{out}/daily_flow").orderBy("report_date")


def _keyed_daily_lines(daily: DataFrame, path: str, outflow: str) -> None:
    write_keyed_text(daily, path, compact_date("report_date"), ["total_purchase", outflow], order_by=["report_date"])


def read_keyed_daily(spark: SparkSession, path: str, outflow_name: str = "total_redeem") -> DataFrame:
    """``yyyyMMdd<TAB>purchase,outflow`` lines back to typed daily totals."""
    kv = read_keyed_text(spark, path, ["p", "o"])
    return kv.select(
        parse_compact_date("key").alias("report_date"),
        F.col("p").cast("bigint").alias("total_purchase"),
        F.col("o").cast("bigint").alias(outflow_name),
    )


def _ingested(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Parse the export lines once and return the accepted ones.

    They are written under ``path/kind=accepted``, the rejected lines with their
    reasons under ``path/kind=rejected``.
    """
    lines = ingest.sorted_out(ingest.classify_lines(_lines(spark, data_dir)))
    lines.write.partitionBy("kind").parquet(path)
    return _read_ingested(spark, path, lines.schema)


def _read_ingested(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The accepted lines below ``path``; with a ``schema``, also where no line was written."""
    reader = spark.read.schema(schema) if schema else spark.read
    return ingest.accepted_rows(reader.parquet(path))


def _daily_from_lines(
    spark: SparkSession, data_dir: str, ingested: str | None, outflow: str = "total_redeem_amt", name: str = "total_redeem"
) -> DataFrame:
    """Daily totals of the accepted export lines, taken from ``ingested`` if they have been parsed before."""
    if ingested is None:
        return ingest.daily_flow_from_lines(_lines(spark, data_dir), outflow, name)
    return ledger.daily_totals(_read_ingested(spark, ingested), outflow, name)


def daily_flow_from_lines_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ingested: str | None = None
) -> DataFrame:
    """Daily totals straight from raw export lines, written as keyed text.

    ``ingested`` names lines that ``ledger_ingest_job`` has parsed; without it
    they are parsed first, and rejected lines set aside.
    """
    out = _out(spark, "daily_flow_from_lines", out_dir)
    rows = _read_ingested(spark, ingested) if ingested else _ingested(spark, data_dir, f"{out}/ledger_lines")
    _keyed_daily_lines(ledger.daily_totals(rows), f"{out}/daily_flow", "total_redeem")
    return read_keyed_daily(spark, f"{out}/daily_flow").orderBy("report_date")


def daily_flow_alt_outflow_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ingested: str | None = None
) -> DataFrame:
    """Daily totals with field 9 as outflow, as one ordered two-decimal report file."""
    out = _out(spark, "daily_flow_alt_outflow", out_dir)
    daily = _daily_from_lines(spark, data_dir, ingested, "alt_outflow_amt", "total_outflow")
    line = F.concat_ws(" ", compact_date("report_date"), fixed2("total_purchase"), fixed2("total_outflow"))
    write_lines(daily, f"{out}/report", line, order_by=["report_date"], single_file=True)
    parts = F.split(F.col("value"), " ", -1)
    back = spark.read.text(f"{out}/report").select(
        parse_compact_date(F.get(parts, 0)).alias("report_date"),
        F.get(parts, 1).cast("decimal(38,2)").cast("bigint").alias("total_purchase"),
        F.get(parts, 2).cast("decimal(38,2)").cast("bigint").alias("total_outflow"),
    )
    return back.orderBy("report_date")


def _write_weekday_lines(df: DataFrame, path: str, a: str, b: str) -> None:
    write_keyed_text(df, path, "weekday", [a, b], order_by=["weekday"])


def _read_weekday_lines(spark: SparkSession, path: str, a: str, b: str, kind: str) -> DataFrame:
    kv = read_keyed_text(spark, path, [a, b])
    return kv.select(F.col("key").alias("weekday"), F.col(a).cast(kind).alias(a), F.col(b).cast(kind).alias(b)).orderBy(
        "weekday"
    )


def _written_daily_totals(spark: SparkSession, data_dir: str, out: str, daily_csv: str | None) -> DataFrame:
    """The daily-totals CSV at ``daily_csv``, or a fresh one written under ``out``."""
    if daily_csv is None:
        daily_csv = f"{out}/daily_flow"
        write_daily_totals_csv(ledger.daily_totals(_ledger(spark, data_dir)), daily_csv)
    return read_daily_totals_csv(spark, daily_csv)


def weekday_avg_flow_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, daily_csv: str | None = None
) -> DataFrame:
    """Weekday means of the written daily totals, as keyed text.

    ``daily_csv`` names an existing daily-totals CSV (as written by
    ``daily_flow_job``); without it the totals are written first.
    """
    out = _out(spark, "weekday_avg_flow", out_dir)
    daily = _written_daily_totals(spark, data_dir, out, daily_csv)
    _write_weekday_lines(yields.weekday_avg_flow(daily), f"{out}/weekday_avg_flow", "avg_purchase", "avg_redeem")
    return _read_weekday_lines(spark, f"{out}/weekday_avg_flow", "avg_purchase", "avg_redeem", "bigint")


def weekday_avg_flow_from_lines_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ingested: str | None = None
) -> DataFrame:
    """The two-step text chain: lines to keyed daily totals, read back, to weekday means."""
    out = _out(spark, "weekday_avg_flow_from_lines", out_dir)
    _keyed_daily_lines(_daily_from_lines(spark, data_dir, ingested), f"{out}/daily_flow", "total_redeem")
    daily = read_keyed_daily(spark, f"{out}/daily_flow").filter(F.col("report_date").isNotNull())
    _write_weekday_lines(yields.weekday_avg_flow(daily), f"{out}/weekday_avg_flow", "avg_purchase", "avg_redeem")
    return _read_weekday_lines(spark, f"{out}/weekday_avg_flow", "avg_purchase", "avg_redeem", "bigint")


def daily_flow_latest_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, total_purchase, total_redeem: daily totals that count corrected entries in their latest version."""
    return versions.daily_flow_latest_versions(_ledger(spark, data_dir), _versions(spark, data_dir))


def daily_fund_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, n_users, total_balance: the size of the fund on every calendar day."""
    return balances.daily_fund_balance(_ledger(spark, data_dir))


def money_holding_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """days_held, redeemed, remaining: how long purchased money stays in the fund, first in, first out."""
    return holding.money_holding_time(_ledger(spark, data_dir))


def daily_net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, net_flow, cumulative_net_flow: purchases minus redemptions per date and its running total."""
    return ledger.daily_net_flow(ledger.daily_totals(_ledger(spark, data_dir)))


def monthly_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """month_start, total_purchase, total_redeem, n_users: flows and distinct users per calendar month."""
    return ledger.monthly_flow(_ledger(spark, data_dir))


def calendar_gaps_job(
    spark: SparkSession, data_dir: str, start: str = "2013-07-01", end: str = "2014-08-31"
) -> DataFrame:
    """report_date: days of [start, end] without any ledger row, which daily totals leave out."""
    return ledger.calendar_gaps(_ledger(spark, data_dir), start, end)


def ledger_load_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """lag_days, n_rows, total_purchase: how many days after the report date rows were loaded."""
    return ledger.ledger_load_lag(_ledger(spark, data_dir))


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, n_users, n_rows: distinct users and rows per date."""
    return ledger.daily_active_users(_ledger(spark, data_dir))


def ledger_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, report_date, n_rows, n_versions: (user, date) pairs on several rows, repeats told from corrections."""
    return ledger.ledger_duplicate_keys(_ledger(spark, data_dir))


# ---------------------------------------------------------------- users


def user_active_days_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active rows per user, written as ``user_id<TAB>active_days`` lines, most active first."""
    out = _out(spark, "user_active_days", out_dir)
    order = [F.desc("active_days"), F.asc("user_id")]
    stored = _store(users.active_row_counts(_ledger(spark, data_dir)), f"{out}/table", order)
    write_keyed_text(stored, f"{out}/report", "user_id", ["active_days"], order_by=order)
    return stored


def monthly_active_users_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, month: str = "2014-08", min_days: int = 5
) -> DataFrame:
    """Active users of one month, written as a single line holding the count."""
    out = _out(spark, "monthly_active_users", out_dir)
    result = users.monthly_active_users(_ledger(spark, data_dir), month, min_days)
    line = F.col("active_users").cast("string")
    write_lines(result, f"{out}/report", line, order_by=["active_users"], single_file=True)
    return spark.read.text(f"{out}/report").select(F.col("value").cast("bigint").alias("active_users"))


def monthly_active_users_by_month_job(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """month_start, active_users: users with rows on at least ``min_days`` dates, for every month."""
    return users.monthly_active_users_by_month(_ledger(spark, data_dir), min_days)


def user_monthly_active_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, month_start, active_days, n_rows: distinct days and rows per user and month."""
    return users.user_monthly_active_days(_ledger(spark, data_dir))


def user_activity_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, first_date, last_date, n_dates, n_rows: each user's active span."""
    return users.user_activity_span(_ledger(spark, data_dir))


def daily_new_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, n_new, cumulative_users: users first seen per date and the running total."""
    return users.daily_new_users(_ledger(spark, data_dir))


def monthly_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """cohort_month, activity_month, months_since, cohort_size, n_users: monthly cohort retention."""
    return users.monthly_retention(_ledger(spark, data_dir))


def user_balance_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, last_date, balance, loaded_at: each user's most recent balance (latest load wins)."""
    return users.user_balance_latest(_ledger(spark, data_dir))


def user_monthly_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and month the opening and closing balance, the flows, and the change that they don't explain."""
    return balances.user_monthly_statement(_ledger(spark, data_dir))


def user_redemption_forecast_job(spark: SparkSession, data_dir: str, month: str = "2014-08") -> DataFrame:
    """user_id, probability: how likely each user of ``month`` is to redeem in the month after it."""
    months = _stored(customers.user_months(_ledger(spark, data_dir)), "user_months")
    return customers.user_redemption_forecast(months, month)


def user_segments_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """user_id, total_purchase, total_redeem, n_dates, segment: all users in ``k`` segments of similar behaviour."""
    return customers.user_segments(_stored(customers.user_totals(_ledger(spark, data_dir)), "user_totals"), k)


def user_flow_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, user_id, total_flow: every user ranked by purchases plus redemptions over the whole ledger."""
    return users.user_flow_rank(_ledger(spark, data_dir))


def top_users_by_flow_job(spark: SparkSession, data_dir: str, month: str = "2014-08", n: int = 10) -> DataFrame:
    """rank, user_id, total_flow: the ``n`` users with the largest flow in ``month``."""
    return users.top_users_by_flow(_ledger(spark, data_dir), month, n)


def monthly_distinct_users_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """month_start, approx_users: HyperLogLog estimate of distinct users per month."""
    return users.monthly_distinct_users_approx(_ledger(spark, data_dir))


# ---------------------------------------------------------------- cities


def city_avg_balance_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, day: str = "2014-03-01"
) -> DataFrame:
    """Mean balance per city on one day, written as CSV with a header."""
    out = _out(spark, "city_avg_balance", out_dir)
    order = [F.desc_nulls_last("avg_balance"), F.asc_nulls_first("city_id")]
    result = cities.city_avg_balance(_ledger(spark, data_dir), _profiles(spark, data_dir), day)
    stored = _store(result, f"{out}/table", order)
    # Printed balances are text; as numbers they keep the order of the result.
    printed_order = [F.col("avg_balance").cast("decimal(38,2)").desc_nulls_last(), F.asc_nulls_first("city_id")]
    printed = stored.select("city_id", F.col("avg_balance").cast("decimal(38,2)").cast("string").alias("avg_balance"))
    write_csv(printed, f"{out}/report", header=True, order_by=printed_order, single_file=True)
    return stored


def city_top_users_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, month: str = "2014-08", n: int = 3
) -> DataFrame:
    """Each city's top users of the month, written as CSV with a header."""
    out = _out(spark, "city_top_users", out_dir)
    ranked = cities.city_top_users_ranked(_ledger(spark, data_dir), _profiles(spark, data_dir), month, n)
    # The stored copy keeps the rank, which orders the result; the report has the columns that the rank comes from.
    stored = _store(ranked, f"{out}/table", [F.asc_nulls_first("city_id"), F.asc("rank")])
    result = stored.select("city_id", "user_id", "total_flow")
    order = [F.asc_nulls_first("city_id"), F.desc_nulls_last("total_flow"), F.asc("user_id")]
    write_csv(result, f"{out}/report", header=True, order_by=order, single_file=True)
    return result


def city_avg_balance_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, city_id, avg_balance: mean balance per city for every date."""
    return cities.city_avg_balance_by_day(_ledger(spark, data_dir), _profiles(spark, data_dir))


def city_daily_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """city_id, report_date, total_purchase, total_redeem: daily flows per city of residence."""
    return cities.city_daily_flow(_ledger(spark, data_dir), _profiles(spark, data_dir))


def flow_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """city_id, flow_metric, start_date, end_date, n_dates, mean_total: the levels of each city's daily flows."""
    return change_points.flow_change_points(cities.city_daily_totals(_ledger(spark, data_dir), _profiles(spark, data_dir)))


def city_weekday_avg_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """city_id, weekday, avg_purchase, avg_redeem: truncated weekday means of each city's daily flows."""
    return cities.city_weekday_avg_flow(_ledger(spark, data_dir), _profiles(spark, data_dir))


def city_monthly_active_users_job(
    spark: SparkSession, data_dir: str, month: str = "2014-08", min_days: int = 5
) -> DataFrame:
    """city_id, active_users: active users of ``month`` counted in each of their cities."""
    return cities.city_monthly_active_users(_ledger(spark, data_dir), _profiles(spark, data_dir), month, min_days)


def city_top_users_monthly_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """month_start, city_id, rank, user_id, total_flow: each city's top ``n`` users for every month."""
    return cities.city_top_users_monthly(_ledger(spark, data_dir), _profiles(spark, data_dir), n)


def user_city_month_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """month_start, city_id, user_id, total_flow: the full table top-user reports cut from."""
    return cities.user_city_month_flow(_ledger(spark, data_dir), _profiles(spark, data_dir))


def city_balance_quantiles_approx_job(spark: SparkSession, data_dir: str, day: str = "2014-03-01") -> DataFrame:
    """Balance quantiles per city; accounts holding over 1% of the day's rows are salted in the join.

    Each such account is spread over enough join tasks for its measured row
    count (about a million rows per task, at least 32 tasks).
    """
    table = _ledger(spark, data_dir)
    hot = salts_for(hot_key_counts(cities.day_balances(table, day), "user_id", fraction=0.01))
    return cities.city_balance_quantiles_approx(table, _profiles(spark, data_dir), day, hot_users=hot)


def city_flow_concentration_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """month_start, city_id, n_users, total_flow, top_flow, top_share: flow carried by each city's top ``n`` users."""
    return cities.city_flow_concentration(_ledger(spark, data_dir), _profiles(spark, data_dir), n)


def profile_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, n_rows, n_cities: users with several profile rows, counted more than once by city reports."""
    return cities.profile_conflicts(_profiles(spark, data_dir))


def orphan_ledger_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, n_rows, total_purchase, total_redeem: ledger users without a profile, who drop out of city reports."""
    return cities.orphan_ledger_users(_ledger(spark, data_dir), _profiles(spark, data_dir))


def flow_forecast_by_city_job(
    spark: SparkSession, data_dir: str, start: str = "2014-09-01", end: str = "2014-09-30"
) -> DataFrame:
    """city_id, report_date, total_purchase, total_redeem: each city's trend lines extrapolated over [start, end]."""
    daily = cities.city_daily_totals(_ledger(spark, data_dir), _profiles(spark, data_dir))
    return forecast.flow_forecast_by_city(daily, start, end)


# ---------------------------------------------------------------- yields


def weekday_avg_yield_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekday yield means as keyed text; rows with a missing yield set aside."""
    out = _out(spark, "weekday_avg_yield", out_dir)
    table = _yields(spark, data_dir)
    yields.yield_rejects(table).write.parquet(f"{out}/yield_rejects")
    result = yields.weekday_avg_yield(table)
    _write_weekday_lines(result, f"{out}/weekday_avg_yield", "avg_daily_yield", "avg_yield_7d")
    return _read_weekday_lines(spark, f"{out}/weekday_avg_yield", "avg_daily_yield", "avg_yield_7d", "double")


def yield_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_date, daily_yield, yield_7d: yield rows left out of the weekday yield means."""
    return yields.yield_rejects(_yields(spark, data_dir))


def _profile(spark: SparkSession, data_dir: str, daily_csv: str | None = None) -> DataFrame:
    """The paired weekday profile, its flows taken from the daily-totals CSV at ``daily_csv`` if there is one."""
    daily = read_daily_totals_csv(spark, daily_csv) if daily_csv else ledger.daily_totals(_ledger(spark, data_dir))
    weekday_flow = yields.weekday_avg_flow(daily)
    return yields.weekday_yield_flow_profile(yields.weekday_avg_yield(_yields(spark, data_dir)), weekday_flow)


def weekday_yield_flow_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """weekday, avg_daily_yield, avg_yield_7d, avg_purchase, avg_redeem: the paired weekday profile."""
    return _profile(spark, data_dir)


def yield_flow_correlation_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, daily_csv: str | None = None
) -> DataFrame:
    """yield_metric, flow_metric, n, pearson_r: weekday yield means against weekday flow means.

    With ``out_dir`` they are also written there, as CSV with a header.  ``daily_csv``
    names an existing daily-totals CSV; without it the totals are summed from the ledger.
    """
    result = yields.yield_flow_correlation(_profile(spark, data_dir, daily_csv))
    if out_dir is None:
        return result
    order = ["yield_metric", "flow_metric"]
    stored = _store(result, f"{out_dir}/table", order)
    write_csv(stored, f"{out_dir}/report", header=True, order_by=order, single_file=True)
    return stored


def correlation_p_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """yield_metric, flow_metric, n, pearson_r, p_value: the weekday correlations with their two-sided p-values."""
    return yields.correlation_p_value_table(_profile(spark, data_dir))


def yield_flow_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """yield_metric, flow_metric, n, slope, intercept, r2, p_value: flow means regressed on yield means."""
    return yields.yield_flow_regression(_profile(spark, data_dir))


def daily_yield_flow_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """yield_metric, flow_metric, n, pearson_r: yields against flows at the daily grain."""
    daily = ledger.daily_totals(_ledger(spark, data_dir))
    return yields.daily_yield_flow_correlation(daily, _yields(spark, data_dir))


def weekday_yield_flow_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """month_start, weekday, avg_daily_yield, avg_yield_7d, avg_purchase, avg_redeem per calendar month."""
    daily = ledger.daily_totals(_ledger(spark, data_dir))
    return yields.weekday_yield_flow_by_month(daily, _yields(spark, data_dir))


def yield_flow_lagged_correlation_job(spark: SparkSession, data_dir: str, max_lag: int = 7) -> DataFrame:
    """lag_days, yield_metric, flow_metric, n, pearson_r: yields against flows 0 to ``max_lag`` days later."""
    daily = ledger.daily_totals(_ledger(spark, data_dir))
    return yields.yield_flow_lagged_correlation(daily, _yields(spark, data_dir), max_lag)


# ---------------------------------------------------------------- forecast


def flow_forecast_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "2014-09-01",
    end: str = "2014-09-30",
    daily_csv: str | None = None,
) -> DataFrame:
    """Trend lines fitted on the written daily totals, forecast as CSV without header."""
    out = _out(spark, "flow_forecast", out_dir)
    daily = _written_daily_totals(spark, data_dir, out, daily_csv)
    predicted = forecast.flow_forecast(daily, start, end)
    formatted = predicted.select(compact_date("report_date").alias("d"), "total_purchase", "total_redeem")
    write_csv(formatted, f"{out}/forecast", header=False, order_by=["d"], single_file=True)
    back = spark.read.schema("d string, total_purchase bigint, total_redeem bigint").csv(f"{out}/forecast")
    return back.select(parse_compact_date("d").alias("report_date"), "total_purchase", "total_redeem").orderBy(
        "report_date"
    )


def flow_forecast_weekday_job(
    spark: SparkSession, data_dir: str, start: str = "2014-09-01", end: str = "2014-09-30"
) -> DataFrame:
    """report_date, total_purchase, total_redeem: trend plus mean weekday residual over [start, end]."""
    return forecast.flow_forecast_weekday(ledger.daily_totals(_ledger(spark, data_dir)), start, end)


def forecast_backtest_weekday_job(spark: SparkSession, data_dir: str, min_history: int = 60) -> DataFrame:
    """month_start, measure, n_days, mae: monthly error of the weekday-adjusted forecast from earlier days only."""
    daily = _written_daily_totals(spark, data_dir, fresh_dir(spark, "forecast_backtest_weekday"), None)
    return forecast.forecast_backtest_weekday(daily, min_history)


def flow_trend_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """measure, n_days, slope, intercept: the least-squares trend lines of daily purchases and redemptions."""
    return forecast.flow_trend_model(ledger.daily_totals(_ledger(spark, data_dir)))


def forecast_backtest_job(spark: SparkSession, data_dir: str, min_history: int = 60) -> DataFrame:
    """month_start, measure, n_days, mae: error of each month's forecast fitted on earlier days only."""
    daily = _written_daily_totals(spark, data_dir, fresh_dir(spark, "forecast_backtest"), None)
    return forecast.forecast_backtest(daily, min_history)


# ---------------------------------------------------------------- ingest


def ledger_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated ledger table and quarantine table from raw export lines, parsed once.

    They are the partitions ``kind=accepted`` and ``kind=rejected`` of ``ledger_lines``.
    """
    out = _out(spark, "ledger_ingest", out_dir)
    return _ingested(spark, data_dir, f"{out}/ledger_lines").orderBy("line_id")


def ledger_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, file_name, line_no, line, reason: export lines that are neither headers nor valid rows."""
    return ingest.ledger_rejects(_lines(spark, data_dir))


def ledger_ingest_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, accepted lines, rejects by reason and the accepted date range."""
    return ingest.ledger_ingest_summary(_lines(spark, data_dir))


# ---------------------------------------------------------------- news


def ticker_mention_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticker ranking written as ``rank: stock<TAB>mentions`` lines in rank order."""
    out = _out(spark, "ticker_mention_rank", out_dir)
    stored = _store(news.ticker_mention_rank(_headlines(spark, data_dir)), f"{out}/table", ["rank"])
    line = F.format_string("%d: %s\t%d", F.col("rank"), F.col("stock"), F.col("mentions"))
    write_lines(stored, f"{out}/report", line, order_by=["rank"])
    return stored


def headline_top_words_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Top headline words written as ``rank:word<TAB>occurrences`` lines."""
    out = _out(spark, "headline_top_words", out_dir)
    result = news.headline_top_words(_headlines_to_tokenise(spark, data_dir), _stop_words(spark, data_dir), k)
    stored = _store(result, f"{out}/table", ["rank"])
    line = F.format_string("%d:%s\t%d", F.col("rank"), F.col("word"), F.col("occurrences"))
    write_lines(stored, f"{out}/report", line, order_by=["rank"], single_file=True)
    return stored


def stop_word_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """word: the normalised, distinct stop words that headline word counts leave out."""
    return news.stop_word_list(_stop_words(spark, data_dir))


def headline_token_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """headline_id, field, position, word: one row per kept token of the headline feed."""
    return news.headline_token_rows(_headlines_to_tokenise(spark, data_dir), _stop_words(spark, data_dir))


def ticker_daily_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """stock, publish_date, mentions: headline rows per ticker and publication date."""
    return news.ticker_daily_mentions(_headlines(spark, data_dir))


def ticker_weekday_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """stock, weekday, mentions: headline rows per ticker and publication weekday."""
    return news.ticker_weekday_mentions(_headlines(spark, data_dir))


def ticker_monthly_top_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """month_start, rank, stock, mentions: the ``k`` most mentioned tickers of each month."""
    return news.ticker_monthly_top(_headlines(spark, data_dir), k)


def ticker_top_words_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """stock, rank, word, occurrences: each ticker's ``k`` most frequent headline words."""
    return news.ticker_top_words(_headlines_to_tokenise(spark, data_dir), _stop_words(spark, data_dir), k)


def word_headline_frequency_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """rank, word, n_headlines, occurrences: words found in the most distinct headlines."""
    repeated = _stored(news.repeated_ids(_headlines(spark, data_dir)), "repeated_ids")
    headlines = _headlines_to_tokenise(spark, data_dir)
    return news.word_headline_frequency(headlines, _stop_words(spark, data_dir), k, repeated)


def duplicate_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """headline, n_ids, n_stocks: headline texts published under several story ids."""
    return news.duplicate_headlines(_headlines(spark, data_dir))


def approx_top_words_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """rank, word, est_occurrences: the top ``k`` words from bounded-memory summaries."""
    return news.approx_top_words(_headlines_to_tokenise(spark, data_dir), _stop_words(spark, data_dir), k)


def ticker_mention_spikes_job(spark: SparkSession, data_dir: str, k: int = 100, window: int = 28) -> DataFrame:
    """rank, stock, publish_date, mentions, usual, score: the days on which a ticker was suddenly in the news."""
    return tickers.ticker_mention_spikes(news.ticker_daily_mentions(_headlines(spark, data_dir)), k, window)


def ticker_communities_job(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """stock, community, n_stocks: groups of tickers that keep appearing under the same headlines."""
    shared = _stored(tickers.shared_stories(_headlines(spark, data_dir)), "shared_stories")
    return tickers.ticker_communities(shared, fresh_dir(spark, "ticker_communities"), rounds)


def headline_phrases_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """rank, word1, word2, occurrences, score: word pairs that follow one another far more often than by chance."""
    pairs = phrases.word_pairs(_headlines_to_tokenise(spark, data_dir), _stop_words(spark, data_dir))
    return phrases.headline_phrases(_stored(pairs, "word_pairs"), k)


def news_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed as a clean table ``news`` of stories, and a table ``rejects`` of the others with their reasons."""
    out = _out(spark, "news_ingest", out_dir)
    stories.cleaned_stories(_headlines(spark, data_dir)).write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    cleaned.where("reason IS NOT NULL").write.parquet(f"{out}/rejects")
    stories.traced_stories(cleaned.where("reason IS NULL")).write.parquet(f"{out}/news")
    return spark.read.parquet(f"{out}/news").orderBy("headline_id")


def missing_ticker_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """headline_id, stock: the most likely ticker of every story that was filed without one."""
    return stories.missing_ticker_fill(_headlines_to_tokenise(spark, data_dir))
