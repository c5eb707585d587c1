"""Written reports: exact line layouts and round trips through the readers."""

import glob

import pytest

import tables as T
from fundflow import jobs
from fundflow.functions.dates import compact_date
from fundflow.reports import INPUTS, csv_report_run, fund_report_run
from fundflow.sources.sinks import write_csv, write_keyed_text
from fundflow.sources.text import read_keyed_text, read_positional

#: The function in ``tables`` that makes each table.
TABLES = {
    "fund_ledger": "ledger",
    "user_profiles": "profiles",
    "ledger_lines": "lines",
    "news_headlines": "headlines",
    "fund_yields": "yields",
    "stop_words": "stop_words",
}


def _lines(path):
    out = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_report_layouts(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = f"{scratch}/run"
    manifest = {r.report: r for r in fund_report_run(spark, data, out).collect()}
    assert len(manifest) == 15

    daily = _lines(f"{out}/daily_flow/daily_flow")
    assert daily[0] == "report_date,total_purchase,total_redeem"
    first = jobs.read_daily_totals_csv(spark, f"{out}/daily_flow/daily_flow").orderBy("report_date").first()
    assert daily[1] == f"{first.report_date:%Y%m%d},{first.total_purchase},{first.total_redeem}"
    assert len(daily) - 1 == manifest["daily_flow"].n_rows

    keyed = _lines(f"{out}/daily_flow_from_lines/daily_flow")
    assert all(len(line.split("\t")) == 2 and len(line.split("\t")[1].split(",")) == 2 for line in keyed)

    alt = glob.glob(f"{out}/daily_flow_alt_outflow/report/part-*")
    assert len(alt) == 1
    alt_lines = _lines(f"{out}/daily_flow_alt_outflow/report")
    assert alt_lines == sorted(alt_lines)
    assert all(len(x.split(" ")) == 3 and x.split(" ")[1].endswith(tuple(f".{d:02d}" for d in range(100))) for x in alt_lines)

    weekdays = [x.split("\t")[0] for x in _lines(f"{out}/weekday_avg_flow/weekday_avg_flow")]
    assert weekdays == sorted(weekdays)

    assert _lines(f"{out}/monthly_active_users/report")[0].isdigit()
    assert _lines(f"{out}/city_avg_balance/report")[0] == "city_id,avg_balance"
    assert _lines(f"{out}/city_top_users/report")[0] == "city_id,user_id,total_flow"
    forecast_lines = _lines(f"{out}/flow_forecast/forecast")
    assert len(forecast_lines) == 30 and forecast_lines[0].startswith("20140901,")

    ranks = _lines(f"{out}/ticker_mention_rank/report")
    assert ranks[0].startswith("1: ") and "\t" in ranks[0]
    assert [int(x.split(":")[0]) for x in ranks] == list(range(1, len(ranks) + 1))
    words = _lines(f"{out}/headline_top_words/report")
    assert words[0].startswith("1:") and not words[0].startswith("1: ")


def test_keyed_text_round_trip_skips_malformed_lines(spark, scratch):
    df = spark.createDataFrame([("a", 1, 2), ("b", -3, 4)], "k string, x long, y long")
    write_keyed_text(df, f"{scratch}/kv", "k", ["x", "y"], order_by=["k"])
    # Made-up malformed lines appended next to the written part files.
    with open(f"{scratch}/kv/part-zz-malformed.txt", "w") as fh:
        fh.write("c\t1\nd\t1,2,3\ne\t1,2\tf\n")
    back = read_keyed_text(spark, f"{scratch}/kv", ["x", "y"]).orderBy("key").collect()
    assert [tuple(r) for r in back] == [("a", "1", "2"), ("b", "-3", "4")]


def test_positional_reader_takes_last_field_of_ragged_lines(spark, scratch):
    with open(f"{scratch}/h.csv", "w") as fh:
        # Made-up headline lines: a comma inside the text and a trailing empty field.
        fh.write('0,Acme, Bolt and more,2020-06-05,BLT\n1,Plain,2020-06-06,ACM,\n2,short\n')
    got = read_positional(spark, f"{scratch}/h.csv", {"id": 0, "stock": -1}, min_fields=4).collect()
    assert [tuple(r) for r in got] == [("0", "BLT"), ("1", "ACM")]


def test_city_avg_balance_report_has_two_decimals(spark, scratch):
    from fundflow.sources.tables import table_path

    data = f"{scratch}/tables"
    T.ledger(spark).write.parquet(table_path(data, "fund_ledger"))
    T.profiles(spark).write.parquet(table_path(data, "user_profiles"))
    result = jobs.city_avg_balance_job(spark, data, out_dir=f"{scratch}/out")
    assert [tuple(r) for r in result.collect()] == [(200, 700.0), (100, 117.33)]
    assert _lines(f"{scratch}/out/report") == ["city_id,avg_balance", "200,700.00", "100,117.33"]


def test_command_line_runs_a_job(data_root, scratch):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "fundflow", "monthly_active_users", "--data", f"{data_root}/sf0.001", "--out", f"{scratch}/cli", "--master", "2"],
        capture_output=True, text=True, timeout=600, env=env, cwd=scratch,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "active_users" in done.stdout
    assert _lines(f"{scratch}/cli/report")[0].isdigit()


def test_stop_word_file_reader(spark, scratch):
    with open(f"{scratch}/stop.txt", "w") as fh:
        fh.write(" The\nTHE\nthe\t\n\n  \nof\n")
    from fundflow.sources import read_stop_words

    assert sorted(r.word for r in read_stop_words(spark, f"{scratch}/stop.txt").collect()) == ["of", "the"]


def test_single_file_reports_have_an_order(spark, data_root, scratch):
    result = jobs.city_top_users_job(spark, f"{data_root}/odd", out_dir=scratch)
    written = spark.read.option("header", True).csv(f"{scratch}/report").collect()
    assert [tuple(r) for r in written] == [tuple(None if x is None else str(x) for x in r) for r in result.collect()]
    with pytest.raises(ValueError, match="order_by"):
        write_csv(result, f"{scratch}/other", single_file=True)


def test_reports_from_csv_deliveries(spark, scratch):
    """Deliveries with quotes, commas and line breaks give the reports of the same tables."""
    tables = {name: getattr(T, short)(spark) for name, short in TABLES.items()}
    tables["news_headlines"] = tables["news_headlines"].unionByName(
        spark.createDataFrame([(9, 'Acme "wins", again\nand again', "2020-06-08 09:00:00-04:00", "ACM")], tables["news_headlines"].schema)
    )
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/tables/{name}.parquet")
        if name != "ledger_lines":
            delivered = table.drop("loaded_at")
            if "report_date" in delivered.columns:
                delivered = delivered.withColumn("report_date", compact_date("report_date"))
            write_csv(delivered, f"{scratch}/csv/{name}")
    from_csv = csv_report_run(spark, f"{scratch}/csv", tables["ledger_lines"], f"{scratch}/a").collect()
    from_tables = {r.report: (r.n_rows, r.total) for r in fund_report_run(spark, f"{scratch}/tables", f"{scratch}/b").collect()}
    assert len(from_csv) == 12
    assert {r.report: (r.n_rows, r.total) for r in from_csv} == {r.report: from_tables[r.report] for r in from_csv}


def test_correlation_report_reuses_the_written_daily_totals(spark, scratch):
    """A run sums the ledger's days once: with the totals at hand the report needs no ledger."""
    days = [(f"201408{d:02d}", d) for d in range(1, 15)]
    yields = spark.createDataFrame(days, "day string, n int").selectExpr(
        "to_date(day, 'yyyyMMdd') AS report_date", "n / 10D AS daily_yield", "n * n / 10D AS yield_7d"
    )
    # Amounts may be missing, and a day may have several rows.
    rows = [(d % 3, day, None if d == 5 else 10 * d, d % 4) for day, d in days + days[:3]]
    ledger = spark.createDataFrame(rows, "user_id long, day string, total_purchase_amt long, total_redeem_amt long").selectExpr(
        "user_id", "to_date(day, 'yyyyMMdd') AS report_date", "total_purchase_amt", "total_redeem_amt",
        *[f"0L AS {c}" for c in ["balance", "aux3_amt", "direct_purchase_amt", "aux6_amt", "aux7_amt", "alt_outflow_amt"]],
        "TIMESTAMP_NTZ '2014-09-01 00:00:00' AS loaded_at",
    )
    yields.write.parquet(f"{scratch}/all/fund_yields.parquet")
    ledger.write.parquet(f"{scratch}/all/fund_ledger.parquet")
    yields.write.parquet(f"{scratch}/yields-only/fund_yields.parquet")
    jobs.daily_flow_job(spark, f"{scratch}/all", f"{scratch}/totals")
    summed = jobs.yield_flow_correlation_job(spark, f"{scratch}/all", f"{scratch}/a").collect()
    reused = jobs.yield_flow_correlation_job(
        spark, f"{scratch}/yields-only", f"{scratch}/b", daily_csv=f"{scratch}/totals/daily_flow"
    ).collect()
    assert len(summed) == 4 and reused == summed
    assert INPUTS["yield_flow_correlation"] == ("daily_flow", "daily_flow", "daily_csv")


def test_a_run_totals_only_the_named_reports(spark, data_root, scratch):
    data, named = f"{data_root}/sf0.001", ["daily_flow_alt_outflow"]
    every = fund_report_run(spark, data, f"{scratch}/a", named).drop("path").collect()
    only = fund_report_run(spark, data, f"{scratch}/b", named, only_named=True).drop("path").collect()
    assert [r.report for r in every] == ["ledger_ingest", "daily_flow_alt_outflow"]
    assert only == every[1:]
    # The report that the named one reads is still written.
    assert glob.glob(f"{scratch}/b/ledger_ingest/ledger_lines/kind=accepted/*.parquet")
