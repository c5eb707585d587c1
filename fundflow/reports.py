"""One run that produces every fund and headline report, each in its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow import jobs
from fundflow.config import fresh_dir
from fundflow.sources import raw

#: Report jobs in the order of the manifest, each with the column that its total sums up.
REPORTS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "ledger_ingest": (jobs.ledger_ingest_job, "total_purchase_amt"),
    "daily_flow": (jobs.daily_flow_job, "total_purchase"),
    "daily_flow_from_lines": (jobs.daily_flow_from_lines_job, "total_purchase"),
    "daily_flow_alt_outflow": (jobs.daily_flow_alt_outflow_job, "total_outflow"),
    "weekday_avg_flow": (jobs.weekday_avg_flow_job, "avg_purchase"),
    "weekday_avg_flow_from_lines": (jobs.weekday_avg_flow_from_lines_job, "avg_purchase"),
    "user_active_days": (jobs.user_active_days_job, "active_days"),
    "weekday_avg_yield": (jobs.weekday_avg_yield_job, "avg_daily_yield"),
    "yield_flow_correlation": (jobs.yield_flow_correlation_job, "pearson_r"),
    "monthly_active_users": (jobs.monthly_active_users_job, "active_users"),
    "city_avg_balance": (jobs.city_avg_balance_job, "avg_balance"),
    "city_top_users": (jobs.city_top_users_job, "total_flow"),
    "flow_forecast": (jobs.flow_forecast_job, "total_purchase"),
    "ticker_mention_rank": (jobs.ticker_mention_rank_job, "mentions"),
    "headline_top_words": (jobs.headline_top_words_job, "occurrences"),
}

#: Reports that read what another one wrote: that report, the folder in its output, and the argument that takes it.
INPUTS: dict[str, tuple[str, str, str]] = {
    "daily_flow_from_lines": ("ledger_ingest", "ledger_lines", "ingested"),
    "daily_flow_alt_outflow": ("ledger_ingest", "ledger_lines", "ingested"),
    "weekday_avg_flow_from_lines": ("ledger_ingest", "ledger_lines", "ingested"),
    "weekday_avg_flow": ("daily_flow", "daily_flow", "daily_csv"),
    "yield_flow_correlation": ("daily_flow", "daily_flow", "daily_csv"),
    "flow_forecast": ("daily_flow", "daily_flow", "daily_csv"),
}

#: The twelve reports of the fund and the news feed that a run from CSV deliveries produces.
CSV_RUN = [r for r in REPORTS if r not in ("ledger_ingest", "daily_flow_from_lines", "weekday_avg_flow_from_lines")]

MANIFEST = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def fund_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: list[str] | None = None,
    concurrency: int = 4,
    only_named: bool = False,
) -> DataFrame:
    """Run every report job (or the named ones) and return a manifest of what was written.

    Independent reports are submitted from ``concurrency`` threads so that
    small reports share the cluster instead of queueing.  Reports of ``INPUTS``
    start when what they read is written, so the export lines are parsed once
    and the daily totals summed once.  The manifest has one row per report: its
    name, its output folder, the number of result rows and the total of its
    main column.  Reports that only ran because a named one reads them have a row
    too, unless ``only_named`` is set; then their results are not read to total them.
    """
    out = out_dir or fresh_dir(spark, "fund_report_run")
    wanted = set(reports or REPORTS)
    unknown = wanted - set(REPORTS)
    if unknown:
        raise ValueError(f"no such reports: {', '.join(sorted(unknown))}")
    named = set(wanted)
    wanted |= {INPUTS[name][0] for name in wanted if name in INPUTS}

    def run(name: str, **inputs: str) -> tuple[str, str, int, float | None] | None:
        job, measure = REPORTS[name]
        result = job(spark, data_dir, out_dir=f"{out}/{name}", **inputs)
        if only_named and name not in named:
            return None
        n_rows, total = result.agg(F.count("*"), F.sum(measure).cast("double")).first()
        return name, f"{out}/{name}", n_rows, total

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = {name: pool.submit(run, name) for name in REPORTS if name in wanted and name not in INPUTS}
        for name, (source, folder, argument) in INPUTS.items():
            if name in wanted:
                futures[source].result()
                futures[name] = pool.submit(run, name, **{argument: f"{out}/{source}/{folder}"})
        rows = [futures[name].result() for name in REPORTS if name in wanted]
    return spark.createDataFrame([row for row in rows if row is not None], MANIFEST)


def csv_report_run(
    spark: SparkSession, csv_dir: str, lines: DataFrame, out_dir: str | None = None, concurrency: int = 4
) -> DataFrame:
    """report, n_rows, total: the reports of ``CSV_RUN`` from CSV deliveries and raw export lines.

    ``csv_dir`` holds a folder of CSV files, each with a header, for every table:
    ``fund_ledger``, ``user_profiles``, ``fund_yields``, ``news_headlines`` and
    ``stop_words``.  ``lines`` has the columns of ``ledger_lines``.  The typed tables
    go to ``out_dir/tables`` and the reports to ``out_dir/reports``.
    """
    out = out_dir or fresh_dir(spark, "csv_report_run")
    tables = {
        "fund_ledger": raw.read_ledger_csv(spark, f"{csv_dir}/fund_ledger"),
        "user_profiles": raw.read_profiles_csv(spark, f"{csv_dir}/user_profiles"),
        "fund_yields": raw.read_yields_csv(spark, f"{csv_dir}/fund_yields"),
        "news_headlines": raw.read_headlines_csv(spark, f"{csv_dir}/news_headlines", line_breaks=True),
        "stop_words": raw.read_stop_words_csv(spark, f"{csv_dir}/stop_words"),
        "ledger_lines": lines,
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/tables/{name}.parquet")
    manifest = fund_report_run(spark, f"{out}/tables", f"{out}/reports", CSV_RUN, concurrency, only_named=True)
    return manifest.select("report", "n_rows", "total")
