"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = [
    "fund_ledger",
    "ledger_versions",
    "user_profiles",
    "ledger_lines",
    "news_headlines",
    "fund_yields",
    "stop_words",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    return float(v) if isinstance(v, decimal.Decimal) else v


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_equal(got, exp, rel=1e-9) -> bool:
    return len(got) == len(exp) and all(
        len(r1) == len(r2) and all(close(x, y, rel) for x, y in zip(r1, r2)) for r1, r2 in zip(got, exp)
    )


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_matches(df, con, sql, ordered=True, rel=1e-9):
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    exp = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert df.columns == cols
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    if not rows_equal(got, exp, rel):
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; spark only {only_got}; reference only {only_exp}")
