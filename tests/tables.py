"""Small hand-made tables with odd rows, built in the tests.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from fundflow import schemas


def d(s: str) -> dt.date:
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))


def ts(s: str) -> dt.datetime:
    return dt.datetime(int(s[:4]), int(s[4:6]), int(s[6:])) + dt.timedelta(days=1, hours=2)


# user_id, report_date, balance, total_purchase_amt, direct_purchase_amt, total_redeem_amt, alt_outflow_amt
_LEDGER = [
    (1, "20140301", 100, 10, 10, 0, 0),
    (2, "20140301", 201, 5, 0, 3, 1),
    (3, "20140301", 51, 1, 0, 0, 0),
    (5, "20140301", 700, 0, 0, 0, 0),
    (9, "20140301", 999, 4, 4, 0, 0),
    (1, "20140801", 110, 10, 10, 0, 0),
    (1, "20140802", 111, 1, 0, 0, 0),
    (1, "20140803", 111, 0, 0, 0, 0),
    (1, "20140804", 107, 0, 0, 4, 2),
    (1, "20140808", 112, 5, 5, 0, 0),
    (2, "20140801", 211, 10, 10, 0, 0),
    (2, "20140801", 221, 10, 10, 0, 0),
    (3, "20140802", 21, 0, 0, 30, 7),
    (4, "20140804", 20, 20, 20, 0, 0),
    (5, "20140808", 699, 0, 0, 1, 1),
]


def ledger(spark):
    """User 2 has two rows on one date, user 9 has no profile, users 1, 2, 4 tie in August."""
    rows = [
        (u, d(day), bal, 0, tp, dp, 0, 0, tr, alt, ts(day))
        for u, day, bal, tp, dp, tr, alt in _LEDGER
    ]
    return spark.createDataFrame(rows, schemas.FUND_LEDGER)


def profiles(spark):
    rows = [(1, 0, 100), (2, 1, 100), (3, 0, 100), (4, 1, 100), (5, 0, 200), (6, 1, 300)]
    return spark.createDataFrame(rows, schemas.USER_PROFILES)


def yields(spark):
    """The last two days miss a yield and are rejected."""
    rows = [
        (d("20140801"), 1.5, 5.0),
        (d("20140802"), 1.0, 4.0),
        (d("20140803"), 1.0, 4.5),
        (d("20140804"), 2.0, 5.5),
        (d("20140808"), 2.5, 6.0),
        (d("20140809"), 9.0, None),
        (d("20140810"), None, 9.0),
    ]
    return spark.createDataFrame(rows, schemas.FUND_YIELDS)


def headlines(spark):
    """The last row has no date and no ticker."""
    rows = [
        (0, "Acme Beats Q3 Estimates", "2020-06-05 10:30:00-04:00", "ACM"),
        (1, "Acme, Bolt and the Mid-Day Movers", "2020-06-05 11:00:00-04:00", "BLT"),
        (2, "Café chain's 52-week high", "2020-06-06 09:00:00-04:00", "ACM"),
        (3, "Bolt beats", "2020-06-07 09:00:00-04:00", "Z"),
        (4, "orphan row", None, None),
    ]
    return spark.createDataFrame(rows, schemas.NEWS_HEADLINES)


def stop_words(spark):
    return spark.createDataFrame([("and",), ("  The",)], schemas.STOP_WORDS)


def daily_tail(spark):
    """Three days of totals whose redemptions fall below zero when extrapolated."""
    rows = [(d("20140829"), 10, 9), (d("20140830"), 12, 5), (d("20140831"), 15, 2)]
    return spark.createDataFrame(rows, "report_date date, total_purchase bigint, total_redeem bigint")


def lines(spark):
    """Raw export lines: headers (one mid-file), an empty amount and six bad lines."""
    header = "user_id,report_date,tBalance,aux3_amt,total_purchase_amt,direct_purchase_amt,aux6_amt,aux7_amt,total_redeem_amt,alt_outflow_amt"
    texts = [
        header,
        "1,20140801,110,0,10,10,0,0,0,0",
        "7,20140801,0,0,,0,0,0,7,0",
        header,
        "7,20140801,0,0,5,5,0,0,x,0",
        "7,20140801,0,0,5,5",
        "7,20140801",
        "x,20140801,0,0,5,5,0,0,1,0",
        "7,20140231,0,0,5,5,0,0,1,0",
        "",
        " 8 ,20140802,1,0, 3,0,0,0,-2,1,extra",
        "9,2014-08-02,1,0,3,0,0,0,2,1",
        "9,20140802,1,0,１２,0,0,0,2,1",
    ]
    rows = [(i, "f1.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LEDGER_LINES)
