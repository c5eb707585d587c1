"""Export-line classification against a plain restatement of the rules, on random lines."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundflow.plans import ingest
from fundflow.schemas import LEDGER_LINES

# Made-up field values: valid and broken integers, dates and headers.
FIELDS = [
    "", " ", "0", "12", " 7", "7 ", "-3", "-", "--1", "1e3", "12.5", "x", "u12", "１２", "0x1F", "NaN",
    "123456789012345678", "1234567890123456789", "  -0012  ", "20140301", "20140231", "20141301",
    "2014-03-01", " 20140301", "00000101", "user_id", "User_id", "\t5",
    "5\r", "5\n", "5\x85", "5\u2028", "5\u2029", "20140301\r", "20140301\u2028", "user_id\r",
]

INTEGER = re.compile(r" *-?[0-9]{1,18} *")


def by_the_rules(line: str):
    f = line.split(",")
    if f[0] == "user_id":
        return "header", None
    if len(f) < 10:
        return "rejected", "short"
    if not INTEGER.fullmatch(f[0]):
        return "rejected", "bad_user_id"
    try:
        ok = re.fullmatch(r"[0-9]{8}", f[1]) is not None and dt.date(int(f[1][:4]), int(f[1][4:6]), int(f[1][6:]))
    except ValueError:
        ok = False
    if not ok:
        return "rejected", "bad_date"
    if not all(v == "" or INTEGER.fullmatch(v) for v in f[2:10]):
        return "rejected", "bad_amount"
    return "accepted", None


def typed(line: str):
    f = line.split(",")
    return [0 if v == "" else int(v.strip(" ")) for v in f[2:10]]


lines = st.lists(st.sampled_from(FIELDS), min_size=1, max_size=12).map(",".join)
good = st.tuples(
    st.sampled_from(["1", " 42 ", "-7"]),
    st.sampled_from(["20140301", "20000229", "20140831"]),
    st.lists(st.sampled_from(["", "0", " 7", "-3", "123456789012345678"]), min_size=8, max_size=10),
).map(lambda t: ",".join([t[0], t[1], *t[2]]))


@settings(max_examples=4, deadline=None, database=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(lines, good), min_size=50, max_size=200))
def test_classification_matches_rules(spark, texts):
    df = spark.createDataFrame([(i, "f", i + 1, t) for i, t in enumerate(texts)], LEDGER_LINES)
    got = {r.line_id: r for r in ingest.classify_lines(df).collect()}
    for i, t in enumerate(texts):
        kind, reason = by_the_rules(t)
        assert (got[i].kind, got[i].reason) == (kind, reason), t
        if kind == "accepted":
            row = got[i]
            assert [row.balance, row.aux3_amt, row.total_purchase_amt, row.direct_purchase_amt,
                    row.aux6_amt, row.aux7_amt, row.total_redeem_amt, row.alt_outflow_amt] == typed(t), t
            assert row.user_id == int(t.split(",")[0].strip(" "))


def test_a_field_that_ends_in_a_line_break_is_rejected(spark):
    breaks = ["\r", "\n", "\x85", "\u2028", "\u2029"]
    texts = ["1,20140301,1,2,3,4,5,6,7,8" + b for b in breaks] + ["1,20140301,1,2,3,4,5,6,7,8" + b + ",9" for b in breaks]
    df = spark.createDataFrame([(i, "f", i + 1, t) for i, t in enumerate(texts)], LEDGER_LINES)
    assert {(r.kind, r.reason) for r in ingest.classify_lines(df).collect()} == {("rejected", "bad_amount")}
