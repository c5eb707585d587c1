"""Headline tokens against a plain restatement of the rules, on random text."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundflow.plans import news
from fundflow.schemas import NEWS_HEADLINES, STOP_WORDS

# Made-up text pieces: words, digits, punctuation, accents, CJK, emoji and odd case mappings.
PIECES = ["Acme", "beats", "Q3", "the", "THE", "of", "a", "_x", "x_", "__", "52-week", "café", "Zürich", "東京",
          "📈", "$5", "9%", "it's", " ", "  ", "\t", ",", "\"", "K", "K", "İ", "ß", "ŉ", "up", "UP"]
STOPS = [" The", "of\t", "UP", "", "  "]


def expected_counts(rows):
    stop = {w.strip(" \t").lower() for w in STOPS} - {""}
    counts = Counter()
    for text, stock in rows:
        for value in (text, stock):
            if value is None:
                continue
            for tok in re.split(r"[^A-Za-z0-9_]+", value.lower()):
                if len(tok) >= 2 and not re.search(r"[0-9]", tok) and tok not in stop:
                    counts[tok] += 1
    return counts


texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=4, deadline=None, database=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)), min_size=20, max_size=80))
def test_word_counts_match_rules(spark, rows):
    heads = spark.createDataFrame([(i, h, None, s) for i, (h, s) in enumerate(rows)], NEWS_HEADLINES)
    stops = spark.createDataFrame([(w,) for w in STOPS], STOP_WORDS)
    got = {r.word: r.occurrences for r in news.word_counts(heads, stops).collect()}
    assert got == dict(expected_counts(rows))


@pytest.mark.parametrize("small", [True, False])
def test_each_headline_counts_once_per_word(spark, monkeypatch, small):
    """Repeated rows, one id with two texts, words twice in a text, and rows without id or text."""
    if not small:
        # As for more repeated ids than may be broadcast.
        monkeypatch.setattr(news, "broadcast_if_small", lambda df: df)
    # Made-up headlines.
    rows = [
        (1, "Bolt beats bolt, the BOLT"), (2, "Acme beats"), (2, "Acme beats"), (3, "Acme falls"), (3, "Bolt falls, falls"),
        (None, "Acme beats"), (None, "Bolt"), (4, None), (4, "acme"), (5, ""), (6, None),
    ]
    headlines = spark.createDataFrame([(i, text, None, None) for i, text in rows], NEWS_HEADLINES)
    stop_words = spark.createDataFrame([("the",)], STOP_WORDS)
    got = [tuple(r) for r in news.word_headline_frequency(headlines, stop_words).collect()]
    words = [(i, w) for i, text in rows for w in re.findall("[a-z]+", (text or "").lower()) if w != "the"]
    occurrences = Counter(w for _, w in words)
    ids = Counter(w for i, w in set(words) if i is not None)
    ranked = sorted(occurrences, key=lambda w: (-ids[w], -occurrences[w], w))
    assert got == [(rank, w, ids[w], occurrences[w]) for rank, w in enumerate(ranked, 1)]
