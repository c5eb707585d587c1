"""URL filter: a weighted vocabulary counted with an Aho-Corasick automaton.

A URL is rejected when it contains one strict term, or when the weights of the
distinct soft terms in it reach a threshold.  A term only counts where no
letter or digit touches it on either side, so ``bet`` is found in ``free-bet.example``
but not in ``alphabet.example``.  Host rules given by the caller take precedence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of which one is enough to reject.
STRICT_TERMS = (
    "adult-video", "bestiality", "camgirl", "camgirls", "casino", "casinos", "escort-service", "escorts", "hentai",
    "malware", "milf", "online-casino", "phishing", "porn", "porno", "pornography", "pornstar", "sex-cam", "sexcam",
    "spam", "torrent-crack", "viagra", "warez", "xxx",
)

#: Terms that are harmless alone; each distinct one adds its weight.
SOFT_TERMS = {
    "adult": 1.0, "ads": 1.0, "bet": 1.0, "bets": 1.0, "betting": 1.0, "bonus": 1.0, "cheap": 1.0, "click": 1.0,
    "crack": 1.0, "dating": 1.0, "deals": 1.0, "escort": 1.0, "farm": 1.0, "free": 1.0, "gambling": 1.0,
    "jackpot": 1.0, "keygen": 1.0, "loan": 1.0, "loans": 1.0, "nude": 1.0, "payday": 1.0, "pharmacy": 1.0,
    "pills": 1.0, "poker": 1.0, "popup": 1.0, "prize": 1.0, "replica": 1.0, "sex": 1.0, "slots": 1.0, "track": 1.0,
    "tracker": 1.0, "win": 1.0, "winner": 1.0,
}

#: Soft weight at which a URL is rejected.
SOFT_LIMIT = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of ``url``, both empty when it is null or has no ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end with
    A-Z lower-cased, the path from there to ``?``, ``#`` or the end.
    """
    text = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule ``host/path-start`` that fits a URL's host or a parent domain of it, else null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def count_terms(url: Column, strict=STRICT_TERMS, soft: Mapping[str, float] = SOFT_TERMS) -> Column:
    """Struct of ``strict_hits`` (distinct strict terms) and ``soft_weight`` (weights of the distinct soft terms)."""
    terms = {t: ("strict", 1.0) for t in strict} | {t: ("soft", w) for t, w in soft.items() if t not in set(strict)}

    @F.pandas_udf("strict_hits int, soft_weight double")
    def count(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        if terms:
            automaton.make_automaton()

        def found(url: str | None) -> tuple[int, float]:
            if not url or not terms:
                return 0, 0.0
            low = url.lower()
            hits = set()
            for end, term in automaton.iter(low):
                start = end + 1 - len(term)
                if not (low[start - 1 : start].isalnum() or low[end + 1 : end + 2].isalnum()):
                    hits.add(term)
            return (
                sum(terms[t][0] == "strict" for t in hits),
                sum(terms[t][1] for t in sorted(hits) if terms[t][0] == "soft"),
            )

        for batch in urls:
            yield pd.DataFrame([found(u) for u in batch], columns=["strict_hits", "soft_weight"])

    return count(url)


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Mapping[str, str] | None = None,
    strict=STRICT_TERMS,
    soft: Mapping[str, float] = SOFT_TERMS,
    soft_limit: float = SOFT_LIMIT,
) -> DataFrame:
    """One row per page with its host, path, deciding rule and verdict.

    ``rules`` maps ``host/path-start`` to ``allow`` or ``block``; the longest
    fitting one decides, other URLs are judged by the vocabulary.  Null and
    empty URLs, and URLs without ``://``, have an empty host and path, fit no
    rule and are judged by the terms they contain (none for a null).  Repeated
    rows each get the same verdict; other columns of ``pages`` are not read.
    """
    rules = dict(rules or {})
    host, path = url_parts(F.col("url"))
    counted = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .select("id", host.alias("host"), path.alias("path"), count_terms(F.col("url"), strict, soft).alias("terms"))
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    )
    ruling = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rejected = (F.col("terms.strict_hits") > 0) | (F.col("terms.soft_weight") >= soft_limit)
    verdict = F.coalesce(ruling, F.when(rejected, "block").otherwise("allow"))
    return counted.select(
        F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "terms.strict_hits", "terms.soft_weight"
    )
