"""Two-word phrases of the headline feed: pairs of neighbouring words that occur together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.text import is_candidate_word, raw_tokens
from fundflow.operators.joins import broadcast_if_small
from fundflow.operators.ranking import top_k
from fundflow.plans.news import HEADLINE_STOPS_SQL, normalised_stop_words, stop_set


def word_pairs(headlines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """word1, word2, occurrences: neighbours in a headline that are both kept, unordered.

    Words are neighbours only if no other token stands between them, kept or not.
    """
    tokens = headlines.select(raw_tokens("headline").alias("t")).where(F.size("t") > 1)
    neighbours = F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("word1"), F.expr("slice(t, 2, size(t) - 1)").alias("word2"))
    pairs = tokens.select(F.inline(neighbours)).where(is_candidate_word(F.col("word1")) & is_candidate_word(F.col("word2")))
    stops = stop_set(stop_words)
    if stops is not None:
        pairs = pairs.where(~F.col("word1").isin(stops) & ~F.col("word2").isin(stops))
    else:
        listed = broadcast_if_small(normalised_stop_words(stop_words))
        for word in ["word1", "word2"]:
            pairs = pairs.join(listed.withColumnRenamed("word", word), word, "left_anti")
    return pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("occurrences"))


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How far a two-by-two table of counts is from independence (Dunning's G²).

    ``both`` counts the pair, ``first`` and ``second`` all pairs with its first or its
    second word in that place, and ``total`` all pairs.
    """
    rows, columns = [first, total - first], [second, total - second]
    cells = [[both, first - both], [second - both, total - first - second + both]]

    def part(count: Column, row: Column, column: Column) -> Column:
        count = count.cast("double")
        return F.when(count > 0, count * F.log(count * total / row.cast("double") / column)).otherwise(0.0)

    return 2 * sum((part(cells[i][j], rows[i], columns[j]) for i in (0, 1) for j in (0, 1)), F.lit(0.0))


def headline_phrases(pairs: DataFrame, k: int = 100) -> DataFrame:
    """rank, word1, word2, occurrences, score: the ``k`` pairs that are furthest above chance.

    ``pairs`` has the columns of ``word_pairs`` and is read several times, so it should
    be stored.  Only pairs that occur more often than expected compete.
    """
    first = pairs.groupBy("word1").agg(F.sum("occurrences").alias("first"))
    second = pairs.groupBy("word2").agg(F.sum("occurrences").alias("second"))
    total = F.lit(pairs.agg(F.sum("occurrences")).first()[0] or 0)
    # Products of counts outgrow a long on large feeds.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ["occurrences", "first", "second"]}
    common = exact["occurrences"] * total.cast("decimal(19,0)") > exact["first"] * exact["second"]
    score = log_likelihood_ratio(F.col("occurrences"), F.col("first"), F.col("second"), total)
    scored = pairs.join(first, "word1").join(second, "word2").where(common).withColumn("score", F.round(score, 3))
    top = top_k(scored, [F.desc("score"), F.asc("word1"), F.asc("word2")], k)
    return top.select("rank", "word1", "word2", "occurrences", "score").orderBy("rank")


# Reference SQL (DuckDB) over views named like the tables.

HEADLINE_PHRASES_SQL = (
    "WITH " + HEADLINE_STOPS_SQL
    + r""", t AS (SELECT regexp_split_to_array(lower(headline), '[^A-Za-z0-9_]+') AS w FROM news_headlines WHERE headline IS NOT NULL),
p AS (SELECT unnest(w[1:len(w) - 1]) AS word1, unnest(w[2:len(w)]) AS word2 FROM t WHERE len(w) > 1),
k AS (
  SELECT word1, word2 FROM p
  WHERE length(word1) >= 2 AND length(word2) >= 2 AND NOT regexp_matches(word1 || word2, '[0-9]')
    AND word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop)),
c AS (
  SELECT word1, word2, CAST(COUNT(*) AS DOUBLE) AS o,
         SUM(COUNT(*)) OVER (PARTITION BY word1) AS r, SUM(COUNT(*)) OVER (PARTITION BY word2) AS c,
         SUM(COUNT(*)) OVER () AS n
  FROM k GROUP BY 1, 2),
s AS (
  SELECT word1, word2, CAST(o AS BIGINT) AS occurrences,
         round(2 * (o * ln(o * n / r / c)
                    + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / r / (n - c)) ELSE 0 END
                    + CASE WHEN c > o THEN (c - o) * ln((c - o) * n / (n - r) / c) ELSE 0 END
                    + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) * n / (n - r) / (n - c)) ELSE 0 END), 3) AS score
  FROM c WHERE o * n > r * c)
SELECT ROW_NUMBER() OVER (ORDER BY score DESC, word1, word2) AS rank, word1, word2, occurrences, score
FROM s ORDER BY rank LIMIT 100"""
)
