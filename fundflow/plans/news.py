"""Stock-news headline analyses: ticker rankings and headline word counts.

Tokens are the lower-cased runs of ASCII letters, digits and underscore; a
token is kept when it has at least two characters, holds no digit and is not
a stop word.  The normalised stop list is small by nature; it is size-checked
and then carried inside the plan to every task, so filtering tokens needs no
join and no shuffle.  A list too large for that is anti-joined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import weekday_name
from fundflow.functions.text import candidate_words, kept_tokens, strip_blanks
from fundflow.operators.joins import broadcast_if_small
from fundflow.operators.ranking import global_rank, top_k, top_n_per_group

#: Largest stop list carried inside the plan; longer lists are anti-joined.
STOP_LIST_INLINE_LIMIT = 2000

#: The headline columns that word counts tokenise, in row order.
TEXT_FIELDS = ["headline", "published", "stock"]


def normalised_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words: blanks and tabs stripped, lower-cased, empties dropped; unordered."""
    words = stop_words.select(F.lower(strip_blanks("word")).alias("word"))
    return words.filter(F.col("word") != "").distinct()


def stop_word_list(stop_words: DataFrame) -> DataFrame:
    """The normalised stop list in word order."""
    return normalised_stop_words(stop_words).orderBy("word")


def stop_set(stop_words: DataFrame, limit: int = STOP_LIST_INLINE_LIMIT) -> list[str] | None:
    """The normalised stop words as a list, or None when there are more than ``limit``."""
    words = normalised_stop_words(stop_words).limit(limit + 1).collect()
    if len(words) > limit:
        return None
    return [r.word for r in words]


def _filed(headlines: DataFrame) -> DataFrame:
    return headlines.filter(F.col("stock").isNotNull() & (F.col("stock") != ""))


def ticker_mentions(headlines: DataFrame) -> DataFrame:
    """stock, mentions over every row filed under a non-empty ticker, unordered."""
    return _filed(headlines).groupBy("stock").agg(F.count(F.lit(1)).alias("mentions"))


def ticker_mention_rank(headlines: DataFrame) -> DataFrame:
    """Every ticker ranked 1..n by mentions, ties by ticker in code-point order."""
    ranked = global_rank(ticker_mentions(headlines), [F.desc("mentions"), F.asc("stock")])
    return ranked.select("rank", "stock", "mentions").sortWithinPartitions("rank")


def word_rows(
    headlines: DataFrame,
    stop_words: DataFrame,
    fields: list[str],
    keep: list[str] | None = None,
    mark_first: bool = False,
) -> DataFrame:
    """One row per kept token: the ``keep`` columns plus ``field`` and ``word``.

    With ``mark_first``, ``is_first`` is true on one of the rows that a word has in a field.
    """
    keep = keep or []
    per_field = [F.struct(F.lit(f).alias("field"), candidate_words(f).alias("tokens")) for f in fields]
    texts = headlines.select(*keep, F.explode(F.array(*per_field)).alias("_f"))
    if mark_first:
        # In sorted tokens a word is new where it differs from the one before it.
        texts = texts.select(*keep, "_f.field", F.sort_array("_f.tokens").alias("_sorted"))
        tokens = texts.select("*", F.posexplode("_sorted").alias("_pos", "word")).select(
            *keep, "field", "word", (~F.get("_sorted", F.col("_pos") - 1).eqNullSafe(F.col("word"))).alias("is_first")
        )
    else:
        tokens = texts.select(*keep, "_f.field", F.explode("_f.tokens").alias("word"))
    stops = stop_set(stop_words)
    if stops is not None:
        return tokens.filter(~F.col("word").isin(stops))
    return tokens.join(broadcast_if_small(normalised_stop_words(stop_words)), "word", "left_anti")


def headline_token_rows(headlines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """headline_id, field, position (1-based among kept tokens), word."""
    stops = stop_set(stop_words)
    if stops is not None:
        per_field = [F.struct(F.lit(f).alias("field"), kept_tokens(f, stops).alias("tokens")) for f in TEXT_FIELDS]
        return (
            headlines.select("headline_id", F.explode(F.array(*per_field)).alias("_f"))
            .select("headline_id", "_f.field", F.posexplode("_f.tokens").alias("_pos", "word"))
            .select("headline_id", "field", (F.col("_pos") + 1).cast("int").alias("position"), "word")
        )
    # Long stop list: anti-join the candidates, then renumber inside each field of each row.
    rows = headlines.withColumn("_row", F.monotonically_increasing_id())
    per_field = [F.struct(F.lit(f).alias("field"), candidate_words(f).alias("tokens")) for f in TEXT_FIELDS]
    tokens = (
        rows.select("_row", "headline_id", F.explode(F.array(*per_field)).alias("_f"))
        .select("_row", "headline_id", "_f.field", F.posexplode("_f.tokens").alias("_pos", "word"))
        .join(broadcast_if_small(normalised_stop_words(stop_words)), "word", "left_anti")
    )
    w = Window.partitionBy("_row", "field").orderBy("_pos")
    return tokens.select("headline_id", "field", F.row_number().over(w).cast("int").alias("position"), "word")


def word_counts(headlines: DataFrame, stop_words: DataFrame, fields: list[str] = TEXT_FIELDS) -> DataFrame:
    """word, occurrences over every kept token of ``fields``, unordered."""
    return word_rows(headlines, stop_words, fields).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def headline_top_words(headlines: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    top = top_k(word_counts(headlines, stop_words), [F.desc("occurrences"), F.asc("word")], k)
    return top.select("rank", "word", "occurrences").orderBy("rank")


def publish_date(c: str = "published"):
    """The calendar date written in the first ten characters (offset ignored)."""
    return F.try_to_date(F.substring(F.col(c), 1, 10), "yyyy-MM-dd")


def ticker_daily_mentions(headlines: DataFrame) -> DataFrame:
    dated = _filed(headlines).filter(F.col("published").isNotNull()).withColumn("publish_date", publish_date())
    return (
        dated.filter(F.col("publish_date").isNotNull())
        .groupBy("stock", "publish_date")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy("stock", "publish_date")
    )


def ticker_weekday_mentions(headlines: DataFrame) -> DataFrame:
    """stock, weekday, mentions: headline rows per ticker and publication weekday.

    The weekday is that of the written local date, as in the daily counts;
    rows without a ticker or a readable date are left out.
    """
    dated = _filed(headlines).withColumn("publish_date", publish_date()).filter(F.col("publish_date").isNotNull())
    return (
        dated.groupBy("stock", weekday_name("publish_date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy("stock", "weekday")
    )


def ticker_monthly_top(headlines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tickers of each publication month."""
    dated = _filed(headlines).filter(F.col("published").isNotNull()).withColumn("publish_date", publish_date())
    monthly = (
        dated.filter(F.col("publish_date").isNotNull())
        .groupBy(F.trunc("publish_date", "month").alias("month_start"), "stock")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    top = top_n_per_group(monthly, ["month_start"], [F.desc("mentions"), F.asc("stock")], k)
    return top.select("month_start", "rank", "stock", "mentions").orderBy("month_start", "rank")


def ticker_top_words(headlines: DataFrame, stop_words: DataFrame, k: int = 5) -> DataFrame:
    """Each ticker's ``k`` most frequent headline words."""
    counts = (
        word_rows(_filed(headlines), stop_words, ["headline"], keep=["stock"])
        .groupBy("stock", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    top = top_n_per_group(counts, ["stock"], [F.desc("occurrences"), F.asc("word")], k)
    return top.select("stock", "rank", "word", "occurrences").orderBy("stock", "rank")


def repeated_ids(headlines: DataFrame) -> DataFrame:
    """headline_id: the ids that stand on several rows, unordered."""
    rows_per_id = headlines.groupBy("headline_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return rows_per_id.filter(F.col("n_rows") > 1).select("headline_id")


def word_headline_frequency(
    headlines: DataFrame, stop_words: DataFrame, k: int = 100, repeated: DataFrame | None = None
) -> DataFrame:
    """Words in the most distinct headlines (by id), with total occurrences.

    Most ids stand on one row, whose words are counted where they are read.  Only the
    words of ids on several rows are shuffled with their id, to count each id once.
    ``repeated`` holds the ``repeated_ids`` if they have been found before.
    """
    if repeated is None:
        repeated = repeated_ids(headlines)
    repeated = repeated.select("headline_id", F.col("headline_id").alias("repeated_id"))
    marked = headlines.join(broadcast_if_small(repeated), "headline_id", "left")
    words = word_rows(marked, stop_words, ["headline"], keep=["headline_id", "repeated_id"], mark_first=True)
    on_one_row = F.col("headline_id").isNotNull() & F.col("repeated_id").isNull()
    counts = words.groupBy("word").agg(
        (F.count_if(on_one_row & F.col("is_first")) + F.countDistinct("repeated_id")).alias("n_headlines"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    top = top_k(counts, [F.desc("n_headlines"), F.desc("occurrences"), F.asc("word")], k)
    return top.select("rank", "word", "n_headlines", "occurrences").orderBy("rank")


def duplicate_headlines(headlines: DataFrame) -> DataFrame:
    """Headline texts carried by two or more story ids, and their ticker spread.

    Most texts occur once.  A first pass over their hashes finds those that may occur
    under several ids, and only these texts are shuffled.
    """
    texts = headlines.filter(F.col("headline").isNotNull() & (F.col("headline") != ""))
    texts = texts.withColumn("text_hash", F.xxhash64("headline"))
    ids = texts.groupBy("text_hash").agg(F.min("headline_id").alias("first"), F.max("headline_id").alias("last"))
    repeated = broadcast_if_small(ids.filter(F.col("first") < F.col("last")).select("text_hash"))
    stock = F.when(F.col("stock") != "", F.col("stock"))
    return (
        texts.join(repeated, "text_hash", "left_semi")
        .groupBy("headline")
        .agg(F.countDistinct("headline_id").alias("n_ids"), F.countDistinct(stock).alias("n_stocks"))
        .filter(F.col("n_ids") >= 2)
        .orderBy(F.desc("n_ids"), "headline")
    )


def approx_top_words(headlines: DataFrame, stop_words: DataFrame, k: int = 100, max_tracked: int = 10_000) -> DataFrame:
    """Top ``k`` words from a summary that tracks at most ``max_tracked`` words.

    A word in the summary is off by at most 3.5 N / ``max_tracked`` for N kept
    tokens.  Where words are spread so evenly that the summary settles on fewer
    than ``k``, the list is filled up with the most frequent of the others.
    """
    words = word_rows(headlines, stop_words, TEXT_FIELDS)
    summary = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("top"))
    est = summary.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_occurrences")
    )
    listed = est.collect()
    est = words.sparkSession.createDataFrame(listed, est.schema)
    if len(listed) < k:
        others = words.filter(~F.col("word").isin([r.word for r in listed])).groupBy("word")
        counted = others.agg(F.count(F.lit(1)).alias("est_occurrences"))
        est = est.unionByName(counted.orderBy(F.desc("est_occurrences"), "word").limit(k - len(listed)))
    top = top_k(est, [F.desc("est_occurrences"), F.asc("word")], k)
    return top.select("rank", "word", "est_occurrences").orderBy("rank")


# Reference SQL (DuckDB) over views named like the tables.

HEADLINE_STOPS_SQL = r"""
stop AS (
  SELECT DISTINCT lower(regexp_replace(word, '^[ \t]+|[ \t]+$', '', 'g')) AS word FROM stop_words
  WHERE lower(regexp_replace(word, '^[ \t]+|[ \t]+$', '', 'g')) <> '')"""

_STOP_AND_TOKENS = HEADLINE_STOPS_SQL + r""",
stops AS (SELECT list(word) AS ws FROM stop),
kept AS (
  SELECT h.headline_id, h.stock, f.field,
         list_filter(regexp_split_to_array(lower(f.txt), '[^A-Za-z0-9_]+'),
                     lambda w: length(w) >= 2 AND NOT regexp_matches(w, '[0-9]') AND NOT list_contains(s.ws, w)) AS k
  FROM news_headlines h,
       LATERAL (VALUES ('headline', h.headline), ('published', h.published), ('stock', h.stock)) AS f(field, txt),
       stops s
  WHERE f.txt IS NOT NULL)
"""

STOP_WORD_LIST_SQL = "WITH " + _STOP_AND_TOKENS + "SELECT word FROM stop ORDER BY word"

TICKER_MENTION_RANK_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, stock) AS rank, stock, COUNT(*) AS mentions
FROM news_headlines WHERE stock IS NOT NULL AND stock <> ''
GROUP BY stock ORDER BY rank
"""

TICKER_MENTIONS_SQL = """
SELECT stock, COUNT(*) AS mentions FROM news_headlines WHERE stock IS NOT NULL AND stock <> ''
GROUP BY stock ORDER BY stock
"""

HEADLINE_TOP_WORDS_SQL = (
    "WITH " + _STOP_AND_TOKENS
    + """, t AS (SELECT unnest(k) AS word FROM kept)
SELECT ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, word) AS rank, word, COUNT(*) AS occurrences
FROM t GROUP BY word ORDER BY rank LIMIT 100"""
)

HEADLINE_WORD_COUNTS_SQL = (
    "WITH " + _STOP_AND_TOKENS
    + """, t AS (SELECT unnest(k) AS word FROM kept)
SELECT word, COUNT(*) AS occurrences FROM t GROUP BY word ORDER BY occurrences DESC, word"""
)

HEADLINE_TOKEN_ROWS_SQL = (
    "WITH " + _STOP_AND_TOKENS
    + """SELECT headline_id, field, CAST(unnest(generate_series(1, len(k))) AS INTEGER) AS position, unnest(k) AS word
FROM kept WHERE len(k) > 0"""
)

TICKER_DAILY_MENTIONS_SQL = """
SELECT stock, CAST(try_strptime(substr(published, 1, 10), '%Y-%m-%d') AS DATE) AS publish_date, COUNT(*) AS mentions
FROM news_headlines
WHERE stock IS NOT NULL AND stock <> '' AND published IS NOT NULL
  AND try_strptime(substr(published, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

TICKER_WEEKDAY_MENTIONS_SQL = """
SELECT stock, dayname(CAST(try_strptime(substr(published, 1, 10), '%Y-%m-%d') AS DATE)) AS weekday, COUNT(*) AS mentions
FROM news_headlines
WHERE stock IS NOT NULL AND stock <> '' AND try_strptime(substr(published, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

TICKER_MONTHLY_TOP_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', CAST(try_strptime(substr(published, 1, 10), '%Y-%m-%d') AS DATE)) AS DATE) AS month_start,
         stock, COUNT(*) AS mentions
  FROM news_headlines
  WHERE stock IS NOT NULL AND stock <> '' AND published IS NOT NULL
    AND try_strptime(substr(published, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY mentions DESC, stock) AS rank FROM m)
SELECT month_start, rank, stock, mentions FROM r WHERE rank <= 10 ORDER BY month_start, rank
"""

TICKER_TOP_WORDS_SQL = (
    "WITH " + _STOP_AND_TOKENS
    + """, t AS (SELECT stock, unnest(k) AS word FROM kept WHERE field = 'headline' AND stock IS NOT NULL AND stock <> ''),
c AS (SELECT stock, word, COUNT(*) AS occurrences FROM t GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stock ORDER BY occurrences DESC, word) AS rank FROM c)
SELECT stock, rank, word, occurrences FROM r WHERE rank <= 5 ORDER BY stock, rank"""
)

WORD_HEADLINE_FREQUENCY_SQL = (
    "WITH " + _STOP_AND_TOKENS
    + """, t AS (SELECT headline_id, unnest(k) AS word FROM kept WHERE field = 'headline'),
c AS (SELECT word, COUNT(DISTINCT headline_id) AS n_headlines, COUNT(*) AS occurrences FROM t GROUP BY word)
SELECT ROW_NUMBER() OVER (ORDER BY n_headlines DESC, occurrences DESC, word) AS rank, word, n_headlines, occurrences
FROM c ORDER BY rank LIMIT 100"""
)

DUPLICATE_HEADLINES_SQL = """
SELECT headline, COUNT(DISTINCT headline_id) AS n_ids,
       COUNT(DISTINCT CASE WHEN stock <> '' THEN stock END) AS n_stocks
FROM news_headlines WHERE headline IS NOT NULL AND headline <> ''
GROUP BY headline HAVING COUNT(DISTINCT headline_id) >= 2
ORDER BY n_ids DESC, headline
"""
