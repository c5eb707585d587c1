"""Line dedup: runs of lines that occur earlier in the corpus are deleted.

The corpus is read as sequences of line identities.  As in building a suffix
array by prefix doubling, blocks of 1, 2, 4, ... lines are named after their
first occurrence, each name from the two names of half the length.  Blocks of
one name are the suffixes that share that many leading lines, the intervals
between which a suffix array holds its longest common prefixes; their order is
never needed, so nothing is sorted globally.  A block that occurs once is
dropped, and so is every longer block with it.

A run counts as repeated from ``min_words`` words on.  Every line of such a run
lies in a shortest block of that many words that starts or ends at one of the
run's lines, and two overlapping named blocks identify it.  Where the first
occurrence is elsewhere, the lines are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm.words import SPACE, word_array

#: Words from which on a repeated run of lines is deleted.
MIN_WORDS = 50
#: Names that more than one in this many repeated blocks share are broadcast; there are fewer of them than this.
COMMON_SHARE = 1000


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a table on shared storage, which later steps read instead of computing it again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _named(blocks: DataFrame, key: list[str], folder: str, step: str) -> DataFrame:
    """``name``, the first position, for the blocks whose key occurs more than once.

    Blocks with a common name get it from a broadcast and are then dealt by their
    own position, so that no task receives all copies of a very common line.
    """
    first = blocks.groupBy(*key).agg(F.min("at").alias("name"), F.count("*").alias("n")).where("n > 1")
    first = _written(first, folder, f"names-{step}")
    common = F.col("n") * COMMON_SHARE > (first.agg(F.sum("n")).first()[0] or 0)
    broadcast = F.broadcast(first.where(common).select(*key, F.col("name").alias("common_name")))
    spread = F.when(F.col("common_name").isNull(), F.lit(0)).otherwise(F.xxhash64("at"))
    dealt = blocks.join(broadcast, key, "left").withColumn("spread", spread)
    others = first.where(~common).select(*key, "name", F.lit(0).cast("long").alias("spread"))
    named = dealt.join(others, [*key, "spread"], "left").withColumn("name", F.coalesce("common_name", "name"))
    return named.where("name IS NOT NULL").drop(*key, "common_name", "spread")


def _lines(id_: Column, text: Column, docs: DataFrame) -> DataFrame:
    """at (document and line), words and identity of every line that has a word."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    return (
        docs.select(id_.alias("id"), F.xxhash64(id_, text).alias("doc"), F.explode(numbered).alias("l"))
        .where(F.col("l.line").rlike("[^" + SPACE[1:]))
        .select("id", "doc", "l.line_no", F.size(word_array(F.col("l.line"))).alias("words"), F.md5("l.line").alias("line"))
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """doc, from_line, to_line: the stretches of lines to delete, by document key ``xxhash64(id, text)``."""
    folder = fresh_dir(docs.sparkSession, "line-dedup")
    lines = _lines(F.col(id_col), F.col(text_col), docs)
    in_doc = Window.partitionBy("doc").orderBy("line_no")
    numbered = lines.dropDuplicates(["doc", "line_no"]).withColumn("n", F.row_number().over(in_doc))
    numbered = _written(numbered.withColumn("at", F.struct("id", "doc", "n")), folder, "lines")

    # Names of single lines; neighbouring repeated lines form stretches within which blocks can grow.
    single = _named(numbered.select("at", "line_no", "words", "line"), ["line"], folder, "0")
    order = Window.partitionBy("at.doc").orderBy("at.n")
    single = single.withColumn("stretch", F.col("at.n") - F.row_number().over(order))
    stretch = Window.partitionBy("at.doc", "stretch").orderBy("at.n")
    single = single.withColumn("before", F.sum("words").over(stretch) - F.col("words"))
    single = _written(single, folder, "blocks-0")

    # Shortest blocks of min_words words from each line on, and up to each line.
    place = Window.partitionBy("at.doc", "stretch")
    ahead = place.orderBy("before").rangeBetween(0, min_words - 1)
    back = place.orderBy("upto").rangeBetween(1 - min_words, 0)
    edges = single.withColumn("upto", F.col("before") + F.col("words")).select(
        "at",
        "upto",
        "before",
        F.count("*").over(ahead).alias("n_ahead"),
        F.max("upto").over(ahead).alias("end"),
        F.count("*").over(back).alias("n_back"),
        F.min("before").over(back).alias("begin"),
    )
    forward = F.when(F.col("end") - F.col("before") >= min_words, F.struct(F.col("at.n").alias("n"), F.col("n_ahead").alias("m")))
    backward = F.when(
        F.col("upto") - F.col("begin") >= min_words,
        F.struct((F.col("at.n") - F.col("n_back") + 1).cast("int").alias("n"), F.col("n_back").alias("m")),
    )
    runs = (
        edges.select("at.id", "at.doc", F.explode(F.array_distinct(F.array_compact(F.array(forward, backward)))).alias("run"))
        .select("id", "doc", "run.n", F.col("run.m").cast("int").alias("m"))
        .distinct()
        .withColumn("level", F.length(F.bin("m")).cast("int") - 1)
    )
    runs = _written(runs, folder, "runs")

    # Prefix doubling, as far as the longest of these blocks needs it.
    levels = [single.select(F.lit(0).alias("level"), "at", "name")]
    deepest = runs.agg(F.max("level")).first()[0] or 0
    blocks = single.select("at", "stretch", "name")
    for level in range(1, deepest + 1):
        half = 1 << (level - 1)
        later = Window.partitionBy("at.doc", "stretch").orderBy("at.n").rangeBetween(half, half)
        pairs = blocks.withColumn("second", F.first("name").over(later)).where("second IS NOT NULL")
        pairs = _written(pairs.withColumnRenamed("name", "first"), folder, f"pairs-{level}")
        blocks = _written(_named(pairs, ["first", "second"], folder, str(level)), folder, f"blocks-{level}")
        levels.append(blocks.select(F.lit(level).alias("level"), "at", "name"))
    names = levels[0]
    for more in levels[1:]:
        names = names.unionByName(more)
    names = names.select("level", F.col("at.doc").alias("doc"), F.col("at.n").alias("n"), "name")

    # A run of m lines is identified by the named blocks at its two ends.
    last = names.select("level", "doc", F.col("n").alias("second_n"), F.col("name").alias("second"))
    known = (
        runs.join(names.withColumnRenamed("name", "first"), ["level", "doc", "n"])
        .withColumn("second_n", (F.col("n") + F.col("m") - F.expr("shiftleft(1, level)")).cast("int"))
        .join(last, ["level", "doc", "second_n"])
        .select(F.struct("id", "doc", "n").alias("at"), "m", F.col("m").alias("length"), "first", "second")
    )
    known = _written(known, folder, "known")
    later_copies = _named(known, ["length", "first", "second"], folder, "runs").where("name != at")
    covered = later_copies.select(
        F.col("at.doc").alias("doc"), F.explode(F.expr("sequence(at.n, at.n + m - 1)")).alias("n")
    ).distinct()
    islands = (
        covered.withColumn("island", F.col("n") - F.row_number().over(Window.partitionBy("doc").orderBy("n")))
        .groupBy("doc", "island")
        .agg(F.min("n").alias("n"), F.max("n").alias("to_n"))
    )
    place_of = numbered.select("doc", "n", "line_no")
    return (
        islands.join(place_of.withColumnRenamed("line_no", "from_line"), ["doc", "n"])
        .join(place_of.select("doc", F.col("n").alias("to_n"), F.col("line_no").alias("to_line")), ["doc", "to_n"])
        .select("doc", "from_line", "to_line")
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``row`` (the document's columns), text, n_deleted for every document.

    ``text`` is the document without the runs of lines that occur earlier in the
    corpus, in the order of the ids, nulls first, or earlier in itself; a text
    that is such a run as a whole becomes empty.  Lines without a word neither
    interrupt a run nor count as deleted unless they lie inside one.  Null texts
    stay null.  Rows that repeat both id and text count as one document and all
    get its result.
    """
    stretches = (
        repeated_lines(docs, id_col, text_col, min_words)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("from_line", "to_line")).alias("stretches"))
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("old"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc")
    )
    joined = keyed.join(stretches, "doc", "left")
    kept = F.filter(
        F.split("old", "\n"),
        lambda line, i: ~F.exists("stretches", lambda s: (i >= s["from_line"]) & (i <= s["to_line"])),
    )
    deleted = F.aggregate("stretches", F.lit(0), lambda n, s: n + s["to_line"] - s["from_line"] + 1)
    return joined.select(
        "row",
        F.when(F.col("stretches").isNull(), F.col("old")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(deleted, F.lit(0)).cast("long").alias("n_deleted"),
    )
