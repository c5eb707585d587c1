"""N-gram Jaccard join: links documents whose sets of word n-grams are similar.

Texts are sketched with MinHash; the hashes fall into bands, and texts that
agree in a whole band become candidates.  Candidates are gathered into groups,
and within a group every pair is verified on the full n-gram sets.  Large groups
are first taken apart by their rarest n-grams, of which similar texts share one,
so that pages from one template do not stay together.  Pairs never
become rows: a task compares a block of texts with another as a whole and
returns one row per text, with its links counted and the text it is joined to.
Equal texts are represented by one of them throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm.components import connected_components
from fundflow.llm.words import HashedWords, in_chunks, run_hashes

#: Words per n-gram; a shorter text is one n-gram.
WIDTH = 5
#: Jaccard similarity from which on two texts are linked.
SIMILARITY = 0.8
#: MinHash rows per band, and the share of pairs at exactly ``SIMILARITY`` that must share a band.
BAND_ROWS = 5
RECALL = 0.9999
#: Size of a block that is compared as a whole: texts, and words in them.
BLOCK_TEXTS = 512
BLOCK_WORDS = 2_000_000
#: Bits of the table that tells texts without a candidate before they are shuffled: 4096 rows of 4 KB.
MARK_BITS = 27

#: Counters that tell rare n-grams from common ones; n-grams with the same last bits share one.
RARITY_COUNTERS = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands needed so that a pair of that similarity shares one with probability ``recall``."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_hashes(texts: list[str | None], width: int) -> list[np.ndarray]:
    """For each text the distinct hashes of its word n-grams; a text of fewer words is one n-gram."""
    words = HashedWords(texts)
    hashes = words.hashes()
    grams = run_hashes(hashes, width)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        out.append(np.unique(grams[low : high - width + 1] if high - low >= width else run_hashes(hashes[low:high], high - low)[: high - low]))
    return out


def sketch_bands(text: Column, width: int, rows: int, bands: int) -> Column:
    """One hash per band of the text's MinHash signature; none for a text without words."""

    @F.pandas_udf("array<long>")
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        random = np.random.default_rng(20)
        factors = random.integers(0, 1 << 31, rows * bands, np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 1 << 32, rows * bands, np.uint32)
        weights = random.integers(0, 1 << 63, (bands, rows), np.uint64) | np.uint64(1)
        numbers = np.arange(bands, dtype=np.uint64) << np.uint64(56)
        room = np.empty((4096, rows * bands), np.uint32)

        def of(grams: np.ndarray) -> np.ndarray:
            hashes = (grams >> np.uint64(32)).astype(np.uint32)
            if not len(hashes):
                return np.empty(0, np.int64)
            least = np.full(rows * bands, 0xFFFFFFFF, np.uint32)
            for start in range(0, len(hashes), len(room)):
                part = hashes[start : start + len(room), None]
                mixed = np.multiply(part, factors, out=room[: len(part)])
                mixed += shifts
                np.minimum(least, mixed.min(axis=0), out=least)
            joined = (least.reshape(bands, rows).astype(np.uint64) * weights).sum(axis=1) * _FACTOR
            return ((joined >> np.uint64(8)) | numbers).view(np.int64)

        for batch in texts:
            yield pd.Series([of(grams) for chunk in in_chunks(batch) for grams in ngram_hashes(chunk, width)])

    return sketch(text)


def _similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have at least that Jaccard similarity, as a matrix."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    used = np.bincount(column, minlength=len(values)) > 1
    column = np.where(used, np.cumsum(used) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)))
    step = max(64, 4_000_000 // len(sets))
    for start in range(0, int(used.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(sets), min(step, int(used.sum()) - start)), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held[: len(left)] @ held[len(left) :].T
    sizes = np.array([len(s) for s in sets])
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= similarity * union - 1e-9


def _probably_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key``, a 64-bit hash, is among ``keys``, and a few others.

    The first bits of a hash are its place in a bitmap of fixed size, which every
    task gets; the more keys there are, the more other rows stay.
    """
    place = F.shiftrightunsigned(key, 64 - MARK_BITS)
    part, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit(32767))
    marks = keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.withColumn("part", part).join(F.broadcast(marks), "part").where(marked).select(*rows.columns)


def rarest_ngrams(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """key, gram: for each text its rarest n-grams, as many as needed for similar texts to share one.

    A text of m n-grams has at least ``similarity`` * m in common with any similar one,
    so leaving out that many but one, the most common ones, cannot lose a pair.  That
    holds for any order that is the same for all texts, also if rarity is only estimated.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(RARITY_COUNTERS, np.int64)
        for batch in batches:
            for chunk in in_chunks(batch["text"]):
                for grams in ngram_hashes(chunk, width):
                    np.add.at(seen, (grams % np.uint64(RARITY_COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"counter": used, "n": seen[used]})

    counts = texts.select("text").mapInPandas(counted, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(RARITY_COUNTERS, np.int64)
    frequency[counts["counter"]] = counts["n"]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [grams for chunk in in_chunks(batch["text"]) for grams in ngram_hashes(chunk, width)]
            kept = []
            for grams in sets:
                order = np.lexsort((grams, frequency[(grams % np.uint64(RARITY_COUNTERS)).astype(np.int64)]))
                kept.append(grams[order[: len(grams) - math.ceil(similarity * len(grams) - 1e-9) + 1]].view(np.int64))
            yield pd.DataFrame({"key": batch["key"].to_numpy().repeat([len(own) for own in kept]), "gram": np.concatenate(kept)})

    return texts.select("key", "text").mapInPandas(rarest, "key long, gram long")


def _grouped_by_rare_ngrams(members: DataFrame, large: DataFrame, width: int, similarity: float, folder: str) -> DataFrame:
    """``members`` with new groups in place of the ``large`` ones; texts that share no rare n-gram with another go."""
    apart = members.join(large, "root", "left_semi")
    rarest_ngrams(apart.select(F.col("node").alias("key"), "text"), width, similarity).write.parquet(f"{folder}/rare")
    rare = members.sparkSession.read.parquet(f"{folder}/rare")
    leaders = rare.groupBy("gram").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = rare.join(leaders, "gram").select(F.col("key").alias("a"), "b")
    groups = connected_components(shared, f"{folder}/rare-groups")
    return members.join(large, "root", "left_anti").unionByName(apart.drop("root").join(groups, "node"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """root, blocks: the blocks that each group is compared in."""
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("chars") / (6 * BLOCK_WORDS)))
    return sizes.select("root", blocks.cast("int").alias("blocks"))


def _links(block: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """For the texts of two blocks (or one, with itself) the documents linked to each, and its smallest connected text."""
    sets = [grams for chunk in in_chunks(block["text"]) for grams in ngram_hashes(chunk, width)]
    side, one, other = block["side"].to_numpy(), block["one"].iloc[0], block["other"].iloc[0]
    if one == other:
        linked = _similar(sets, sets, similarity)
        np.fill_diagonal(linked, False)
    else:
        # One of the two is empty where no text fell into that block.
        first, second = np.flatnonzero(side == one), np.flatnonzero(side == other)
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[np.ix_(first, second)] = _similar([sets[i] for i in first], [sets[i] for i in second], similarity)
        linked |= linked.T
    keys = block["key"].to_numpy()
    lowest = keys.copy()
    a, b = np.nonzero(linked)
    while len(a):
        new = lowest.copy()
        np.minimum.at(new, a, lowest[b])
        if (new == lowest).all():
            break
        lowest = new
    return pd.DataFrame({"key": keys, "links": linked @ block["copies"].to_numpy(), "joined_to": lowest})


def _verified(candidates: DataFrame, width: int, similarity: float) -> DataFrame:
    """key, links, joined_to for every candidate and pair of blocks it takes part in."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = ["root", "one", "other"]
        kept: list[pd.DataFrame] = []
        for batch in batches:
            number = (batch[place] != batch[place].shift()).any(axis=1).cumsum().to_numpy()
            ends = np.append(np.flatnonzero(np.diff(number)) + 1, len(batch))
            start = 0
            done = []
            for end in ends:
                part = batch.iloc[start:end]
                start = end
                if kept and (kept[-1][place].iloc[-1] != part[place].iloc[0]).any():
                    done.append(_links(pd.concat(kept), width, similarity))
                    kept = []
                kept.append(part)
            if done:
                yield pd.concat(done)
        if kept:
            yield _links(pd.concat(kept), width, similarity)

    placed = candidates.repartition("root", "one", "other").sortWithinPartitions("root", "one", "other")
    return placed.mapInPandas(compare, "key long, links long, joined_to long")


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WIDTH,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """id, key, class_id, keeper, n_links for every document.

    Documents are linked when the Jaccard similarity of their word n-grams, with
    A-Z lower-cased, is at least ``similarity``; ``n_links`` counts the other
    documents linked to one, and ``class_id`` is the smallest id among those it is
    connected to by links.  ``keeper`` marks one document of each class, the one of
    the smallest id.  ``key`` is the hash of the text.  Texts without words, null
    ones included, are linked to nothing: each is its own class and keeper.
    Null ids sort first, so a class with one has a null ``class_id``.  Rows that
    repeat id and text are links of each other and equally marked as keepers.
    """
    folder = fresh_dir(docs.sparkSession, "ngram-join")
    spark = docs.sparkSession
    text = F.col(text_col)
    bands = band_count(similarity, BAND_ROWS, recall)
    docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), sketch_bands(text, width, BAND_ROWS, bands).alias("bands")
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    named = sketches.where(F.size("bands") > 0)
    texts = named.groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "key")).alias("first"), F.first("bands").alias("bands")
    )

    # Texts that share a band are connected to the smallest of them.
    hashed = texts.select("key", F.explode("bands").alias("band"))
    leaders = hashed.groupBy("band").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = hashed.join(leaders, "band").select(F.col("key").alias("a"), F.col("leader").alias("b"))
    groups = connected_components(shared, f"{folder}/candidates")

    # Every pair of a group's blocks is compared in one place.
    members = (
        _probably_in(docs.select(F.xxhash64(text).alias("node"), text.alias("text")), groups.select("node"), "node")
        .join(groups, "node")
        .dropDuplicates(["node"])
        .join(texts.select(F.col("key").alias("node"), "copies"), "node")
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    large = _in_blocks(members).where("blocks > 1").select("root")
    if not large.isEmpty():
        _grouped_by_rare_ngrams(members, large, width, similarity, folder).write.parquet(f"{folder}/regrouped")
        members = spark.read.parquet(f"{folder}/regrouped")
    split = _in_blocks(members)
    placed = members.join(split, "root").withColumn("side", F.pmod(F.hash("node"), "blocks"))
    candidates = placed.select(
        "root", "side", F.col("node").alias("key"), "copies", "text", F.explode(F.expr("sequence(0, blocks - 1)")).alias("with")
    ).select("root", F.least("side", "with").alias("one"), F.greatest("side", "with").alias("other"), "side", "key", "copies", "text")
    _verified(candidates, width, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = connected_components(links.select(F.col("key").alias("a"), F.col("joined_to").alias("b")), f"{folder}/classes")

    # Texts without a link are their own class.
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    classed = (
        texts.drop("bands")
        .join(counted, "key", "left")
        .join(joined.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "key").alias("root"))
    )
    lowest = classed.groupBy("root").agg(F.min("first").alias("kept"))
    labels = classed.join(lowest, "root").select("key", "kept", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    found = named.select("id", "key").join(labels, "key")
    return found.select(
        "id",
        "key",
        F.col("kept.id").alias("class_id"),
        F.struct("id", "key").eqNullSafe(F.col("kept")).alias("keeper"),
        "n_links",
    ).unionByName(
        sketches.where(F.size("bands") == 0).select(
            "id", "key", F.col("id").alias("class_id"), F.lit(True).alias("keeper"), F.lit(0).cast("long").alias("n_links")
        )
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of similar texts; texts without words stay.

    Of rows that repeat id and text, one stays.
    """
    keepers = similar_texts(docs, id_col, text_col, **options).where("keeper").select("id", "key").distinct()
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("key")
    ).alias("d")
    same = (F.col("d.key") == F.col("k.key")) & F.col("d.id").eqNullSafe(F.col("k.id"))
    return keyed.join(keepers.alias("k"), same, "left_semi").dropDuplicates(["key", "id"]).select("row.*")
