"""Hard negatives: for an anchor and a vector of its own label, the vectors of other labels that score almost as high.

Scores are inner products of integer components, so that they are exact.  The
vectors are dealt into groups; a task packs its group into an R-tree by the
sort-tile-recursive method and searches it for a block of anchors at once.  The
box of a node bounds every anchor's inner product with all vectors below it.  A
queue opens the most promising node first, and nodes that can't hold a result any
more are never opened.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import fresh_dir, shuffle_partitions
from fundflow.llm.vectors import is_finite, stacked
from fundflow.operators.ranking import top_n_per_group

#: Components are multiplied by this and rounded down before scoring.
SCALE = 256
#: Anchors that a task searches for, and the least and most vectors in its tree.
BLOCK_ANCHORS = 4096
GROUP_ROWS = (8192, 65_536)
#: Vectors per leaf and children per inner node.
LEAF_ROWS = 256
FANOUT = 8


@dataclass
class Node:
    """A box around some vectors: ``children`` are nodes, or for a leaf the numbers of its vectors."""

    low: np.ndarray
    high: np.ndarray
    children: list[Node] | np.ndarray


def _tiles(points: np.ndarray, rows: np.ndarray, axes: list[int], size: int) -> list[np.ndarray]:
    """Sort-tile-recursive: cut the rows into slabs along the first axis, and each slab along the next ones."""
    leaves = math.ceil(len(rows) / size)
    if leaves <= 1:
        return [rows]
    rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
    slabs = leaves if len(axes) == 1 else math.ceil(leaves ** (1 / len(axes)))
    width = math.ceil(leaves / slabs) * size
    cut = [rows[i : i + width] for i in range(0, len(rows), width)]
    return cut if len(axes) == 1 else [tile for slab in cut for tile in _tiles(points, slab, axes[1:], size)]


def pack(points: np.ndarray) -> Node:
    """An R-tree over the points, tiled along the axes in which they are spread most."""
    axes = np.argsort(-points.var(axis=0), kind="stable")[:3].tolist()
    nodes = [Node(points[tile].min(axis=0), points[tile].max(axis=0), tile) for tile in _tiles(points, np.arange(len(points)), axes, LEAF_ROWS)]
    while len(nodes) > 1:
        families = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        nodes = [Node(np.min([n.low for n in f], axis=0), np.max([n.high for n in f], axis=0), f) for f in families]
    return nodes[0]


@dataclass
class Wanted:
    """Searches: each has an anchor (its place in the block), a window of scores and a wanted relation of labels."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


def search(
    points: np.ndarray, keys: np.ndarray, ids: np.ndarray, labels: np.ndarray,
    anchors: np.ndarray, anchor_keys: np.ndarray, anchor_labels: np.ndarray, wanted: Wanted,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, row, score) of the best rows of each search: highest score first, ties by id, then key."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    # A search needs at least this score: the window's end, or its last result once it has enough.
    least = wanted.low.astype(float)

    def open_searches(node: Node, among: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The searches that the node can still serve, with its highest score for each."""
        who = wanted.anchor[among]
        highest = up[who] @ node.high + down[who] @ node.low
        lowest = up[who] @ node.low + down[who] @ node.high
        useful = (highest >= least[among]) & (lowest <= wanted.high[among])
        return float(highest[useful].max(initial=-np.inf)), among[useful], highest[useful]

    queue, entered = [], 0
    waiting = [(pack(points), np.arange(len(wanted.anchor)))]
    while waiting or queue:
        for node, among in waiting:
            best, useful, highest = open_searches(node, among)
            if len(useful):
                heapq.heappush(queue, (-best, entered, node, useful, highest))
                entered += 1
        waiting = []
        if not queue:
            break
        _, _, node, among, highest = heapq.heappop(queue)
        among = among[highest >= least[among]]
        if not len(among):
            continue
        if isinstance(node.children, list):
            waiting = [(child, among) for child in node.children]
            continue
        rows = node.children
        who, place = np.unique(wanted.anchor[among], return_inverse=True)
        score = (anchors[who] @ points[rows].T)[place]
        fits = (score >= least[among, None]) & (score <= wanted.high[among, None])
        a, b = np.nonzero(fits)
        right = (anchor_labels[wanted.anchor[among[a]]] == labels[rows[b]]) == wanted.same_label
        a, b = a[right], b[right]
        other = keys[rows[b]] != anchor_keys[wanted.anchor[among[a]]]
        a, b = a[other], b[other]
        if len(a):
            number, row, value = (np.concatenate(pair) for pair in zip(found, (among[a], rows[b], score[a, b])))
            order = np.lexsort((keys[row], ids[row], -value, number))
            number, row, value = number[order], row[order], value[order]
            first = np.searchsorted(number, number)
            rank = np.arange(len(number)) - first
            last = rank == wanted.count - 1
            least[number[last]] = value[last]
            found = tuple(column[rank < wanted.count] for column in (number, row, value))
    return found


def _searched(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, n_rows: int, n_anchors: int) -> DataFrame:
    """anchor, positive, row, id, score: the best ``count`` rows for every anchor and window of scores in ``windows``."""
    blocks = math.ceil(n_anchors / BLOCK_ANCHORS)
    least, most = GROUP_ROWS
    groups = math.ceil(n_rows / min(most, max(least, n_rows * blocks // shuffle_partitions(rows.sparkSession))))
    every = {"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))}
    length = F.size("vector").alias("length")
    there = rows.select("key", "id", "label", "vector", length, F.pmod(F.hash("key"), F.lit(groups)).alias("group"), every["block"].alias("block"))
    looking = anchors.select("key", "label", "vector", "windows", length, F.pmod(F.hash("key"), F.lit(blocks)).alias("block"), every["group"].alias("group"))

    def best(looking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor", "positive", "row", "id", "score"]
        if not len(looking) or not len(there):
            return pd.DataFrame(columns=columns)
        windows = [(i, w["positive"], w["low"], w["high"]) for i, own in enumerate(looking["windows"]) for w in own]
        anchor, positive, low, high = (np.array(column) for column in zip(*windows))
        keys, anchor_keys = there["key"].to_numpy(), looking["key"].to_numpy()
        labels = pd.factorize(pd.concat([there["label"], looking["label"]]))[0]
        number, row, score = search(
            np.floor(stacked(there["vector"]) * SCALE), keys, there["id"].to_numpy(), labels[: len(there)],
            np.floor(stacked(looking["vector"]) * SCALE), anchor_keys, labels[len(there) :], Wanted(anchor, low, high, same_label, count),
        )
        values = [anchor_keys[anchor[number]], positive[number], keys[row], there["id"].to_numpy()[row], score.astype(np.int64)]
        return pd.DataFrame(dict(zip(columns, values)))

    place = ["length", "block", "group"]
    partial = looking.groupBy(*place).cogroup(there.groupBy(*place)).applyInPandas(
        best, "anchor long, positive long, row long, id long, score long"
    )
    return top_n_per_group(partial, ["anchor", "positive"], [F.desc("score"), F.asc("id"), F.asc("row")], count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_positives: int = 5,
    n_negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    The score of two vectors is the inner product of their components, each
    multiplied by ``SCALE`` and rounded down.  An anchor, a row for which ``is_anchor``
    holds, has as positives the ``n_positives`` other rows of its label that score
    highest.  For each of them, the result holds the ``n_negatives`` best rows of other
    labels whose score is between ``least_percent`` percent of the positive's and the
    positive's own; ties go to the smaller id.

    Rows with a null id or label and vectors that are null or empty or hold a null or
    non-finite component take no part; vectors of different lengths are not compared.
    Rows that repeat an id count as different rows.  Scores are exact below 2^53.
    """
    folder = fresh_dir(vectors.sparkSession, "hard-negatives")
    vector = F.col(vector_col)
    taking_part = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(vector)
    vectors.where(taking_part).select(
        F.monotonically_increasing_id().alias("key"),
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).write.parquet(f"{folder}/rows")
    rows = vectors.sparkSession.read.parquet(f"{folder}/rows")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    size = max(1, n_rows), max(1, n_anchors)

    # Read anew, so that the two sides of a search have columns of their own.
    anchors = vectors.sparkSession.read.parquet(f"{folder}/rows").where("is_anchor")
    any_score = F.expr("array(named_struct('positive', -1L, 'low', -9e18D, 'high', 9e18D))")
    _searched(rows, anchors.withColumn("windows", any_score), True, n_positives, *size).write.parquet(f"{folder}/positives")
    positives = vectors.sparkSession.read.parquet(f"{folder}/positives").selectExpr(
        "anchor AS key", "row AS positive", "id AS positive_id", "score AS positive_score"
    )
    # The least whole score that reaches the percentage.
    window = F.struct(
        "positive",
        F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"),
    )
    windows = positives.groupBy("key").agg(F.collect_list(window).alias("windows"))
    negatives = _searched(rows, anchors.join(windows, "key"), False, n_negatives, *size)
    return (
        negatives.withColumnRenamed("anchor", "key")
        .join(positives, ["key", "positive"])
        .join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
        .select(
            "anchor_id",
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
