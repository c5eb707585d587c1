"""Near-duplicates among embeddings: vectors of one group with a high cosine are linked.

Spherical k-means on a sample gives centres; each vector belongs to the cell of
its nearest one.  A linked vector may lie just across the border of a cell, so
vectors near a border also visit the cell behind it: of two linked vectors, one is
at most half the link's length from the border between them, which makes the
search exact.  Cells are compared by blocked matrix products, and the links are
counted there; no pair becomes a row.  Vectors that surround a centre closely are
all linked to each other and need no comparison, however many they are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.llm.components import connected_components
from fundflow.llm.vectors import is_finite, stacked, unit_rows
from fundflow.llm.words import unit_hash
from fundflow.operators.joins import broadcast_if_small

#: Cosine from which on two vectors are linked.
COSINE = 0.93
#: Vectors per cell and group, and those that the centres are learnt from; at least 25 are used per centre.
CELL_ROWS = 4096
SAMPLE_ROWS = 50_000
#: Vectors that are compared in one task.
BLOCK_ROWS = 16_384
#: Slack for rounding: bounds take in slightly more than they must.
_SLACK = 1e-9


def fit_centres(sample: np.ndarray, n: int, cosine: float, rounds: int = 8) -> np.ndarray:
    """At most ``n`` centres of unit vectors; none lies within ``cosine`` of another, so no tight group is split."""
    centres = sample[np.random.default_rng(7).choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1)
        found = length > 1e-6
        centres = sums[found] / length[found, None]
        centres = centres[np.argsort(-np.bincount(nearest, minlength=len(found))[found], kind="stable")]
        close = centres @ centres.T >= cosine
        apart = np.ones(len(centres), bool)
        for i in range(len(centres)):
            if apart[i]:
                apart[i + 1 :] &= ~close[i, i + 1 :]
        centres = centres[apart]
    return centres


def _placed(vectors: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """key, kind, vector, cells and closeness: the cells that each vector is compared in, its own one first.

    ``closeness`` is 2 for a vector of the cell that surrounds its centre so closely
    that all such vectors are linked, 1 for others that can be linked to these, else 0.
    """
    angle = math.acos(min(1.0, cosine))
    core, near = math.cos(angle / 2) + _SLACK, math.cos(min(math.pi, 1.5 * angle)) - _SLACK
    half_link = math.sqrt(2 - 2 * cosine) / 2 + _SLACK
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))

    def place(batches):
        for batch in batches:
            # Vectors of another length than the sampled ones share a cell of their own.
            cells, closeness = [[-1]] * len(batch), [[0]] * len(batch)
            rows = np.flatnonzero(batch["vector"].map(len) == centres.shape[1])
            if len(rows):
                near_to = unit_rows(stacked(batch["vector"].iloc[rows])) @ centres.T
                home = near_to.argmax(axis=1)
                own = near_to[np.arange(len(rows)), home]
                visits = (own[:, None] - near_to) / gap[home] <= half_link
                for i, row in enumerate(rows.tolist()):
                    visited = np.flatnonzero(visits[i])
                    there = np.concatenate([home[i : i + 1], visited[visited != home[i]]])
                    level = (near_to[i, there] >= near).astype(np.int64)
                    level[0] += own[i] >= core
                    cells[row], closeness[row] = there, level
            yield batch.assign(cells=cells, closeness=closeness)

    return vectors.mapInPandas(place, vectors.schema.simpleString()[7:-1].replace(":", " ", len(vectors.columns)) + ", cells array<int>, closeness array<int>")


def _links(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """key, links, joined_to: for each vector of a task its links there, and the smallest key it is connected to."""
    unit = unit_rows(stacked(block["vector"]))
    keys, side, cell = block["key"].to_numpy(), block["side"].to_numpy(), int(block["cell"].iloc[0])
    cells = block["cells"].to_numpy()
    home = np.array([own[0] for own in cells])
    native = home == cell
    across = block["one"].iloc[0] != block["other"].iloc[0] or block["part"].iloc[0] == "core"

    # A pair of a visitor and a native is also met in the visitor's cell if the native goes there; the lower cell counts it.
    origins = np.unique(home)
    owner = np.repeat(np.arange(len(cells)), [len(own) for own in cells])
    flat = np.concatenate(cells)
    place = np.minimum(np.searchsorted(origins, flat), len(origins) - 1)
    goes = np.zeros((len(cells), len(origins)), bool)
    hit = origins[place] == flat
    goes[owner[hit], place[hit]] = True
    origin = np.searchsorted(origins, home)

    links, group = np.zeros(len(block), np.int64), np.arange(len(block))
    step = max(16, 4_000_000 // len(block))
    for start in range(0, len(block), step):
        rows = np.arange(start, min(start + step, len(block)))
        linked = unit[rows] @ unit.T >= cosine
        linked[rows - start, rows] = False
        if across:
            linked &= side[rows, None] != side
        a, b = np.nonzero(linked)
        a += start
        met_twice = np.where(native[a], goes[a, origin[b]] & (cell > home[b]), goes[b, origin[a]] & (cell > home[a]))
        counted = (native[a] & native[b]) | ((native[a] | native[b]) & ~met_twice)
        a, b = a[counted], b[counted]
        links += np.bincount(a, minlength=len(block))
        first = np.flatnonzero(np.diff(a, prepend=-1))
        for row, others in zip(a[first].tolist(), np.split(b, first[1:]), strict=True) if len(a) else []:
            merged = np.unique(group[others])
            if len(merged) > 1 or merged[0] != group[row]:
                group[np.isin(group, np.append(merged, group[row]))] = min(merged[0], group[row])
    smallest = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, keys)
    return pd.DataFrame({"key": keys, "links": links, "joined_to": smallest[group]})[links > 0]


def _in_tasks(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vectors once per comparison they take part in, and the links among those close around a centre.

    A cell is dealt into blocks, and each pair of blocks is one task.  The vectors
    close around a centre only meet those that are near it, not each other.
    """
    met = placed.select("*", F.explode(F.arrays_zip("cells", "closeness")).alias("at")).select(
        "key", "kind", "vector", "cells", F.col("at.cells").alias("cell"), F.col("at.closeness").alias("close")
    )
    sizes = met.groupBy("kind", "cell").agg(
        *[F.ceil(F.count_if(rule) / BLOCK_ROWS).cast("int").alias(name) for name, rule in
          {"core_blocks": F.col("close") == 2, "near_blocks": F.col("close") == 1, "blocks": F.col("close") < 2}.items()],
        F.count_if(F.col("close") == 2).alias("n_core"),
        F.min(F.when(F.col("close") == 2, F.col("key"))).alias("joined_to"),
    )
    sized = met.join(broadcast_if_small(sizes), ["kind", "cell"])

    def dealt(rows: DataFrame, part: str, own: str, others: str, side: str) -> DataFrame:
        """``rows`` in ``own`` blocks, each once for every one of the ``others`` it meets."""
        blocks = rows.where(F.col(others) > 0).withColumn("block", F.pmod(F.hash("key"), own))
        spread = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).withColumn("part", F.lit(part))
        pair = {"all": ("least(block, with)", "greatest(block, with)", "block"), "core": ("block", "with", "-1"), "near": ("with", "block", "-2")}[side]
        return spread.selectExpr("key", "kind", "vector", "cells", "cell", "part", f"{pair[0]} AS one", f"{pair[1]} AS other", f"{pair[2]} AS side")

    tasks = (
        dealt(sized.where("close < 2"), "all", "blocks", "blocks", "all")
        .unionByName(dealt(sized.where("close = 2"), "core", "core_blocks", "near_blocks", "core"))
        .unionByName(dealt(sized.where("close = 1"), "core", "near_blocks", "core_blocks", "near"))
    )
    surrounding = sized.where("close = 2 AND n_core > 1").selectExpr("key", "n_core - 1 AS links", "joined_to")
    return tasks, surrounding


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """id, n_links, component_id, kept for every vector.

    Two vectors are linked when their groups are equal and their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts the other vectors linked to
    one, ``component_id`` is the smallest id that links lead to, its own included, and
    ``kept`` marks one row of each component, one with that id.

    Vectors that are null, zero or empty, hold a null or non-finite component or have
    no group are linked to nothing and kept, as are those of another length.  Rows that
    repeat an id count as different vectors; a null id is the smallest id of a component
    only if it has no other.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "embedding-dedup")
    vector = F.col(vector_col)
    usable = F.col(group_col).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    vectors.select(
        F.monotonically_increasing_id().alias("key"),
        F.col(id_col).alias("id"),
        F.size(vector).alias("length"),
        F.concat(F.size(vector).cast("string"), F.lit(":"), F.col(group_col).cast("string")).alias("kind"),
        F.when(usable, vector).alias("vector"),
    ).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    whole = rows.where("vector is not null").select("key", "kind", "vector", "length")

    largest = whole.groupBy("kind", "length").agg(F.count("*").alias("n"))
    shape = largest.agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.max_by("length", "n").alias("length")).first()
    if not shape.n:
        return rows.selectExpr("id", "0L AS n_links", "id AS component_id", "true AS kept")
    share = min(1.0, SAMPLE_ROWS / shape.n)
    sampled = whole.where(F.col("length") == shape.length).where(unit_hash("key") / 2.0**63 <= share)
    sample = sampled.select("vector").toPandas()["vector"]
    n_cells = min(math.ceil(shape.largest / CELL_ROWS), max(1, len(sample) // 25))
    centres = fit_centres(unit_rows(stacked(sample)), n_cells, cosine) if len(sample) else np.eye(1, shape.length)
    _placed(whole.drop("length"), centres, cosine).write.parquet(f"{folder}/placed")

    tasks, surrounding = _in_tasks(spark.read.parquet(f"{folder}/placed"))
    compared = tasks.groupBy("kind", "cell", "part", "one", "other").applyInPandas(
        lambda block: _links(block, cosine), "key long, links long, joined_to long"
    )
    compared.unionByName(surrounding).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    joined = connected_components(links.select(F.col("key").alias("a"), F.col("joined_to").alias("b")), f"{folder}/components")
    members = joined.select(F.col("node").alias("key"), "root").join(rows.select("key", "id"), "key")
    first = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
    named = members.join(first, "root").select("key", "first")
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    return (
        rows.select("key", "id")
        .join(counted, "key", "left")
        .join(named, "key", "left")
        .select(
            "id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
            F.coalesce(F.col("first.key") == F.col("key"), F.lit(True)).alias("kept"),
        )
    )
