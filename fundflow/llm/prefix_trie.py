"""Prefix trie of conversations: which openings they share, and what storing each opening once would save.

A conversation is a path of turns from a textless root.  Turns are hashed once
and paths sorted, so that every shard of the trie is a stretch of neighbouring
paths, however many conversations begin alike.  A task packs its shard into a
double array and sums up the subtrees.  Only the nodes on the first and the last
path of a shard can reach into other shards; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.config import fresh_dir
from fundflow.operators.joins import broadcast_if_small

#: Bytes per turn of a path: 16 of the hash of role and text, 4 of the text's length.
TURN_BYTES = 20
#: Bytes of paths and ids that a task holds at once.
SHARD_BYTES = 1 << 24

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, parent_key binary, key binary, line long, chars long, ids binary"
)


def path_of(turns: Column) -> Column:
    """The turns (role, text) as bytes that sort like the sequence of turns."""

    def turn_bytes(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        marked = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
        return F.concat(F.md5(marked), F.lpad(F.hex(F.length(text)), 8, "0"))

    return F.coalesce(F.unhex(F.array_join(F.transform(turns, turn_bytes), "")), F.lit(b""))


class DoubleArray:
    """A trie in two arrays: the child of node ``s`` by turn ``c`` is ``t = base[s] + c``, if ``check[t] == s``.

    Node 0 is the root and its own parent; free places have -1 in ``check``.  ``levels`` holds the nodes by depth.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)
        self.levels = [np.zeros(1, np.int64)]
        self._end = self._hole = 1
        n_codes = int(codes.max(initial=0)) + 1
        paths = np.arange(len(starts))
        node = np.zeros(len(starts), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            paths = paths[lengths[paths] > depth]
            arcs, place = np.unique(node[paths] * n_codes + codes[starts[paths] + depth], return_inverse=True)
            children = self._pack(arcs // n_codes, arcs % n_codes)
            node[paths] = children[place]
            self.levels.append(children)

    def _pack(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find free places for the children of each parent and enter them; arcs come sorted by parent."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(first, append=len(parents))
        children = np.empty(len(parents), np.int64)
        for low, n in zip(first[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            own = codes[low : low + n]
            children[low : low + n] = self._fit(own) + own
            self._enter(parents[low : low + n], own, children[low : low + n])
        # An only child fits anywhere: these fill the holes that larger families leave.
        only = first[count == 1]
        holes = self._hole + np.flatnonzero(self.check[self._hole : self._end] == -1)[: len(only)]
        children[only] = np.concatenate([holes, self._end + np.arange(len(only) - len(holes))])
        self._enter(parents[only], codes[only], children[only])
        if len(holes):
            self._hole = int(holes[-1]) + 1
        return children

    def _fit(self, codes: np.ndarray) -> int:
        """The base at which all codes fall on free places: among the first holes, or behind the last node."""
        for hole in (self._hole + np.flatnonzero(self.check[self._hole : self._hole + 64] == -1)).tolist():
            places = hole - codes[0] + codes
            if (self.check[places[places < len(self.check)]] == -1).all():
                return hole - int(codes[0])
        return self._end - int(codes[0])

    def _enter(self, parents: np.ndarray, codes: np.ndarray, children: np.ndarray) -> None:
        self._end = max(self._end, int(children.max(initial=0)) + 1)
        if self._end > len(self.check):
            more = 2 * self._end - len(self.check)
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check[children] = parents
        self.base[parents] = children - codes

    def walk(self, codes: np.ndarray) -> np.ndarray:
        """The nodes on the path of these codes, the root included."""
        nodes = [0]
        for code in codes.tolist():
            child = int(self.base[nodes[-1]]) + code
            if not 0 < child < len(self.check) or self.check[child] != nodes[-1]:
                raise KeyError(f"no child {code} at depth {len(nodes) - 1}")
            nodes.append(child)
        return np.array(nodes)


def _dense(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Numbers 0, 1, ... for the values, given out in that order, so that children of one node get close ones."""
    _, first, number = np.unique(values[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    codes = np.empty(len(values), np.int64)
    codes[order] = rank[number]
    return codes


def _shard_nodes(paths: list[bytes], count: list[int], first_id: list[int], ends: list[bytes | str], shard: int) -> pd.DataFrame:
    """The nodes of sorted, distinct paths, with what this shard knows of them.

    ``ends`` holds a digest of the conversations that end with each path; for the
    first and the last path, which other shards may continue, the ids themselves.
    """
    data = b"".join(paths)
    turns = np.frombuffer(data, f"S{TURN_BYTES}")
    chars = np.frombuffer(data, ">u4").reshape(-1, TURN_BYTES // 4)[:, -1].astype(np.int64)
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(paths)), lengths)
    depth = np.arange(len(turns)) - starts[owner]
    codes = _dense(turns, np.lexsort((owner, depth)))
    trie = DoubleArray(codes, starts, lengths)

    size = len(trie.check)
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    text, last = np.zeros(size, np.int64), np.zeros(len(paths), np.int64)
    count_, id_ = np.array(count), np.array(first_id)
    live = np.arange(len(paths))
    for level in range(len(trie.levels)):
        if level:
            live = live[lengths[live] >= level]
            turn = starts[live] + level - 1
            last[live] = trie.base[last[live]] + codes[turn]
            text[last[live]] = chars[turn]
        np.add.at(members, last[live], count_[live])
        np.minimum.at(smallest, last[live], id_[live])

    lines = [trie.walk(codes[starts[i] : starts[i] + lengths[i]]) for i in sorted({0, len(paths) - 1})]
    shared = np.zeros(size, bool)
    shared[np.concatenate(lines)] = True
    children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    saved = np.where(shared, 0, (members - 1) * text)
    for nodes in reversed(trie.levels[1:]):
        leaves[nodes] += (children[nodes] == 0) & ~shared[nodes]
        parents = trie.check[nodes]
        np.add.at(children, parents, ~shared[nodes])
        np.add.at(leaves, parents, leaves[nodes])
        np.add.at(saved, parents, saved[nodes])

    digest = np.full(size, None, object)
    digest[last[1:-1]] = ends[1:-1]
    level_of = np.zeros(size, np.int64)
    for level, nodes in enumerate(trie.levels):
        level_of[nodes] = level

    # First the nodes of both lines, then all others.
    inner = np.concatenate(trie.levels)
    inner = inner[~shared[inner]]
    nodes = np.concatenate([*lines, inner])
    n_edge = len(nodes) - len(inner)
    out = pd.DataFrame({"conv_id": smallest[nodes], "depth": level_of[nodes], "parent_conv_id": pd.array(smallest[trie.check[nodes]], "Int64")})
    again = np.zeros(len(nodes), bool)
    again[len(lines[0]) : n_edge] = np.isin(nodes[len(lines[0]) : n_edge], lines[0])
    for name, values in {"n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}.items():
        out[name] = np.where(again, 0, values[nodes])
    out["ends_sha256"] = digest[nodes]

    keys: dict[int, bytes] = {}
    for on_line, i in zip(lines, [0, len(paths) - 1]):
        so_far = hashlib.md5()
        for level, node in enumerate(on_line.tolist()):
            so_far.update(paths[i][max(0, level - 1) * TURN_BYTES : level * TURN_BYTES])
            keys[node] = so_far.digest()
    # Of a node on a line this shard may not know the smallest conversation; its children find it by the key.
    above = trie.check[nodes]
    out["parent_key"] = [keys.get(parent) if node else None for node, parent in zip(nodes.tolist(), above.tolist())]
    out.loc[shared[above], "parent_conv_id"] = pd.NA
    out["key"] = [keys[node] for node in nodes[:n_edge].tolist()] + [None] * len(inner)
    line = np.repeat(2 * shard + np.arange(len(lines)), [len(on_line) for on_line in lines])
    out["line"] = pd.array(np.append(line, np.zeros(len(inner), np.int64)), "Int64")
    out["chars"] = text[nodes]
    ids = np.full(len(nodes), None, object)
    ids[np.cumsum([len(on_line) for on_line in lines]) - 1] = [ends[i] for i in sorted({0, len(paths) - 1})]
    out["ids"] = ids
    return out


def _shards(batches: Iterator[pd.DataFrame], shard_bytes: int) -> Iterator[pd.DataFrame]:
    """Cut sorted (path, id) rows into shards of about ``shard_bytes`` and return their nodes."""
    shard = TaskContext.get().partitionId() << 31
    paths, count, first_id, ends, ids = [], [], [], [], []
    size = 0

    def finish() -> pd.DataFrame:
        ends.append(b",".join(ids))
        return _shard_nodes(paths, count, first_id, ends, shard)

    for batch in batches:
        for path, conv_id in zip(batch["path"].tolist(), batch["id"].tolist(), strict=True):
            if paths and size > shard_bytes:
                yield finish()
                shard += 1
                paths, count, first_id, ends, ids, size = [], [], [], [], [], 0
            if not paths or path != paths[-1]:
                if paths:
                    text = b",".join(ids)
                    ends.append(text if len(paths) == 1 else hashlib.sha256(text).hexdigest())
                paths.append(path)
                count.append(0)
                first_id.append(conv_id)
                ids = []
                size += len(path)
            ids.append(b"%d" % conv_id)
            count[-1] += 1
            size += len(ids[-1]) + 1
    if paths:
        yield finish()


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per key over the id lists of its shards, which come in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for next_key, ids in zip(batch["key"].tolist(), batch["ids"].tolist(), strict=True):
            if next_key == key:
                digest.update(b"," + ids)
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256(ids)
        yield pd.DataFrame(done, columns=["key", "joined_ends"])
    if key is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "joined_ends"])


def _merged(shared: DataFrame, folder: str) -> DataFrame:
    """The nodes that lie on the edge of a shard, each with the sums of all shards."""
    nodes = shared.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ["n_convs", "n_children", "n_leaves", "saved_tokens"]],
        F.max("ends_sha256").alias("ends_sha256"),
        F.max("chars").alias("chars"),
        F.min("line").alias("line"),
    )
    nodes.write.parquet(f"{folder}/edge-nodes")
    nodes = shared.sparkSession.read.parquet(f"{folder}/edge-nodes")
    pieces = shared.where("ids is not null").select("key", "line", "ids").repartition("key").sortWithinPartitions("key", "line")
    digests = pieces.mapInPandas(_joined_digests, "key binary, joined_ends string")
    families = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))

    # Each node adds its own value to all above it on one line that leads to it.
    own = nodes.join(families, "key", "left").select(
        "key",
        "line",
        (F.col("n_children") + F.coalesce("more", F.lit(0)) == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("value"),
    )
    upwards = Window.partitionBy("line").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    lines = shared.select("key", "line", "depth").join(own, ["key", "line"], "left")
    added = lines.select("key", F.sum("leaf").over(upwards).alias("leaf"), F.sum("value").over(upwards).alias("value"))
    totals = added.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("value").alias("value"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "key")
        .join(families, "key", "left")
        .join(digests, "key", "left")
        .join(parents, "parent_key", "left")
        .select(
            "key",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            (F.col("n_children") + F.coalesce("more", F.lit(0))).alias("n_children"),
            (F.col("n_leaves") + F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("value", F.lit(0))).alias("saved_tokens"),
            F.coalesce("joined_ends", "ends_sha256").alias("ends_sha256"),
        )
    )


def shared_prefixes(
    conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one included.

    ``turns_col`` is an array of structs with ``role`` and ``text``; a null role or
    text counts as empty, and a null array as a conversation without turns.  Rows
    without an id are left out; rows that repeat an id each count as a conversation.
    A table without conversations has no nodes.

    - ``conv_id``: the smallest id of a conversation that begins so; ``depth``: the
      number of turns; ``parent_conv_id``: ``conv_id`` of the opening one turn shorter.
    - ``n_convs``: conversations that begin so; ``n_children``: openings one turn
      longer; ``n_leaves``: openings at or below this one that nothing continues.
    - ``saved_tokens``: characters of text that need not be stored again below and
      at this node, as every opening is stored once.
    - ``ends_sha256``: SHA-256 of the ascending, comma-joined ids of the conversations
      that consist of just these turns.
    """
    spark = conversations.sparkSession
    folder = fresh_dir(spark, "prefix-trie")
    conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), path_of(F.col(turns_col)).alias("path")
    ).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    sorted_paths = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    sorted_paths.mapInPandas(lambda batches: _shards(batches, shard_bytes), _NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    _merged(nodes.where("key is not null"), folder).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")
    inner = nodes.where("key is null")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = inner.where("parent_key is not null").join(broadcast_if_small(parents), "parent_key")
    return (
        inner.where("parent_key is null")
        .select(*result, ends)
        .unionByName(below.withColumn("parent_conv_id", F.col("above")).select(*result, ends))
        .unionByName(merged.select(*result, ends))
    )
