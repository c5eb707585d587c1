"""Near-duplicate embeddings, hard negatives and the prefix trie against brute force, on small made-up tables."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.llm import embedding_dedup, hard_negatives, prefix_trie

#: Columns as in the table of embeddings, with more whose names the operators use themselves.
VECTORS = "vec_id long, embedding array<double>, label int, key int, kind int, cell int, score int, block int"
NAN, INF = float("nan"), float("inf")
ODD = [
    (None, [1.0, 0.0, 0.0, 0.0], 1),
    (900, None, 1),
    (901, [], 1),
    (902, [0.0, 0.0, 0.0, 0.0], 1),
    (903, [1.0, None, 0.0, 0.0], 1),
    (904, [NAN, 0.0, 0.0, 1.0], 1),
    (905, [INF, 0.0, 0.0, 1.0], 1),
    (906, [1.0, 0.0, 0.0, 0.0], None),
    (907, [1.0, 2.0], 1),
    (908, [1e200, 0.0, 0.0, 0.0], 2),
    (909, [1e-200, 0.0, 0.0, 0.0], 2),
]


def vectors(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, 3, 4, 5) for row in rows], VECTORS)


def near_copies(rnd, n_groups, size, spread, labels):
    """Groups of vectors around random centres, and as many single ones."""
    rows = []
    for _ in range(n_groups):
        centre, label = rnd.normal(size=4), int(rnd.integers(labels))
        rows += [((centre + spread * rnd.normal(size=4)).tolist(), label) for _ in range(size)]
        rows += [(rnd.normal(size=4).tolist(), int(rnd.integers(labels))) for _ in range(size)]
    return [(i, vector, label) for i, (vector, label) in enumerate(rows)]


def linked_by_hand(rows, cosine):
    """id -> (links, smallest connected id) by comparing all pairs."""
    unit = {i: (np.array(v) / np.abs(v).max(), label) for i, v, label in rows}
    unit = {i: (v / np.linalg.norm(v), label) for i, (v, label) in unit.items()}
    links = {i: {j for j, (w, m) in unit.items() if j != i and m == label and v @ w >= cosine} for i, (v, label) in unit.items()}
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo = [k for j in todo for k in links[j] if k not in seen and not seen.add(k)]
        out[i] = (len(links[i]), min(seen))
    return out


@pytest.mark.parametrize("cell_rows, block_rows", [(4096, 16_384), (20, 16_384), (20, 15)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rnd = np.random.default_rng(3)
    rows = near_copies(rnd, 6, 25, 0.12, 2) + [(800 + i, [5.0, 1.0, 0.0, 0.001 * i], 0) for i in range(60)]
    expected = linked_by_hand(rows, 0.93) | {i: (0, i) for i, *_ in ODD} | {908: (1, 908), 909: (1, 908)}
    del expected[None]
    lone = [r for r in ODD if r[0] in (908, 909)]
    expected |= {i: v for i, v in linked_by_hand(rows + lone, 0.93).items()}
    got = embedding_dedup.near_duplicates(vectors(spark, rows + ODD[1:])).collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_near_duplicates_with_repeated_and_null_ids(spark):
    same = [1.0, 2.0, 3.0, 4.0]
    rows = [(None, same, 1), (5, same, 1), (5, same, 1), (7, [-1.0, 0.0, 0.0, 0.0], 1)]
    got = sorted(tuple(r) for r in embedding_dedup.near_duplicates(vectors(spark, rows)).fillna(-1).collect())
    assert [r[:3] for r in got] == [(-1, 2, 5), (5, 2, 5), (5, 2, 5), (7, 0, 7)]
    assert sum(r[3] for r in got) == 2
    assert embedding_dedup.near_duplicates(vectors(spark, [])).count() == 0


def test_centres_do_not_split_a_tight_group():
    rnd = np.random.default_rng(4)
    tight = np.array([1.0, 0, 0, 0]) + 0.01 * rnd.normal(size=(400, 4))
    sample = np.concatenate([tight, rnd.normal(size=(200, 4))])
    centres = embedding_dedup.fit_centres(sample / np.linalg.norm(sample, axis=1)[:, None], 30, 0.93)
    assert (centres @ centres.T >= 0.93).sum() == len(centres) > 3
    assert (centres[:, 0] > math.cos(math.acos(0.93) / 2)).sum() == 1


def negatives_by_hand(rows, anchors):
    whole = [(i, np.floor(np.array(v) * 256), label) for i, v, label in rows]
    out = []
    for i, v, label in whole:
        if i not in anchors:
            continue
        ranked = sorted((-int(v @ w), j, m) for j, w, m in whole if j != i)
        for score, positive in [(-s, j) for s, j, m in ranked if m == label][:5]:
            fits = [(-s, j) for s, j, m in ranked if m != label and 80 * score <= -100 * s <= 100 * score][:5]
            out += [(i, positive, rank, j, score, s) for rank, (s, j) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("group_rows, block_anchors", [((8192, 65_536), 4096), ((40, 70), 3)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, group_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    rnd = np.random.default_rng(5)
    rows = near_copies(rnd, 5, 30, 0.3, 3)
    rows += [(i + 500, vector, label) for i, vector, label in rows[:20]]  # Ties.
    anchors = [r[0] for r in rows if r[0] % 20 == 0]
    odd = [r for r in ODD if r[0] != 902 and r[0] not in (908, 909)]
    got = hard_negatives.hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in got) == negatives_by_hand(rows, anchors)
    assert len(got) > 50


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(vectors(spark, []), F.lit(True)).count() == 0


def test_packed_tree_holds_every_row_in_its_box():
    points = np.random.default_rng(6).normal(size=(3000, 5))

    def rows(node):
        if isinstance(node.children, list):
            below = np.concatenate([rows(child) for child in node.children])
        else:
            below = node.children
        assert (points[below] >= node.low).all() and (points[below] <= node.high).all()
        return below

    assert sorted(rows(hard_negatives.pack(points))) == list(range(3000))


def trie_by_hand(conversations):
    """The rows of ``shared_prefixes`` from lists of (id, turns)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    return Counter(
        (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, ids in members.items()
    )


@pytest.mark.parametrize("shard_bytes", [1 << 24, 300, 1])
def test_prefix_trie_matches_brute_force(spark, shard_bytes):
    # Made-up chat turns.
    rnd = random.Random(7)
    texts = ["hi", "hello", "é\U0001f600", "", None, "tell me more " * 40]
    conversations = [
        (i, [(rnd.choice(["user", "assistant", None]), rnd.choice(texts)) for _ in range(rnd.randrange(5))]) for i in range(150)
    ]
    conversations += [(i, [("user", "same"), ("assistant", "answer")]) for i in range(300, 400)]
    conversations += [(500, None), (501, []), (-3, [("user", "long")] * 300), (502, [("user", "long")] * 200), (7, [("a", "b:c")]), (7, [("a:b", "c")])]
    table = spark.createDataFrame(
        [(i, turns, "x", 1) for i, turns in conversations + [(None, [("user", "hi")])]],
        "conv_id long, turns array<struct<role string, text string>>, path string, id int",
    )
    got = prefix_trie.shared_prefixes(table, shard_bytes=shard_bytes)
    assert Counter(tuple(r) for r in got.collect()) == trie_by_hand(conversations)
    assert prefix_trie.shared_prefixes(table.where("false")).count() == 0


def test_double_array_finds_the_paths_it_was_built_from():
    rnd = np.random.default_rng(8)
    paths = sorted({tuple(rnd.integers(0, 40, rnd.integers(0, 6)).tolist()) for _ in range(2000)})
    lengths = np.array([len(path) for path in paths])
    codes = np.array([code for path in paths for code in path])
    starts = np.cumsum(lengths) - lengths
    trie = prefix_trie.DoubleArray(codes, starts, lengths)
    nodes = {path: trie.walk(np.array(path, int))[-1] for path in paths}
    assert len(set(nodes.values())) == len(paths)
    assert sum(map(len, trie.levels)) == len({path[:n] for path in paths for n in range(len(path) + 1)})
    with pytest.raises(KeyError):
        trie.walk(np.array([99]))
