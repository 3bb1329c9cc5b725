"""Mined negatives against a full sort of all scores, on made-up vectors with ties, copies and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldrev.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, vector string, id string, rank string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y", "z") for i, v, label in rows], ROWS)


def plain_search(rows, scale=256):
    rows = [(i, np.floor(np.float32(v).astype(float) * scale), label) for i, v, label in rows]
    found = set()
    for anchor, q, own in rows:
        if anchor % 10:
            continue
        scores = sorted((-int(q @ v), i, label) for i, v, label in rows if i != anchor)
        for positive, pid, _ in [s for s in scores if s[2] == own][:5]:
            near = [s for s in scores if s[2] != own and -50 * positive <= -100 * s[0] <= -95 * positive]
            found |= {(anchor, pid, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near[:3], 1)}
    return found


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)


@pytest.mark.parametrize("size, spread", [(3, 1.0), (8, 0.1), (3, 300.0)])
def test_equals_a_full_sort(spark, small_trees, size, spread):
    rng = np.random.default_rng(size)
    vectors = np.round(rng.normal(0, spread, (400, size)), 1)
    vectors[100:200] = vectors[100]  # a quarter are copies
    rows = [(int(i), v.tolist(), int(rng.integers(3))) for i, v in zip(rng.permutation(400), vectors)]
    odd = [(1000, None, 1), (1010, [1.0, None, 2.0], 1), (1020, [float("nan")] * 3, 0), (1030, [float("inf")], 0), (1040, [1.0] * size, None), (None, [1.0] * size, 1)]
    df = frame(spark, rows + odd)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    wanted = plain_search(rows)
    assert len(got) == len(wanted) > 50 and {tuple(r) for r in got} == wanted


def test_boxes_are_skipped_without_losing_rows():
    """Two far clusters: most leaves are never read, and what is found stays the same."""
    rng = np.random.default_rng(0)
    vectors = np.concatenate([rng.integers(90, 100, (2000, 2)), rng.integers(-100, -90, (2000, 2))]).astype(np.float32)
    vectors = vectors[hard_negatives.tiling_order(vectors, [0, 1])]
    tree = hard_negatives.build_tree(np.arange(4000), np.zeros(4000, np.int64), vectors)
    every = np.full((1, 1), np.inf)
    anchors = hard_negatives.Anchors(np.array([-1]), np.zeros(1, np.int64), np.float32([[1, 1]]), -every, every, every, every)
    search, read = hard_negatives.Search(anchors, 5, True), []
    read_leaf = search._read_leaf
    search._read_leaf = lambda tree, rows, open_: (read.append(rows), read_leaf(tree, rows, open_))
    search.visit(tree)
    best = np.lexsort((np.arange(4000), -vectors.sum(axis=1)))[:5]
    assert search.ids[0, 0].tolist() == best.tolist() and len(read) <= 8 < len(tree.lows)


def test_odd_tables(spark):
    for rows in ([], [(0, None, 1)], [(0, [1.0, 2.0], 1)], [(0, [], 1), (1, [], 2)]):
        assert hard_negatives.mine_hard_negatives(frame(spark, rows), F.col("vec_id") == 0).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.mine_hard_negatives(frame(spark, [(0, [1e30], 1)]), F.col("vec_id") == 0)
