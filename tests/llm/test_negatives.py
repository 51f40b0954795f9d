"""Hard negatives against a plain search of all pairs, and the limits that boxes give."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import negatives
from sparkwright.llm.negatives import BoxTree, hard_negatives, tile

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, score int"


def plain_negatives(rows, is_anchor, positives=5, wanted=10):
    known = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, *_ in rows}
    out = []
    for a in filter(is_anchor, known):
        score = {i: sum(x * y for x, y in zip(known[a][1], v)) for i, (_, v) in known.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == known[a][0]][:positives]:
            fits = [i for i in order if known[i][0] != known[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(fits[:wanted], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_values,tree_values", [(1 << 19, 1 << 20), (60, 1500)])
def test_matches_a_search_of_all_pairs(spark, monkeypatch, block_values, tree_values):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(negatives, "TREE_VALUES", tree_values)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    vectors = [(centres[i % 6] + rng.normal(size=5) * 0.4).round(1).tolist() for i in range(900)]
    # A third of all rows share one vector, so ties are decided by ids alone.
    rows = [(i, vectors[0] if i % 3 == 0 else v, int(rng.integers(3)), "x", 1) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    rows = [tuple(r) for r in frame.collect()]
    got = hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 50 == 0)


def test_odd_rows(spark):
    good = [(i, [1.0, i / 10], i % 2, None, None) for i in range(8)]
    odd = [(None, [1.0, 1.0], 0, None, None), (20, None, 1, None, None), (21, [1.0, 1.0], None, None, None),
           (22, [1.0, None], 1, None, None), (23, [float("nan"), 1.0], 1, None, None),
           (24, [1.0, float("-inf")], 0, None, None), (3, [1.0, 0.3], 1, None, None)]
    every = F.lit(True)
    got = sorted(map(tuple, hard_negatives(spark.createDataFrame(good + odd, SCHEMA), every).collect()))
    kept = [(i, [float(np.float32(x)) for x in v], label) for i, v, label, *_ in good]
    assert got == plain_negatives(kept, lambda i: True) and got
    short = [(30, [], 0, None, None), (31, [1e30], 0, None, None), (32, [1.0], 1, None, None), (33, [0.5, 1.0], 0, None, None)]
    assert hard_negatives(spark.createDataFrame(short, SCHEMA), every).count() > 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), every).collect() == []


def test_boxes_limit_every_inner_product():
    rng = np.random.default_rng(2)
    points = rng.integers(-50, 50, (700, 4)).astype(float)
    leaves = tile(points, 64)
    assert sorted(np.concatenate(leaves)) == list(range(700)) and max(map(len, leaves)) <= 64
    starts = np.cumsum([0, *map(len, leaves[:-1])])
    tree = BoxTree(points[np.concatenate(leaves)], starts, fanout=3)
    assert len(tree.levels[-1][0]) == 1
    vectors = rng.normal(size=(9, 4))
    least, most = tree.limits(0, slice(None), vectors)
    for i, (a, b) in enumerate(zip(tree.edges, tree.edges[1:])):
        scores = vectors @ tree.points[a:b].T
        assert (least[:, i] <= scores.min(axis=1) + 1e-9).all() and (scores.max(axis=1) <= most[:, i] + 1e-9).all()
