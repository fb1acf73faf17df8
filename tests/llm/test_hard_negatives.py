"""Mined negatives equal those of a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrail.llm import hard_negatives as hn

SCHEMA = "id bigint, label int, vector array<float>"


def expected(rows, is_anchor, window=(50, 95)):
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows]
    out = []
    for a, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fitting[:3])]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("spread,tree_rows,block", [(1.0, 4096, 50_000), (0.05, 4096, 5), (0.05, 70, 50_000), (0.0, 4096, 50_000)])
def test_equals_full_comparison(spark, monkeypatch, spread, tree_rows, block):
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", block)
    monkeypatch.setattr(hn, "LEAF_ROWS", 8)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 6))
    vectors = np.round(centres[rng.integers(0, 12, 700)] + spread * rng.normal(size=(700, 6)), 2).astype(np.float32)
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 50 == 0)
    assert found(got) == expected(rows, lambda i: i % 50 == 0)


def test_trees_skip_rows_outside_the_window():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.integers(-200, 200, (40, 16)), 100, axis=0) + rng.integers(-2, 3, (4000, 16))
    one = np.zeros((1, 1), np.int64)
    search = hn.Search(np.array([-1]), np.array([0]), vectors[:1], one - (1 << 62), one + (1 << 62), 5, True)
    seen = []
    verify = search._verify
    search._verify = lambda anchors, ids, labels, rows: (seen.extend(ids), verify(anchors, ids, labels, rows))
    search.take(np.arange(4000), np.zeros(4000, np.int64), vectors)
    best = np.sort(vectors @ vectors[0])[::-1][:5]
    assert search.scores[0, 0].tolist() == best.tolist() and len(seen) < 1000


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.7, 0.0]), (3, 2, [0.7, 0.0]), (4, 3, [0.9])]
    bad = [(5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [0.8, None]), (8, 2, [float("nan"), 0.0]), (9, 2, [float("inf"), 0.0]),
           (None, 2, [0.8, 0.0]), (10, 4, [])]
    df = spark.createDataFrame(good + bad, SCHEMA).withColumn("score", F.lit("extra"))
    anchor = F.col("id") == 0
    assert [r[:4] for r in found(hn.hard_negatives(df, anchor))] == [(0, 1, 1, 4), (0, 1, 2, 2), (0, 1, 3, 3)]
    twice = found(hn.hard_negatives(df.union(df), anchor))
    assert [r[:4] for r in twice] == sorted([(0, 1, 1, 4), (0, 1, 2, 4), (0, 1, 3, 2)] * 2)
    huge = spark.createDataFrame([(0, 1, [3e30]), (1, 1, [3e30]), (2, 2, [2e5])], SCHEMA)
    assert found(hn.hard_negatives(huge, anchor)) == []
    assert hn.hard_negatives(df.limit(0), anchor).count() == 0
    assert hn.hard_negatives(df, F.lit(False)).count() == 0
