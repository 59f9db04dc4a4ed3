"""Largest inner products by metric trees, against comparing everything with everything."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.llm import metric_tree

SCHEMA = "vec_id bigint, embedding array<float>, score int, region string"


def plain_search(rows, every, k):
    def whole(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(256 * float(np.float32(x))) for x in v]

    known = [(n, i, whole(v)) for n, (i, v) in enumerate(rows) if i is not None and whole(v) is not None]
    out = []
    for n, i, v in known:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, j, w in known if m != n)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def search(spark, rows, every, k):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    return sorted(map(tuple, metric_tree.largest_products(df, F.col("vec_id") % every == 0, k).collect()))


def made_vectors(n, seed):
    """Vectors in clusters of uneven size and length, with copies."""
    rnd = random.Random(seed)
    middles = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [rnd.choice([0.5, 1, 3]) * (x + rnd.gauss(0, 0.1)) for x in middles[min(8, int(rnd.expovariate(0.7)))]]) for i in range(n)]
    return [(i, rows[1][1] if rnd.random() < 0.3 else v) for i, v in rows]


@pytest.mark.parametrize("numbers", [1 << 22, 300])
def test_equals_comparing_all(spark, monkeypatch, numbers):
    monkeypatch.setattr(metric_tree, "TREE_NUMBERS", numbers)
    monkeypatch.setattr(metric_tree, "REGIONS", 6)
    odd = [(1000, None), (1005, [1.0, None]), (1010, [float("nan")]), (1015, [float("inf")] * 8), (None, [1.0] * 8), (1020, []),
           (1025, [2.0, -1.0]), (1030, [0.0] * 8), (5, [1.0] * 8), (5, [1.0] * 8)]
    rows = made_vectors(400, 3) + odd
    assert search(spark, rows, 5, 4) == plain_search(rows, 5, 4)


def test_small_and_empty_tables(spark):
    assert search(spark, [], 1, 3) == [] and search(spark, [(1, [1.0])], 1, 3) == []
    rows = [(1, [1.0, 2.0]), (2, [-1.0, 0.0]), (3, [3e20, 3e20])]
    assert search(spark, rows[:2], 1, 3) == plain_search(rows[:2], 1, 3)
    assert search(spark, rows, 1, 3)[0] == (1, 1, 3, (1 << 63) - 1)


def test_a_tree_reads_few_pages_of_clustered_vectors(monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 256)
    rnd = np.random.default_rng(1)
    middles = rnd.normal(0, 1000, (40, 16))
    vectors = np.rint(middles[rnd.integers(0, 40, 20_000)] + rnd.normal(0, 10, (20_000, 16))).astype(np.int64)
    tree = metric_tree.MetricTree(vectors, np.arange(20_000), np.arange(20_000))
    compared = []
    products = metric_tree.MetricTree.products
    monkeypatch.setattr(metric_tree.MetricTree, "products",
                        lambda self, q, length, rows: compared.append(len(self.ids[rows])) or products(self, q, length, rows))
    for row in range(0, 20_000, 1000):
        found = tree.search(vectors[row], row, 5, -np.inf)
        scores = vectors @ vectors[row]
        scores[row] = -(1 << 62)
        assert [(-s, i) for s, i in found] == [(scores[i], i) for i in np.lexsort((np.arange(20_000), -scores))[:5]]
    assert sum(compared) < 0.2 * 20 * 20_000
