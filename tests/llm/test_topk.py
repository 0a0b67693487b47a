import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendgrid.llm import topk


def by_comparing_all(vectors, ids, k):
    out = []
    for q in ids:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("spread", [2, 300])
def test_equals_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    rng = random.Random(spread)
    vectors = {i: [round(rng.gauss(0, spread)) for _ in range(12)] for i in range(600)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = sorted(map(tuple, topk.nearest(rows, rows.where("vec_id % 10 = 0"), 7).collect()))
    assert got == by_comparing_all(vectors, range(0, 600, 10), 7)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [1.0, None]), (2, None), (3, [nan, 1.0]), (4, [1.0, inf]), (5, [0.25, 0.0]), (5, [0.25, 0.0]), (None, [1.0, 1.0]), (6, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    vectors = table.select("vec_id", topk.whole_components("embedding").alias("vector"))
    got = sorted(map(tuple, topk.nearest(vectors, vectors.where("vec_id IN (0, 1, 2)"), 10).collect()))
    assert got == [(0, 1, 6, 512 * 512), (0, 2, 5, 512 * 256), (0, 3, 5, 512 * 256)]
    assert topk.nearest(vectors.limit(0), vectors).count() == 0
