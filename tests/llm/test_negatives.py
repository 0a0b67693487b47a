import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendgrid.llm import negatives

SCHEMA = "vec_id long, label long, vector array<long>"


def by_comparing_all(rows, anchors, k=5):
    out = []
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-int(np.dot(np.array(v, dtype=object), vector)), i, other) for i, (other, v) in rows.items() if i != a)
        for positive, p, _ in [r for r in ranked if r[2] == label][:k]:
            window = [(i, -s) for s, i, other in ranked if other != label and -80 * positive <= -100 * s <= -100 * positive][:k]
            out += [(a, p, rank, i, -positive, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [2, 300, 2**25])
def test_equals_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 3)
    rng = random.Random(spread)
    rows = {i: (rng.randrange(3), [round(rng.gauss(spread / 2, spread)) for _ in range(5)]) for i in range(400)}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()], SCHEMA)
    got = sorted(map(tuple, negatives.hard_negatives(table, table.where("vec_id % 9 = 0")).collect()))
    assert got == by_comparing_all(rows, range(0, 400, 9)) and len(got) > 100


def test_odd_rows(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10, 5]), (1, 1, [10, 5]), (2, 2, [9]), (3, 2, [8, 7]), (4, 2, [7, 0]), (5, None, [9, 0]), (6, 2, None), (None, 2, [9, 0]),
            (7, 3, [1, 1]), (8, 3, [-1, 0]), (9, 2, [9, 9])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("other column"))
    got = sorted(map(tuple, negatives.hard_negatives(table, table.where("vec_id IN (0, 5, 6, 7)")).collect()))
    assert got == [(0, 1, 1, 2, 100, 90), (0, 1, 2, 9, 100, 90), (0, 1, 3, 3, 100, 80)]
    assert negatives.hard_negatives(table.limit(0), table).count() == 0
