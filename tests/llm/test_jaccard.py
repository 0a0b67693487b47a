import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendgrid.llm import jaccard


def by_comparing_all(texts, words=5, percent=80):
    """Smallest reachable id and set size of each text, from sets of the n-grams themselves."""
    sets = {}
    for i, text in texts.items():
        split = (text or "").lower().split()
        sets[i] = {tuple(split[j:j + words]) for j in range(max(1, len(split) - words + 1))} if split else set()
    root = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("frequent", [0.005, 1])
def test_equals_comparing_all(spark, monkeypatch, frequent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    rng = random.Random(5)
    shared = " ".join(f"common{i}" for i in range(30))
    texts = {}
    for family in range(25):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randint(3, 150))]
        for _ in range(12):  # chains of changes, so that some members are linked through others only
            if rng.random() < 0.3:
                base[rng.randrange(len(base))] = f"w{rng.randrange(500)}"
            texts[len(texts)] = " ".join(base) + (f" {shared}" if family % 3 == 0 else "")
    texts |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one  TWO", 905: "one two three", 906: "long text " * 40_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_shingles", F.lit("other column"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert got == by_comparing_all(texts)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (None, "alone"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 1, 2), (2, 1, 2), (2, 1, 2), (None, 1, None), (3, 0, 3)], key=str)
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_documents_of_a_region_are_told_apart_before_pairs_are_made(spark, monkeypatch):
    rng = random.Random(7)
    shared = " ".join(f"common{i}" for i in range(30))  # made-up texts that have only this passage in common
    rows = [(i, shared + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(100))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard, "FREQUENT", 1)
    made = []

    def counted(*args, **kwargs):
        pairs = pairs_apart(*args, **kwargs)
        made.append(pairs.count())
        return pairs

    pairs_apart = jaccard.pairs_apart
    monkeypatch.setattr(jaccard, "pairs_apart", counted)
    assert {r.component_id for r in jaccard.similar_groups(docs).collect()} == set(range(60))
    assert made == [0]


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for n, m, both in ((5, 900, 3), (300, 310, 280), (4000, 60, 50), (1, 1, 0)):
        found = np.unique(rng.integers(-2**63, 2**63, n + m, dtype=np.int64))
        a, b = found[:n], np.concatenate([found[:both], found[n:n + m - both]])
        apart = len(np.setxor1d(a, b))
        assert jaccard.least_apart(jaccard.bitmap(a), jaccard.bitmap(b)) <= apart
        x, y = (np.frombuffer(jaccard.parities(s, 256), np.uint64) for s in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= apart
