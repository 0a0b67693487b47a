import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spendgrid.llm import prefix_tree

TURNS = "conv_id long, turn int, role string, text string"


def by_listing_prefixes(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(n[:-1] == node and n != () for n in members), sum(n not in parents for n in subtree),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("container", [3, 10_000])
def test_equals_listing_all_prefixes(spark, container):
    rng = random.Random(container)
    # Made-up turns of few kinds, so that many starts are shared.
    made = {i: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bcd", "é" * 9])) for _ in range(rng.randint(0, 5))] for i in range(150)}
    made |= {i: [("user", "the common one"), ("assistant", "yes")] for i in range(200, 260)}
    rows = [(i, None if at == 0 else at, r or None, t or None) for i, turns in made.items() for at, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("head", F.lit("other column"))
    ids = spark.createDataFrame([(i,) for i in [*made, 0]], "conv_id long")
    got = sorted(map(tuple, prefix_tree.prefix_tree(turns, ids, container).collect()), key=str)
    assert got == by_listing_prefixes(made)


def test_odd_tables(spark):
    turns = spark.createDataFrame([(None, 1, "user", "x"), (3, 1, "user", "long " * 50_000)], TURNS)
    rows = prefix_tree.prefix_tree(turns, turns.select("conv_id")).collect()
    assert sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in rows) == [(3, 0, None, 1), (3, 1, 3, 1)]
    assert prefix_tree.prefix_tree(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0
