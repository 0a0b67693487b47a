import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spendgrid.llm import simhash
from spendgrid.llm.components import connected_components


def roots_by_search(nodes, linked):
    """Smallest reachable node of each node, by comparing all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def clustered_prints(count, seed):
    """Made-up fingerprints: chains of near values among random ones."""
    rng, out = random.Random(seed), [0]
    while len(out) < count:
        value = rng.getrandbits(64) if rng.random() < 0.3 else rng.choice(out[-40:])
        for _ in range(rng.choice([1, 2, 3, 3, 4])):
            value ^= 1 << rng.randrange(64)
        out.append(value)
    return list(dict.fromkeys(out))


def check_links(spark, crowded):
    prints = clustered_prints(400, crowded)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(zip(signed, range(len(prints)))), "simhash long, first long")
    index = simhash.positional_index(rows, crowded)
    links = (index.repartition("at", "bytes").sortWithinPartitions("at", "bytes", "simhash")
             .mapInPandas(simhash._linked, "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = roots_by_search(range(len(prints)), near)
    assert {n: got.get(n, n) for n in want} == want


def test_index_finds_every_component(spark):
    check_links(spark, 2000)


def test_divided_entries_lose_no_link(spark):
    check_links(spark, 2)


def test_links_across_batches():
    prints = pd.DataFrame({"at": "012", "bytes": 5, "simhash": [0, 1, 3, 7], "first": [4, 5, 6, 7]})
    parts = [prints.iloc[:1], prints.iloc[1:3], prints.iloc[3:]]
    links = pd.concat(simhash._linked(iter(parts)))
    assert roots_by_search([4, 5, 6, 7], links.to_numpy().tolist()) == dict.fromkeys([4, 5, 6, 7], 4)


def test_fingerprint_matches_spark_hash(spark):
    text = "One two\tTHREE four\x1c five É two three"
    words = "one two three four\x1c five É two three".split(" ")
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    bits = [r.h for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s").alias("h")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in bits) > len(bits))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(9, text), (3, text), (3, text), (5, None), (8, ""), (None, text), (None, "alone here now"), (7, "quite other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(9, 3), (3, 3), (5, 5), (8, 5), (None, 3), (None, None), (7, 7)}
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("3", text), ("5", None), ("7", "quite other words"), ("None", "alone here now")]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 499), (500, 499), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 500: 499}
