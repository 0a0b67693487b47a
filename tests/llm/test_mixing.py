import random
from math import ceil, floor

from pyspark.sql import functions as F

from spendgrid.llm import mixing


def test_schedule_keeps_every_source_within_one_block(spark):
    shares = {"a": 333, "b": 334, "c": 1, "d": 150, None: 82, "e": 7, "f": 93}
    table = spark.createDataFrame(list(shares.items()), "source string, share long")
    slots = sorted(mixing.period_slots(table).collect(), key=lambda r: r.slot)
    assert [r.slot for r in slots] == list(range(1000))
    done = dict.fromkeys(shares, 0)
    for at, r in enumerate(slots):
        assert r.turn == done[r.source]
        assert floor(r.turn * 1000 / r.share) <= at < ceil((r.turn + 1) * 1000 / r.share)
        done[r.source] += 1
        assert all(abs(done[s] - (at + 1) * n / 1000) < 1 for s, n in shares.items())


def test_mixed_characters_follow_the_shares(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 60), "big" if i % 3 else rng.choice(["small", None])) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit("old"))
    shares = spark.createDataFrame([("big", 5), ("small", 3), (None, 2)], "source string, share long")
    out = mixing.mixed_order(docs, shares, block_chars=500)
    assert out.columns == ["doc_id", "text", "source", "slot", "place"]
    out = sorted(out.collect(), key=lambda r: (r.slot, r.place))
    assert sorted((r.doc_id, r.text) for r in out) == [r[:2] for r in rows]
    total = {s: sum(len(t) for _, t, x in rows if x == s) for s in ("big", "small", None)}
    read, target = dict.fromkeys(total, 0), {"big": 0.5, "small": 0.3, None: 0.2}
    for r in out:
        read[r.source] += len(r.text)
        if any(read[s] > total[s] - 600 for s in total):
            break
        assert all(abs(read[s] - target[s] * sum(read.values())) < 2 * 560 for s in total)
    assert sum(read.values()) > 50_000


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "text", None), (2, "y" * 5000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.tempered_shares(docs)
    assert {r.source for r in shares.collect()} == {"a", None}
    assert mixing.mixed_order(docs, shares, 100).count() == 4
    assert mixing.mixed_order(docs.limit(0), mixing.tempered_shares(docs.limit(0))).count() == 0
