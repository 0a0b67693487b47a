import random

from pyspark.sql import functions as F

from spendgrid.llm import chunks


def words(rng, count):
    return " ".join("".join(rng.choice("abcdefghilmnorstué") for _ in range(rng.randint(2, 9))) for _ in range(count))


def test_cuts_do_not_depend_on_what_stands_before():
    rng = random.Random(1)
    text = words(rng, 2000).encode()
    ends = chunks.chunk_ends(text)
    moved = chunks.chunk_ends(b"inserted " + text) - 9
    assert set(ends[ends > 16]) <= set(moved)
    assert 20 < len(text) / len(ends) < 50


def test_finds_repeated_passages_and_no_others(spark):
    rng = random.Random(2)
    passages = [words(rng, 60) for _ in range(60)]
    rows = [(i, f"{words(rng, 40)} {passages[i % 60]} {words(rng, 40)}" if i < 180 else words(rng, 150)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunks.repeated_passages(docs).collect()
    texts = dict(rows)
    for r in found:
        repeated = texts[r.doc_id].encode()[r.start : r.start + r.length]
        assert repeated in texts[r.first_doc_id].encode() and r.first_doc_id < r.doc_id < 180
    assert len({r.doc_id for r in found}) == 120


def test_finds_short_passages_whole(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdefghilmnorstu ") for _ in range(rng.randint(100, 320))) for _ in range(400)]
    # The digits on either side differ, so that each passage ends where it was put.
    rows = [(i, f"{words(rng, 30)}{i // 400}{passages[i % 400]}{i // 400}{words(rng, 30)}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.start, r.length, r.first_doc_id) for r in chunks.repeated_passages(docs).collect()}
    assert found == {(i, len(text[: text.index("1") + 1].encode()), len(passages[i - 400]), i - 400) for i, text in rows[400:]}


def test_odd_rows(spark):
    rng = random.Random(3)
    text = words(rng, 100)
    rows = [(1, text), (2, text), (2, text), (3, None), (4, ""), (None, text), (5, "é" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit(1))
    found = chunks.repeated_passages(docs)
    assert {(r.doc_id, r.start, r.length, r.first_doc_id) for r in found.collect() if r.doc_id < 5} == {(2, 0, len(text.encode()), 1)}
    kept = chunks.without_passages(docs, found)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect() if r.doc_id != 5), key=str)
    assert got == sorted([(1, text), (2, ""), (2, ""), (3, None), (4, ""), (None, text)], key=str)
    assert chunks.repeated_passages(docs.limit(0)).count() == 0
