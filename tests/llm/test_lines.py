import random

from pyspark.sql import functions as F

from spendgrid.llm import lines

LONG = " ".join(f"word{i}" for i in range(120))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def named(spark, texts):
    """The texts as lines with the identity that line removal gives them."""
    rows = spark.createDataFrame([(t,) for t in texts], "words string")
    return rows.withColumn("line", F.struct(F.xxhash64("words").alias("hash"), F.xxhash64(F.lit(1), "words").alias("more")))


def test_keeps_one_line_of_each_group(spark):
    # Invented lines; the long one returns with a word changed.
    near = [LONG.replace("word60 ", f"{w} ") for w in ("word60x", "other", "thing", "word61x", "more", "less")]
    rows = [(4, "Hello, World!\nunique one\n\n---"), (2, "hello world\n" + LONG), (2, "hello world\n" + LONG), (7, "\n".join([*near, "last"])),
            (9, None), (None, "Hello world"), (8, "HELLO -- WORLD"), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("other column"))
    out = lines.without_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "n_removed_lines"]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in out.collect()}
    assert out.count() == len(rows)
    assert got[None] == ("Hello world", 0) and got[9] == (None, 0) and got[11] == ("", 0) and got[8] == ("", 1)
    assert got[4] == ("unique one\n\n---", 1) and got[2] == (LONG, 1)
    assert got[7] == ("last", len(near))
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_hash_bits_are_set_in_most_words(spark):
    rng = random.Random(4)
    texts = {" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 30))) for _ in range(50)}
    texts |= {" ".join(f"w{rng.randrange(900)}" for _ in range(n)) for n in (126, 127, 128, 129, 5000)}
    rows = named(spark, texts)
    hashes = {r.w: r.h for r in rows.select(F.explode(F.split("words", " ")).alias("w")).distinct().withColumn("h", F.xxhash64("w")).collect()}
    got = {r.words: r.s0 % 2**64 for r in lines.line_hashes(rows).join(rows, "line").collect()}
    assert got.keys() == texts
    for text, bits in got.items():
        words = set(text.split())
        assert bits == sum(1 << i for i in range(64) if 2 * sum(hashes[w] >> i & 1 for w in words) > len(words))


def test_nine_in_ten_similar_lines_connect(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(n)] for n in (8, 12, 15, 15, 20, 20, 25, 30, 35, 40)]
    texts = {" ".join(words) for words in base}
    for _ in range(70):  # most copies of a line differ in a word or two
        words = list(rng.choice(base))
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.add(" ".join(words))
    texts = sorted(texts)
    rows = named(spark, texts)
    links = lines.similar_lines(rows)
    root = {tuple(r.node): tuple(r.root) for r in lines.connected_components(links).collect()}
    line = {r.words: tuple(r.line) for r in rows.collect()}
    similar = [(a, b) for i, a in enumerate(texts) for b in texts[i + 1:]
               if abs(len(a) - len(b)) <= 0.2 * max(len(a), len(b)) and edits(a, b) <= 0.2 * max(len(a), len(b))]
    together = [root.get(line[a], line[a]) == root.get(line[b], line[b]) for a, b in similar]
    assert len(similar) > 100 and 50 < len(texts) and sum(together) >= 0.9 * len(together)
    words = {v: k for k, v in line.items()}
    for r in links.collect():
        a, b = words[tuple(r.a)], words[tuple(r.b)]
        if min(len(a.split()), len(b.split())) >= lines.LONG_WORDS:
            a, b = a.split(), b.split()
        assert edits(a, b) <= 0.2 * max(len(a), len(b))


def test_crowded_blocks_lose_no_line(spark, monkeypatch):
    """All lines of a block are compared, also where it holds far more than the neighbours of a line."""
    monkeypatch.setattr(lines, "NEIGHBOURS", 1)
    monkeypatch.setattr(lines, "blocks", lambda width, count: F.array(F.lit(7)))  # all lines in one block
    rng = random.Random(8)
    texts = [" ".join(f"{c}{i}" for i in range(20)) + f" tail{n}" for c in "abc" for n in range(30)]
    rng.shuffle(texts)
    rows = named(spark, texts)
    root = {tuple(r.node): tuple(r.root) for r in lines.connected_components(lines.similar_lines(rows)).collect()}
    groups = {}
    for r in rows.collect():
        groups.setdefault(root.get(tuple(r.line), tuple(r.line)), set()).add(r.words[0])
    assert sorted(map(sorted, groups.values())) == [["a"], ["b"], ["c"]]


def test_other_lines_do_not_change_which_lines_are_similar(spark):
    rng = random.Random(8)
    base = [[f"{rng.choice('abcdefgh')}{rng.randrange(300)}" for _ in range(14)] for _ in range(60)]
    texts = [" ".join(words) for words in base] + [" ".join([*words[:at], "zz", *words[at + 1:]]) for at, words in enumerate(base * 2, 1) for at in [at % 14]]
    few = named(spark, texts)
    more = few.unionByName(spark.range(140_000).select(F.concat(F.lit("n"), F.hex(F.xxhash64("id"))).alias("words")).withColumn(
        "line", F.struct(F.xxhash64("words").alias("hash"), F.xxhash64(F.lit(1), "words").alias("more"))))

    def groups(rows):
        found = lines.connected_components(lines.similar_lines(rows)).join(few.select(F.col("line").alias("node")).distinct(), "node")
        return {(r.node, r.root) for r in found.collect()}

    assert groups(few) == groups(more)
