"""Exact join of documents whose sets of word n-grams are similar, as a join in a metric space.

One less the Jaccard similarity is a distance that keeps the triangle inequality. Whole
documents make poor pivots: nearly all lie at distance 1 from each other. The pivots
here are sets of a single n-gram. A document is nearest to those it contains, and it belongs to
the region of the first of them in a fixed order, frequent n-grams last. A document within the
wanted distance may lack some of these, but not all of the first few, so each document
is repeated in as many regions as the distance makes necessary. In a region all are compared
with one document. What is then still apart is compared with each other, unless the
distances to that one document differ by more than the wanted distance.

A comparison starts with the sizes of both sets and a few bits of parity, before a pair is made, and goes on with
bitmaps of about one bit for each n-gram. Each proves a least distance. Whole sets are only fetched for pairs that may still be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendgrid.llm.components import connected_components, pairs_apart
from spendgrid.llm.tables import saved

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
KNOWN_WORDS = 1_000_000  # whose hashes a task remembers
FREQUENT = 0.005  # share of documents from which an n-gram comes last; at most 1 / FREQUENT times a document's n-grams do
SKETCH_LONGS = 4  # of 64 bits, by which the documents of a region are compared before pairs are made
PREFIX_BITS = 20  # of the document names by which texts are picked before they are shuffled


class Shingler:
    """Sets of word n-grams as sorted distinct hashes of 64 bits."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def shingles(self, text: str | None) -> np.ndarray:
        """A-Z count as lower case. A text of fewer words is one n-gram; without words the set is empty."""
        words = (text or "").encode().lower().split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update((word, xxh64_intdigest(word)) for word in {*words} if word not in self.known)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        mixed = np.full(max(0, len(words) - size + 1) if size else 0, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashes[i:i + len(mixed)]) * MIX[0]
            mixed ^= mixed >> np.uint64(31)
        for factor in MIX[1:]:
            mixed = (mixed ^ (mixed >> np.uint64(29))) * factor
        return np.unique(mixed.view(np.int64))


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams that a share of ``FREQUENT`` of all documents have, as far as parts of the table show them."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            found = np.concatenate([*map(shingler.shingles, batch["text"]), np.array([], np.int64)])
            shingle, count = np.unique(found, return_counts=True)
            often = count >= max(5, FREQUENT * len(batch))
            yield pd.DataFrame({"shingle": shingle[often], "n": count[often]})

    found = docs.select("text").mapInPandas(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(5, FREQUENT * docs.count())
    return np.sort(found.where(F.col("n") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64))


def parities(shingles: np.ndarray, size: int) -> bytes:
    """``size`` bits, a power of two, each set if an odd number of n-grams has it by their hashes.

    An n-gram that only one of two sets has changes one bit, so the sets differ in at least as many n-grams as bits.
    """
    return np.packbits((np.bincount((shingles >> 20) & (size - 1), minlength=size) & 1).astype(np.uint8)).tobytes()


def bitmap(shingles: np.ndarray) -> bytes:
    """The parities of a set in about one bit for each n-gram."""
    return parities(shingles, max(64, 1 << (len(shingles) - 1).bit_length()))


def least_apart(a: bytes, b: bytes) -> int:
    """N-grams that at least must be in only one of two sets, by their bitmaps; the longer one is folded."""
    x, y = (np.frombuffer(bits, np.uint64) for bits in (a, b))
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(bits.reshape(-1, size)) for bits in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def distance(apart: Column, sizes: Column) -> Column:
    """Distance of two sets of so many n-grams together that have ``apart`` of them alone."""
    return 2 * apart / (sizes + apart)


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``name`` (a hash of the whole set), its ``bitmap``, a shorter ``sketch`` and the ``regions`` of every document."""
    last = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, words))  # its size is bounded, see FREQUENT

    def regions(shingles: np.ndarray) -> np.ndarray:
        """The first n-grams, of which a similar set has at least one."""
        frequent = np.isin(shingles, last.value, assume_unique=True)
        first = np.concatenate([shingles[~frequent], shingles[frequent]])
        return first[:len(first) - -(-len(first) * percent // 100) + 1] if len(first) else first

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            found = [shingler.shingles(t) for t in batch["text"]]
            names = np.array([xxh64_intdigest(s.tobytes()) for s in found], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_shingles": [len(s) for s in found], "name": names,
                                "bitmap": [bitmap(s) for s in found],
                                "sketch": [np.frombuffer(parities(s, 64 * SKETCH_LONGS), np.int64) for s in found],
                                "regions": [regions(s) for s in found]})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(sets, f"doc_id {key}, n_shingles long, name long, bitmap binary, sketch array<long>, regions array<long>")


def by_bitmaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``s``, ``t`` of ``doc_id`` with the n-grams of both together (``sizes``) and those that at least are ``apart``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([least_apart(a, b) for a, b in zip(batch["of_s"], batch["of_t"])], np.int64)
            unlike = (batch["n_s"] - batch["n_t"]).abs()
            yield pd.DataFrame({"s": batch["s"], "t": batch["t"], "sizes": batch["n_s"] + batch["n_t"], "apart": np.maximum(apart, unlike)})

    s, t = (sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bitmap").alias(f"of_{c}")) for c in "st")
    key = sets.schema["doc_id"].dataType.simpleString()
    return pairs.join(s, "s").join(t, "t").mapInPandas(compare, f"s {key}, t {key}, sizes long, apart long")


def by_sets(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs ``s``, ``t`` of ``doc_id`` with the n-grams of both together (``sizes``) and those that are ``apart``."""
    wanted = pairs.select(F.col("s").alias("doc_id")).unionByName(pairs.select(F.col("t").alias("doc_id"))).distinct()
    prefix = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - PREFIX_BITS)
    prefixes = F.broadcast(wanted.select(prefix.alias("prefix")).distinct())  # at most 2 ** PREFIX_BITS numbers
    texts = docs.select("doc_id", "text").join(prefixes, prefix == F.col("prefix"), "left_semi").join(wanted, "doc_id", "left_semi")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "shingles": [shingler.shingles(t) for t in batch["text"]]})

    key = docs.schema["doc_id"].dataType.simpleString()
    found = saved(texts.mapInPandas(sets, f"doc_id {key}, shingles array<long>").dropDuplicates(["doc_id"]), "sets")
    both = (pairs.select("s", "t").join(found.select(F.col("doc_id").alias("s"), F.col("shingles").alias("of_s")), "s")
            .join(found.select(F.col("doc_id").alias("t"), F.col("shingles").alias("of_t")), "t"))
    sizes = (F.size("of_s") + F.size("of_t")).cast("long")
    return both.select("s", "t", sizes.alias("sizes"), (sizes - 2 * F.size(F.array_intersect("of_s", "of_t"))).alias("apart"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked if their sets of ``words``-grams share at least ``percent`` of their union. A component is
    what links connect, named by its smallest ``doc_id``. Texts that are null or have no word are linked
    with nothing. Repeated rows give repeated results. A row whose ``doc_id`` is null belongs to the component of the rows
    with an equal set, or to none. Of rows that repeat a ``doc_id`` with other texts, only one is compared with others.
    """
    sets = saved(shingle_sets(docs, words, percent), "shingle-sets")
    distinct = saved(sets.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("name", "n_shingles")
                     .agg(F.min(F.struct("doc_id", "bitmap", "sketch", "regions")).alias("first")).select("name", "n_shingles", "first.*"), "distinct-sets")
    region = Window.partitionBy("block")
    filed = saved(distinct.select(F.explode("regions").alias("block"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"))
                  .select("block", "id", "n", F.count("*").over(region).alias("size"), F.min(F.struct("id", "n")).over(region).alias("pivot"))
                  .where("size > 1"), "regions")

    # Share / union >= percent / 100, where sizes = union + share and apart = union - share.
    similar = f"100 * (sizes - apart) >= {percent} * (sizes + apart)"

    def like(n: str, m: str) -> str:
        return f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})"

    to_pivots = (filed.where("id != pivot.id").where(like("n", "pivot.n"))
                 .select(F.col("pivot.id").alias("s"), F.col("id").alias("t")).distinct())
    bounds = saved(by_bitmaps(to_pivots, distinct), "pivot-bounds")
    compared = saved(by_sets(bounds.where(similar), docs, words), "pivot-distances")
    links = compared.where(similar).select(F.col("s").alias("a"), F.col("t").alias("b"))

    # Each document is at least so ``near`` to its pivot and at most so ``far`` from it.
    between = distance(F.col("apart"), F.col("sizes"))
    known = (compared.select("s", "t", between.alias("near"), between.alias("far"))
             .unionByName(bounds.where(f"NOT ({similar})").select("s", "t", between.alias("near"), F.lit(1.0).alias("far"))))
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    is_pivot = F.col("id") == F.col("pivot.id")
    by_size = 1 - F.least("n", "pivot.n") / F.greatest("n", "pivot.n")
    crowded = saved(
        filed.where("size > 2").withColumn("s", F.col("pivot.id")).join(known.withColumnRenamed("t", "id"), ["s", "id"], "left")
        .join(roots, "id", "left").select(
            "block", "id", F.coalesce("root", "id").alias("root"), F.when(is_pivot, 0.0).otherwise(F.coalesce("near", by_size)).alias("near"),
            F.when(is_pivot, 0.0).otherwise(F.coalesce("far", F.lit(1.0))).alias("far")), "crowded-regions")
    sketches = distinct.select(F.col("doc_id").alias("id"), F.struct("n_shingles", *(F.get("sketch", F.lit(i)).alias(f"p{i}") for i in range(SKETCH_LONGS))).alias("traits"))

    def maybe_similar(s: Column, t: Column) -> Column:
        sizes = s["n_shingles"] + t["n_shingles"]
        apart = F.greatest(F.abs(s["n_shingles"] - t["n_shingles"]), sum(F.bit_count(s[f"p{i}"].bitwiseXOR(t[f"p{i}"])) for i in range(SKETCH_LONGS)))
        return 100 * (sizes - apart) >= percent * (sizes + apart)

    rest = pairs_apart(crowded.join(sketches, "id"), reach=1 - percent / 100 + 1e-9, maybe=maybe_similar).distinct()
    rest = saved(by_bitmaps(rest, distinct).where(similar), "pairs-apart")
    links = links.unionByName(by_sets(rest, docs, words).where(similar).select(F.col("s").alias("a"), F.col("t").alias("b")))

    found = distinct.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        F.col("name").alias("of_name"), F.col("n_shingles").alias("of_size"), F.coalesce("root", "doc_id").alias("component_id"))
    same = (F.col("name") == F.col("of_name")) & (F.col("n_shingles") == F.col("of_size"))
    return sets.join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
