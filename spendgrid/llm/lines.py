"""Removes fuzzy repeats of lines across documents, by DataFrame operations only.

Lines are normalised to their words. Equal lines are grouped first, so a line that
stands in a third of all documents costs one row per task. Every distinct line gets a
SimHash of its words. Lines are filed under blocks of that hash, one after the other, together
with a band of their length: similar lines agree in most bits, so they share at least one
block with high probability (over nine in ten similar pairs do). Lines of a block are compared by
their hashes first and then by edit distance. One occurrence of each connected group
stays, the first by document and position.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.components import connected_components, pairs_apart
from spendgrid.llm.tables import saved

MIN_SIMILARITY = 0.8
HASH_LONGS = 4  # of 64 bits, that make up the SimHash of a line
BITS = 64 * HASH_LONGS
MAX_SHARE = 0.28  # of differing bits up to which lines are compared by edit distance; similar lines stay below it
NEIGHBOURS = 8  # following lines of a block with which each line is compared at once
PART_WORDS = 127  # that counters of 8 bits can count
LONG_WORDS = 30  # from which on edits are counted in words
SYMBOLS = 50_000  # characters that stand for words; they end below the surrogates
BLOCK_BITS, BLOCKS = 18, 26  # width and number of a hash's blocks: the same for any table, so which lines are similar does not depend on others
PREFIX_BITS = 20  # of the line hashes by which texts are picked before they are shuffled


def normalised(line: Column) -> Column:
    """The line's letters and digits in lower case, other characters as single spaces."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def counter_mask(width: int) -> int:
    """The lowest bit of each counter of ``width`` bits in a long."""
    return sum(1 << i for i in range(0, 64, width))


def word_count(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1


def line_hashes(texts: DataFrame) -> DataFrame:
    """``line``, the ``size`` of its ``words`` and its SimHash ``s0`` to ``s3``, once for each ``line``.

    A bit is set if more than half of the line's distinct words have it in their hashes. A long
    counts eight bits at a time. A line with more words than such counters hold
    is counted in parts, which are then added up in counters of 32 bits.
    """
    names = [(k, i) for k in range(HASH_LONGS) for i in range(8)]

    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        hashes = F.array_distinct(F.transform(F.split("words", " "), lambda w: F.xxhash64(w)))
        words = rows.dropDuplicates(["line"]).select("line", F.length("words").alias("size"), F.posexplode(hashes).alias("at", "h0"))
        words = words.select("line", "size", F.floor(F.col("at") / PART_WORDS).cast("int").alias("part"), "h0",
                             *(F.xxhash64(F.lit(k), "h0").alias(f"h{k}") for k in range(1, HASH_LONGS)))
        return words.groupBy(*keys).agg(F.max("size").alias("size"), F.count("*").alias("n"), *(
            F.sum(F.shiftrightunsigned(f"h{k}", i).bitwiseAND(F.lit(counter_mask(8)))).alias(f"c{k}_{i}") for k, i in names))

    def majorities(sums: DataFrame, width: int) -> DataFrame:
        """Adds to each counter what sets its top bit exactly if it is over half the words."""
        ones, sign = F.lit(counter_mask(width)), F.lit(-(2**63))
        lift = (F.lit(2 ** (width - 1) - 1) - F.floor(F.col("n") / 2)) * ones + sign  # the sign bit is kept flipped: no sum overflows

        def bits(k: int) -> Column:
            tops = (F.shiftrightunsigned((F.col(f"c{k}_{i}") + F.col("lift")).bitwiseXOR(sign), width - 1).bitwiseAND(ones) for i in range(width))
            return reduce(Column.bitwiseOR, (F.shiftleft(top, i) for i, top in enumerate(tops))).alias(f"s{k}")

        return sums.withColumn("lift", lift).select("line", "size", *map(bits, range(HASH_LONGS)))

    long = word_count(F.col("words")) > PART_WORDS
    wide = F.lit(255 * counter_mask(32))
    added = counts(texts.where(long), "line", "part").groupBy("line").agg(F.max("size").alias("size"), F.sum("n").alias("n"), *(
        F.sum(F.shiftrightunsigned(f"c{k}_{i}", 8 * j).bitwiseAND(wide)).alias(f"c{k}_{i + 8 * j}") for k, i in names for j in range(4)))
    return majorities(counts(texts.where(~long), "line"), 8).unionByName(majorities(added, 32))


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``at`` and the ``raw`` line of every line."""
    # The hash is a column of its own before the split, or it would be taken again for every line.
    versions = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("version"))
    return versions.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "raw"))


def blocks(width: int, count: int) -> Column:
    """The blocks of a line's hash (``s0`` to ``s3``) with its band of length, as numbers.

    The bands of each block begin elsewhere, so lines of nearly the same length
    are parted in a few blocks only.
    """
    band = F.log(F.col("size")) / math.log(1 / MIN_SIMILARITY)

    def block(b: int) -> Column:
        start = b * BITS // count
        here, shift = F.col(f"s{start // 64}"), start % 64
        bits = F.shiftrightunsigned(here, shift)
        if shift + width > 64:
            bits = bits.bitwiseOR(F.shiftleft(F.col(f"s{(start // 64 + 1) % HASH_LONGS}"), 64 - shift))
        place = F.floor(band + b / count) + 128 * b
        return F.shiftleft(place, width).bitwiseOR(bits.bitwiseAND(F.lit(2**width - 1)))

    return F.array(*map(block, range(count)))


def bits_apart(s: Column, t: Column) -> Column:
    return F.bit_count(s.bitwiseXOR(t))


def allowed_edits(length: Column, min_similarity: float) -> Column:
    """The highest edit distance at which a line of ``length`` is similar to a shorter one."""
    return F.floor(length * F.lit(round(1 - min_similarity, 6))).cast("int")


def verified(pairs: DataFrame, prints: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``a``, ``b`` of similar lines for the pairs ``s``, ``t`` of first hash longs.

    ``prints`` has one line of each ``s0``. Lines whose whole hashes are too far apart or whose lengths
    differ too much are dropped before the ``words`` of ``texts`` are looked up.
    """
    def side(name: str, key: str) -> DataFrame:
        return prints.select(F.col("s0").alias(key), F.struct("line", "size", *(f"s{k}" for k in range(HASH_LONGS))).alias(name))

    apart = sum((bits_apart(F.col(f"a.s{k}"), F.col(f"b.s{k}")) for k in range(HASH_LONGS)), F.lit(0))
    longest = F.greatest("a.size", "b.size")
    close = (pairs.distinct().join(side("a", "s"), "s").join(side("b", "t"), "t")
             .where((apart <= int(MAX_SHARE * BITS)) & (F.abs(F.col("a.size") - F.col("b.size")) <= allowed_edits(longest, min_similarity)))
             .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")))
    return similar_texts(close, texts, min_similarity)


def as_symbols(words: Column) -> Column:
    """A string of one character for each word, equal for equal words."""
    codes = F.transform(F.split(words, " "), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(SYMBOLS))), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def similar_texts(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of lines whose edit similarity is high enough.

    Edits are counted in characters, or in words if both lines have ``LONG_WORDS`` of them or more.

    Only the ``words`` of ``texts`` that the pairs name are shuffled.
    """
    pairs = saved(pairs, "line-pairs")
    wanted = pairs.select(F.col("a").alias("line")).unionByName(pairs.select(F.col("b").alias("line"))).distinct()
    prefix = F.shiftrightunsigned("line.hash", 64 - PREFIX_BITS)
    prefixes = F.broadcast(wanted.select(prefix.alias("prefix")).distinct())  # at most 2 ** PREFIX_BITS numbers
    picked = (texts.select("line", "words").join(prefixes, prefix == F.col("prefix"), "left_semi")
              .join(wanted, "line", "left_semi"))
    words = saved(picked.dropDuplicates(["line"]).select(
        "line", "words", F.when(word_count(F.col("words")) >= LONG_WORDS, as_symbols(F.col("words"))).alias("symbols")), "line-texts")
    sides = [words.select(F.col("line").alias(c), F.struct("words", "symbols").alias(f"of_{c}")) for c in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    long = F.col("of_a.symbols").isNotNull() & F.col("of_b.symbols").isNotNull()
    x, y = (F.when(long, F.col(f"of_{c}.symbols")).otherwise(F.col(f"of_{c}.words")) for c in "ab")
    allowed = allowed_edits(F.greatest(F.length(x), F.length(y)), min_similarity)
    # The time grows with the distance allowed, and most similar lines are much closer than that.
    distances = (F.call_function("levenshtein", x, y, most) for most in (F.shiftright(allowed, 2), allowed))
    return both.where(reduce(Column.__or__, (distance >= 0 for distance in distances))).select("a", "b")


def similar_lines(texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct lines whose edit similarity reaches ``min_similarity``.

    ``texts`` has ``line`` (an identity that starts with a ``hash``) and its ``words``, repeats allowed. The
    similarity is one less the edit distance over the length of the longer line.

    Each line is compared with the next few of its blocks, which settles all
    blocks that hold no more and connects large groups at a cost that grows with
    their size. In the other blocks, lines that are not yet connected to the
    block's largest group are then compared with all others.
    """
    hashes = saved(line_hashes(texts), "line-hashes")
    longs = [f"s{k}" for k in range(1, HASH_LONGS)]
    prints = saved(hashes.groupBy("s0").agg(F.min(F.struct("line", "size", *longs)).alias("first"), F.count("*").alias("n"))
                   .select("s0", "first.*", "n"), "line-prints")
    same = (hashes.select("s0", F.col("line").alias("b")).join(prints.where("n > 1").select("s0", F.col("line").alias("a")), "s0")
            .where("a != b").select("a", "b"))

    block = Window.partitionBy("block")
    following = [F.lag("s0", n).over(block.orderBy("s0")) for n in range(1, NEIGHBOURS + 1)]
    near = int(MAX_SHARE * 64)
    filed = saved(
        prints.select("s0", F.explode(blocks(BLOCK_BITS, BLOCKS)).alias("block"))
        .select("block", "s0", F.count("*").over(block).alias("size"), F.array(*following).alias("before"))
        .select("block", "s0", "size", F.filter("before", lambda t: bits_apart(t, F.col("s0")) <= near).alias("before"))
        .where((F.col("size") > NEIGHBOURS + 1) | (F.size("before") > 0)), "line-blocks")
    pairs = filed.select(F.col("s0").alias("s"), F.explode("before").alias("t"))
    first = saved(verified(pairs, prints, texts, min_similarity).unionByName(similar_texts(same, texts, min_similarity)), "line-links")

    roots = connected_components(first).join(prints.select(F.col("line").alias("node"), "s0"), "node").select("s0", "root")
    own = F.struct(F.lit(None).cast("long").alias("hash"), F.col("s0").alias("more"))
    crowded = saved(filed.where(F.col("size") > NEIGHBOURS + 1).select("block", "s0").join(roots, "s0", "left")
                    .select("block", F.col("s0").alias("id"), F.coalesce("root", own).alias("root"), F.lit(0).alias("near"), F.lit(0).alias("far")), "line-crowded")
    rest = pairs_apart(crowded).where(bits_apart(F.col("s"), F.col("t")) <= near)
    return first.unionByName(verified(rest, prints, texts, min_similarity))


def without_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All rows of ``docs``, their ``text`` without lines that came before, plus ``n_removed_lines``.

    Of each group of equal or similar lines, the first by ``doc_id`` (nulls
    first), text and position stays. Lines without a letter or digit stay, and so
    does a null text; a text that loses all its lines becomes empty. Rows equal in
    ``doc_id`` and ``text`` are one document: all of them keep the same lines.
    Other columns pass through; a column called ``n_removed_lines`` is replaced.
    """
    words = split_lines(docs).select("doc_id", "version", "at", normalised(F.col("raw")).alias("words")).where("words != ''")
    # Two hashes of 64 bits name a line.
    line = F.struct(F.xxhash64("words").alias("hash"), F.xxhash64(F.lit(1), "words").alias("more"))
    lines = saved(words.select("doc_id", "version", "at", line.alias("line"), "words"), "lines")
    roots = connected_components(similar_lines(lines, min_similarity))
    places = lines.join(roots, F.col("line") == F.col("node"), "left").select(
        F.coalesce("root", "line").alias("group"), F.struct("doc_id", "version", "at").alias("place"))
    first = places.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (places.join(first, "group").where(F.col("place") != F.col("first"))
            .groupBy(F.col("place.doc_id").alias("_doc"), F.col("place.version").alias("_version"))
            .agg(F.collect_set("place.at").alias("_gone")))
    given = [c for c in docs.columns if c != "n_removed_lines"]
    rows = docs.select(*given).join(
        gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_version")), "left")
    # The outer transform splits a text once; a plain column would be split again for every line.
    rest = F.element_at(F.transform(F.array(F.split("text", "\n", -1)), lambda found: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(found) - 1), "_gone"), lambda i: F.get(found, i)), "\n")), 1)
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest)
    return rows.select(*(text.alias(c) if c == "text" else F.col(c) for c in given),
                       F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed_lines"))
