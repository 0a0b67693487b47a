"""Connected components of a large set of links, by DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; their order and
    repeats do not matter, and links with a null end are ignored. Nodes without
    a link to another node have no row.

    Each step hangs every node's larger neighbours, then its smaller ones, under
    the smallest neighbour, until all links are direct links to a root. The
    number of steps grows with the logarithm of the longest chain. Only links are
    shuffled, grouped with partial sums, and each step is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        # Every node has now at most smaller neighbours; hang them all under the smallest one.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = (smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b")))
                 .where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def pairs_apart(members: DataFrame, reach: float = 0, maybe: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Pairs ``s``, ``t`` of ids in one ``block`` that are not connected yet and may lie within ``reach`` of each other.

    ``members`` has ``block``, ``id``, ``root`` (the id's component so far) and its least and greatest distance, ``near`` and ``far``, from
    one point of the block. Only members outside the block's largest component are paired with all others, so a
    large connected group costs one row per member. With ``maybe``, only pairs are made for whose ``traits``, a further column, it holds.
    """
    traits = ["traits"] if maybe else []

    def side(rows: DataFrame, c: str) -> DataFrame:
        return rows.select("block", F.col("id").alias(c), F.struct("root", "near", "far", *traits).alias(f"of_{c}"))

    largest = (members.groupBy("block", "root").count().groupBy("block")
               .agg(F.max(F.struct("count", "root")).alias("top"), F.count("*").alias("groups")).where("groups > 1"))
    outside = members.join(largest.select("block", "top.root"), ["block", "root"], "left_anti")
    least = F.greatest(F.col("of_s.near") - F.col("of_t.far"), F.col("of_t.near") - F.col("of_s.far"))
    wanted = (F.col("of_s.root") != F.col("of_t.root")) & (least <= reach)
    if maybe:
        wanted &= maybe(F.col("of_s.traits"), F.col("of_t.traits"))
    return (side(outside, "s").join(side(members, "t"), "block").where(wanted)
            .select(F.least("s", "t").alias("s"), F.greatest("s", "t").alias("t")))
