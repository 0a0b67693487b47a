"""Interleaves sources at target weights by fair scheduling of blocks.

Each source is cut into blocks of equal size. With a share of s slots in a period of
p, block k of a source may not start before slot floor(k p / s) and must be done by
slot ceil((k + 1) p / s). In each slot the released block with the earliest deadline
goes next, which keeps every source within one block of its target at any point. The
schedule repeats after a period, so one period is worked out and every document
finds its slot by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGES = 1024  # into which each source is divided to number its characters


def tempered_shares(docs: DataFrame, power: float = 0.5, period: int = 1000) -> DataFrame:
    """``source`` and ``share``: slots of about ``period`` in proportion to a power of each source's characters.

    A power below 1 raises small sources. Every source has at least one slot.
    """
    sizes = docs.groupBy("source").agg((F.sum(F.coalesce(F.length("text"), F.lit(0))) + 1).alias("size"))
    total = sizes.agg(F.sum(F.pow("size", F.lit(power))).alias("total"))
    share = F.greatest(F.lit(1), F.round(F.pow("size", F.lit(power)) / F.col("total") * period)).cast("long")
    return sizes.join(F.broadcast(total)).select("source", share.alias("share"))  # one row of totals


def period_slots(shares: DataFrame) -> DataFrame:
    """The schedule of one period: ``source``, ``turn`` (its blocks in order), ``slot``, ``share`` and ``period``.

    Works on one row that lists the sources; its size is bounded by the sum of
    the shares.
    """
    listed = shares.agg(F.array_sort(F.collect_list(F.struct("source", "share"))).alias("sources"), F.sum("share").alias("period"))

    def next_source(done: Column, slot: Column) -> Column:
        """Position of the released source whose next block is due first."""
        due = F.transform("sources", lambda s, i: F.struct(
            F.ceil((F.get(done, i) + 1) * F.col("period") / s["share"]).alias("deadline"), i.alias("source"),
            F.floor(F.get(done, i) * F.col("period") / s["share"]).alias("release")))
        return F.array_min(F.filter(due, lambda b: b["release"] <= slot))["source"]

    def step(state: Column, slot: Column) -> Column:
        return F.concat(state, F.array(next_source(F.transform("sources", lambda _, i: F.size(F.filter(state, lambda p: p == i))), slot)))

    order = F.aggregate(F.sequence(F.lit(0), F.col("period").cast("int") - 1), F.array().cast("array<int>"), step)
    slots = listed.select("sources", "period", F.posexplode(order).alias("slot", "at"))
    turn = F.row_number().over(Window.partitionBy("at").orderBy("slot")) - 1
    return slots.select(F.get("sources", "at").alias("s"), turn.alias("turn"), "slot", "period").select("s.*", "turn", "slot", "period")


def mixed_order(docs: DataFrame, shares: DataFrame, block_chars: int = 100_000) -> DataFrame:
    """The rows of ``docs`` with ``slot`` and ``place``: reading them in that order mixes the sources.

    Up to the point where the first source ends, the characters read of each
    source stay within one block (and the document that crosses its end) of its
    share. A source that has ended leaves its slots empty and the others keep
    their proportions; no row is dropped or repeated. Within a source, documents
    follow in order of a hash of ``doc_id``. A null source is a source of its
    own, a null text has no characters, and sources without a share are not
    placed: give every source one. Columns called ``slot`` or ``place`` are
    replaced.
    """
    given = [c for c in docs.columns if c not in ("slot", "place")]
    key = F.xxhash64("doc_id")
    rows = docs.select(*given, F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("_size"), key.alias("_key"),
                       F.shiftright(key, 64 - HASH_RANGES.bit_length() + 1).alias("_range"))
    ranges = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("source", "_range").agg(F.sum("_size").alias("_sum"))
              .select(F.col("source").alias("_source"), F.col("_range").alias("_of"),
                      F.coalesce(F.sum("_sum").over(ranges), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
              .withColumn("place", F.col("_before") + F.col("_inside"))
              .withColumn("_block", F.floor(F.col("place") / block_chars)))
    slots = period_slots(shares).select(F.col("source").alias("_slots_of"), F.col("share").alias("_share"), F.col("turn").alias("_turn"),
                                        F.col("slot").alias("_slot"), F.col("period").alias("_period"))
    counts = shares.select(F.col("source").alias("_named"), F.col("share").alias("_of_period"))
    return (placed.join(counts, F.col("source").eqNullSafe(F.col("_named")))
            .withColumn("_at", F.col("_block") % F.col("_of_period"))
            .join(slots, F.col("source").eqNullSafe(F.col("_slots_of")) & (F.col("_at") == F.col("_turn")))
            .withColumn("slot", F.floor(F.col("_block") / F.col("_share")) * F.col("_period") + F.col("_slot"))
            .select(*given, "slot", "place"))
