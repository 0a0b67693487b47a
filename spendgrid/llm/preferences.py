"""Training rows from pairs of a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _trained(turns: Column) -> Column:
    """Character spans of the assistant's words, end marks included, in the rendered turns."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        size = F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(turns, start, step)["spans"]


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: the shared opening as prompt and both endings as masked completions.

    Both tables have ``pair_id``, ``turn``, ``role`` and ``text``. The longest run of
    equal turns that both conversations open with is rendered once as ``prompt``
    (``prompt_turns`` of them); what follows is rendered as ``chosen`` and
    ``rejected``. ``chosen_spans`` and ``rejected_spans`` give the characters of the
    completions to train on: the assistant's turns; everything else is masked.

    Turns go in order of ``turn``, ties by role and text; an exactly repeated turn
    counts once. A null text is empty and a null role is ``user``. Equal
    conversations have empty completions, and so has a side without turns. Rows
    without a ``pair_id`` belong to no pair and are left out. Other columns are
    ignored. Pairs spread over tasks by ``pair_id``; one pair is one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = chosen.select("pair_id", F.lit(True).alias("won"), turn.alias("t")).unionByName(
        rejected.select("pair_id", F.lit(False).alias("won"), turn.alias("t")))

    def said(won: bool) -> Column:
        turns = F.array_sort(F.collect_set(F.when(F.col("won") == won, F.col("t"))))
        return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def ending(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    pairs = sides.where("pair_id IS NOT NULL").groupBy("pair_id").agg(said(True).alias("c"), said(False).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    shared = F.when(differs == 0, F.size("c")).otherwise(differs.cast("int") - 1)
    pairs = pairs.withColumn("prompt_turns", shared)
    return pairs.select("pair_id", "prompt_turns", F.slice("c", 1, F.col("prompt_turns")).alias("p"),
                        ending("c").alias("c"), ending("r").alias("r")).select(
        "pair_id", "prompt_turns", _rendered(F.col("p")).alias("prompt"),
        _rendered(F.col("c")).alias("chosen"), _trained(F.col("c")).alias("chosen_spans"),
        _rendered(F.col("r")).alias("rejected"), _trained(F.col("r")).alias("rejected_spans"))
