"""Hard negatives: rows of another label that score almost as high as a positive.

The wanted negatives of a positive lie in a window of scores below its own. The windows of one
anchor overlap, so its positives' scores are taken as upper limits that divide all scores
into disjoint slots. Blocks of rows keep only the best few of every slot, which is all
that merging the slots from a limit downwards can need. Only anchors and vectors are
repeated for the blocks, never scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.session import ensure_checkpoint_dir

BLOCK_VECTORS, BLOCK_ANCHORS = 32_768, 8_192
ANCHORS_AT_ONCE = 256  # whose scores with a block are in memory
NO_LIMIT = 2**63 - 1


def best_of_slots(scores: np.ndarray, ids: np.ndarray, limits: list[int], lowest: int, k: int) -> list[tuple[int, int]]:
    """``(limit, position)`` of the ``k`` best scores up to each limit and over the next one, ties by smaller id.

    ``limits`` descend; scores below ``lowest`` are left out.
    """
    found = []
    for limit, after in zip(limits, [*limits[1:], lowest - 1]):
        at = np.flatnonzero((scores <= limit) & (scores > max(after, lowest - 1)))
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
        found += [(limit, i) for i in at[np.lexsort((ids[at], -scores[at]))[:k]]]
    return found


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype=np.int64).reshape(len(vectors), width)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, where no sum can round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best_per_slot(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot: ``anchor_id``, ``limit``, ``vec_id`` and ``score``.

    ``anchors`` has ``anchor_id``, ``label``, ``vector``, descending ``limits`` and the ``lowest`` wanted score.
    """
    v_blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    a_blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def spread(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, beside every block of the other table."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("v_block", "a_block"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            width = max(map(len, [*block["vector"], *asked["vector"]]))
            rows, ids, labels = padded(block["vector"], width), block["vec_id"].to_numpy(), block["label"].to_numpy()
            for start in range(0, len(asked), ANCHORS_AT_ONCE):
                some = asked.iloc[start:start + ANCHORS_AT_ONCE]
                for anchor, scores in zip(some.itertuples(), inner_products(padded(some["vector"], width), rows)):
                    at = np.flatnonzero(((labels == anchor.label) == same_label) & (ids != anchor.anchor_id))
                    best = best_of_slots(scores[at], ids[at], list(anchor.limits), anchor.lowest, k)
                    found += [(anchor.anchor_id, limit, ids[at[i]], scores[at[i]]) for limit, i in best]
        return pd.DataFrame(found, columns=["anchor_id", "limit", "vec_id", "score"]).astype("int64")

    found = (spread(vectors, "vec_id", "v_block", v_blocks, "a_block", a_blocks)
             .cogroup(spread(anchors, "anchor_id", "a_block", a_blocks, "v_block", v_blocks))
             .applyInPandas(search, "anchor_id long, limit long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def hard_negatives(vectors: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and positive, in ``rank`` order from 1.

    ``vectors`` has ``vec_id``, ``label`` and an integer ``vector``; rows with a null in any of them take no
    part, a repeated ``vec_id`` counts once and shorter vectors count as padded with zeros. ``anchor_ids`` has ``vec_id``.
    An anchor's positives are its ``positives`` best other rows of the same label by
    inner product. A negative scores at most as high as the positive and at least
    ``percent`` of it. Higher scores come first, ties by smaller ``vec_id``. A
    positive with a negative score has no such rows. Scores must stay below 2 ** 56.
    """
    rows = (vectors.select("vec_id", "label", "vector").dropna().groupBy("vec_id")
            .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    anchors = (rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi")
               .select(F.col("vec_id").alias("anchor_id"), *(F.col(c).alias(c) for c in ("label", "vector"))))
    unlimited = anchors.withColumns({"limits": F.array(F.lit(NO_LIMIT)), "lowest": F.lit(-NO_LIMIT)})
    near = best_per_slot(rows, unlimited, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    ensure_checkpoint_dir(vectors.sparkSession)
    near = near.where("positive_score >= 0").checkpoint()
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits"))  # at most ``positives``
    lowest = F.expr(f"(element_at(limits, -1) * {percent} + 99) div 100")
    slots = best_per_slot(rows, anchors.join(limits, "anchor_id").withColumn("lowest", lowest), False, negatives)
    windows = near.join(slots, "anchor_id").where(
        (F.col("limit") <= F.col("positive_score")) & (F.col("score") * 100 >= F.col("positive_score") * percent))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (windows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
