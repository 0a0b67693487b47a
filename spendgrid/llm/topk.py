"""Exact nearest vectors by inner product, scored one impact segment at a time.

Components are integers. Within a block of vectors, the components (the postings)
are divided into segments by quantised impact: the number of bits of their size.
Segments are added to all scores from the largest impact down. After each one, what
the remaining segments can still add to a score is at most the product of two
lengths, so vectors that provably cannot be among the best are out; once few are
left, those are scored exactly from all their components.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
FEW = 4  # possible members per wanted one from which exact scoring is cheaper than another segment


def whole_components(vector: str | Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_in_block(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query and vector row numbers, and exact scores, of all that may be among the k best of this block.

    ``own`` marks the pairs that do not count.
    """
    impact = np.frexp(np.abs(vectors.astype(float)))[1]
    rest, asked = vectors.astype(float), queries.astype(float)
    reach = np.linalg.norm(asked, axis=1)[:, None]
    rounding = 1e-12 * reach * np.linalg.norm(rest, axis=1)
    score = np.where(own, -np.inf, 0.0)
    possible = ~own
    for level in np.unique(impact)[::-1]:
        segment = np.where(impact == level, rest, 0)
        rest -= segment
        score += asked @ segment.T
        slack = reach * np.linalg.norm(rest, axis=1) + rounding
        if len(vectors) > k:
            surely = np.partition(score - slack, -k, axis=1)[:, -k]
            possible = (score + slack >= surely[:, None]) & ~own
        if possible.sum() <= FEW * k * len(queries):
            break
    query, vector = np.nonzero(possible)
    return query, vector, np.einsum("ij,ij->i", queries[query], vectors[vector])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``vector`` (array of long, as from
    ``whole_components``); rows with a null in either take no part and shorter
    vectors count as padded with zeros. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties by smaller ``vec_id``; all other vectors if
    there are fewer than ``k``. A repeated query is answered once; repeated
    vectors are separate candidates.
    """
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    v_blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    q_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def spread(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, beside every block of the other table."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(map(len, [*block["vector"], *asked["vector"]]))
        v, q = (np.array([np.pad(x, (0, width - len(x))) for x in rows["vector"]], dtype=np.int64).reshape(len(rows), width)
                for rows in (block, asked))
        v_ids, q_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        query, vector, score = best_in_block(v, q, q_ids[:, None] == v_ids, k)
        found = pd.DataFrame({"query_id": q_ids[query], "vec_id": v_ids[vector], "score": score})
        return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    in_blocks = spread(vectors, "v_block", v_blocks, "q_block", q_blocks).groupBy("v_block", "q_block")
    asked = spread(queries, "q_block", q_blocks, "v_block", v_blocks).groupBy("v_block", "q_block")
    found = in_blocks.cogroup(asked).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
