"""The tree of conversation prefixes, built from containers that burst.

Every node is a distinct sequence of first turns. Conversations start in one container at the
root. A container that holds too many is burst: its head becomes a node and its
conversations move on to containers of their next turn. Containers that are left are
sorted and swept once, which gives the nodes below their heads; what the burst heads sum
over their subtrees is then added up from the deepest to the root. Equal
conversations are one row throughout, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.tables import saved

CONTAINER = 4_096  # distinct conversations from which a container bursts
NO_ENDS = hashlib.sha256(b"").hexdigest()
TREE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, head long, above long")
COUNTED = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of equal ``path`` in sorted rows, as their ids joined by commas."""
    for batch in batches:
        runs = batch.groupby(["path", "same"], sort=False)["conv_id"]
        yield runs.agg(ids=lambda ids: ",".join(map(str, ids)), first="min", n="size").reset_index()


def hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each ``path``, whose pieces come in order, with the SHA-256 of all its ids."""
    now = None
    for batch in batches:
        done = []
        for row in batch.itertuples():
            if now is None or now[:2] != [row.path, row.same]:
                done += [now] if now else []
                now = [row.path, row.same, row.first, 0, hashlib.sha256()]
            now[4].update(("," if now[3] else "").encode() + row.ids.encode())
            now[3] += row.n
        yield _hashed(done)
    yield _hashed([now] if now else [])


def _hashed(done: list) -> pd.DataFrame:
    rows = [(path, same, first, n, sha.hexdigest()) for path, same, first, n, sha in done]
    return pd.DataFrame(rows, columns=["path", "same", "conv_id", "n_convs", "ends_sha256"])


class Node:
    """A node whose conversations are being read; its children are complete but for their parent's id."""

    def __init__(self, depth: int, size: int):
        self.depth, self.size = depth, size
        self.first, self.ends, self.n = None, NO_ENDS, 0
        self.leaves = self.saved = 0
        self.children = []

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(first, self.first)
        self.n += n

    def row(self) -> list:
        saved_tokens = self.saved + (self.n - 1) * self.size
        return [self.first, self.depth, None, self.n, len(self.children), self.leaves or 1, saved_tokens, self.ends, None, None]

    def close_child(self, child: Node) -> list[list]:
        """Takes over what the child counted; returns the rows of the child's children."""
        row = child.row()
        self.add(child.first, child.n)
        self.leaves, self.saved = self.leaves + row[5], self.saved + row[6]
        self.children.append(row)
        return child.finished()

    def finished(self) -> list[list]:
        return [[*row[:2], self.first, *row[3:]] for row in self.children]


def swept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers in rows sorted by ``head`` and ``turns``; a container may go on in the next batch.

    The top node of a container keeps its ``head`` and the one ``above``, its parent.
    """
    open_nodes, container, before, out = [], None, [], []

    def close(to: int) -> None:
        while len(open_nodes) > to:
            child = open_nodes.pop()
            out.extend(open_nodes[-1].close_child(child))

    def close_container() -> None:
        if open_nodes:
            close(1)
            top = open_nodes.pop()
            out.extend(top.finished())
            out.append([*top.row()[:8], *container])

    for batch in batches:
        for row in batch.itertuples():
            turns, sizes = row.turns, row.sizes
            if container != [row.head, row.above]:
                close_container()
                container, before = [row.head, row.above], turns[:row.at]
                open_nodes.append(Node(row.at, int(sizes[row.at - 1]) if row.at else 0))
            shared = next((i for i in range(row.at, min(len(turns), len(before))) if turns[i] != before[i]), min(len(turns), len(before)))
            close(shared - row.at + 1)
            open_nodes.extend(Node(d, int(sizes[d - 1])) for d in range(shared + 1, len(turns) + 1))
            open_nodes[-1].add(row.conv_id, row.n_convs)
            open_nodes[-1].ends = row.ends_sha256
            before = turns
        yield _tree(out)
        out.clear()
    close_container()
    yield _tree(out)


def _tree(rows: list) -> pd.DataFrame:
    # Columns are typed one by one: whole numbers beside nulls would else become rounded floats.
    types = {"string": "object", "int": "Int32", "long": "Int64"}
    columns = [c.split() for c in TREE.split(", ")]
    return pd.DataFrame({name: pd.array([r[i] for r in rows], dtype=types[kind]) for i, (name, kind) in enumerate(columns)})


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row: ``turns`` (ids), ``sizes``, the smallest ``conv_id``, ``n_convs`` and ``ends_sha256``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.xxhash64(role, text).alias("id"), F.length(text).alias("size")))).alias("list"))
    empty = F.array().cast("array<long>")
    whole = (conversations.select("conv_id").distinct().join(listed, "conv_id", "left")
             .select("conv_id", F.coalesce("list.id", empty).alias("turns"), F.coalesce("list.size", empty.cast("array<int>")).alias("sizes")))
    # Two hashes of 64 bits name a sequence of turns.
    whole = saved(whole.select("*", F.xxhash64("turns").alias("path"), F.xxhash64(F.lit(1), "turns").alias("same")), "conversations")
    # Sorted in ranges, so the copies of a common conversation are joined to pieces by several tasks.
    pieces = (whole.select("path", "same", "conv_id").repartitionByRange("path", "same", "conv_id").sortWithinPartitions("path", "same", "conv_id")
              .mapInPandas(joined_ids, "path long, same long, ids string, first long, n long"))
    ends = (pieces.repartition("path", "same").sortWithinPartitions("path", "same", "first")
            .mapInPandas(hashed_ids, "path long, same long, conv_id long, n_convs long, ends_sha256 string"))
    return ends.join(whole.select("conv_id", "turns", "sizes"), "conv_id")


def burst(rows: DataFrame, container: int) -> tuple[list[DataFrame], DataFrame]:
    """The rows of all containers that burst, by depth of their heads, and those of the containers that are left.

    A container is named by its ``head``, a hash of the first ``at`` turns, and ``above``, the head before it.
    """
    zero = F.lit(0).cast("long")
    rows = rows.withColumns({"at": F.lit(0), "head": zero, "above": zero})
    full, left = [], []
    while True:
        heads = rows.groupBy("head").count().where(F.col("count") > container).select("head")
        left.append(rows.join(heads, "head", "left_anti").select(rows.columns))
        moved = saved(rows.join(heads, "head", "left_semi").select(rows.columns), "burst-containers")
        if moved.isEmpty():
            return full, reduce(DataFrame.unionByName, left)
        full.append(moved)
        following = F.xxhash64("head", F.get("turns", F.col("at")))
        rows = (moved.where(F.size("turns") > F.col("at"))
                .select(*(c for c in rows.columns if c not in ("at", "head", "above")),
                        (F.col("at") + 1).alias("at"), following.alias("head"), F.col("head").alias("above")))


def burst_heads(moved: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of burst containers, from their rows and from the top nodes ``below`` them."""
    ended = F.size("turns") == F.col("at")
    own = moved.groupBy("head", "above", F.col("at").alias("depth")).agg(
        F.coalesce(F.max(F.get("sizes", F.col("at") - 1)), F.lit(0)).alias("size"), F.max(F.when(ended, F.col("conv_id"))).alias("end"),
        F.coalesce(F.max(F.when(ended, F.col("n_convs"))), F.lit(0)).alias("n_ended"),
        F.coalesce(F.max(F.when(ended, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    sums = below.groupBy(F.col("above").alias("head")).agg(
        F.min("conv_id").alias("first"), F.sum("n_convs").alias("n"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"))
    nodes = own.join(sums, "head").withColumn("n_convs", F.col("n") + F.col("n_ended"))
    return nodes.select(
        F.least("first", "end").alias("conv_id"), "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"), "ends_sha256", "head", "above")


def prefix_tree(turns: DataFrame, conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (the order; nulls first), ``role`` and ``text``, of which a null counts as
    empty; ``conversations`` has every ``conv_id``, also those without a turn. A node has its smallest ``conv_id``,
    ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens`` (characters that need not be stored again in its subtree) and
    ``ends_sha256``, of the ascending ids of the conversations that end there. Rows with a null ``conv_id`` take no
    part; no conversations give no rows. The turn ids of one conversation must fit in a task.
    """
    rows = distinct_conversations(turns.where("conv_id IS NOT NULL"), conversations.where("conv_id IS NOT NULL"))
    full, left = burst(saved(rows.drop("path", "same"), "distinct-conversations"), container)
    nodes = saved(left.repartition("head").sortWithinPartitions("head", "turns").mapInPandas(swept, TREE), "swept-nodes")
    inner, tops = [nodes.where("head IS NULL").select(COUNTED)], nodes.where("head IS NOT NULL")
    for depth in reversed(range(len(full))):
        below = tops.where(F.col("depth") == depth + 1)
        heads = saved(burst_heads(full[depth], below), "burst-heads")
        parents = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent"))
        inner.append(below.join(parents, "above").withColumn("parent_conv_id", F.col("parent")).select(COUNTED))
        tops = tops.where(F.col("depth") <= depth).unionByName(heads)
    return reduce(DataFrame.unionByName, [*inner, tops.select(COUNTED)])
