"""SimHash near-duplicates through an inverted index of byte positions.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 3 of
their 8 bytes, so they share at least 5 positional bytes, and at least 3 of those
lie in the same half. The index therefore files each distinct fingerprint under
the 8 choices of three bytes of one half. Inside an index entry the shared bytes
of each pair are tallied, pairs below 5 are dropped and the rest are verified bit
by bit. An entry that has become crowded is divided by two further shared bytes,
which every wanted pair also has, so entries stay small however many documents
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendgrid.llm.components import connected_components
from spendgrid.llm.tables import saved

MAX_BITS = 3  # the index is complete up to this distance
MIN_SHARED_BYTES = 8 - MAX_BITS
CROWDED_ENTRY = 2_000  # fingerprints in an index entry from which it is divided
THREES = [three for half in (range(4), range(4, 8)) for three in combinations(half, 3)]


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; zero without words.

    A bit is set if it is set in more than half the shingle hashes (XXH64),
    repeats included. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(w), seed) for w in windows], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``simhash`` (the 64 bits as a long) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "simhash": bits.view(np.int64)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(compute, f"doc_id {key}, simhash long")


def _entries(choices: list[tuple[int, ...]]) -> Column:
    """An index entry for each choice of byte positions: the set of positions as bits, and what stands there."""
    def entry(positions: tuple[int, ...]) -> Column:
        mask = sum(255 << 8 * p for p in positions)
        standing = F.col("simhash").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))
        return F.struct(F.lit(_position_set(positions)).alias("at"), standing.alias("bytes"))

    return F.array(*map(entry, choices))


def _position_set(positions: tuple[int, ...]) -> int:
    return sum(1 << p for p in positions)


def coarse_entries() -> Column:
    """The index entries of a ``simhash``: each choice of three bytes of one half."""
    return _entries(THREES)


def finer_entries() -> Column:
    """The entries that divide the one called ``at``, by each choice of two further bytes."""
    finer = F.lit(None)
    for three in THREES:
        fives = [(*three, *two) for two in combinations(sorted({*range(8)} - {*three}), 2)]
        finer = F.when(F.col("at") == _position_set(three), _entries(fives)).otherwise(finer)
    return finer


def positional_index(prints: DataFrame, crowded: int = CROWDED_ENTRY) -> DataFrame:
    """Files the rows of ``prints`` (distinct ``simhash``, any further columns) under ``at`` and ``bytes``.

    Any two rows within ``MAX_BITS`` bits of each other share an entry; a row may
    be in an entry twice.
    """
    columns = [F.col(c) for c in prints.columns]
    index = prints.select(*columns, F.explode(coarse_entries()).alias("entry")).select(*columns, "entry.*")
    full = index.groupBy("at", "bytes").count().where(F.col("count") > crowded).select("at", "bytes")
    divided = index.join(full, ["at", "bytes"], "left_semi").select(*columns, F.explode(finer_entries()).alias("entry"))
    return (index.join(full, ["at", "bytes"], "left_anti").select(*columns, "at", "bytes")
            .unionByName(divided.select(*columns, "entry.*")))


def entry_links(entry: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is within ``MAX_BITS`` in each entry, never more than an entry has rows.

    ``entry`` numbers the entries in ascending order. Rows are compared with the
    next row of their entry, then the next but one, and so on; a pair already
    connected through others adds no link.
    """
    root = np.arange(len(prints))
    links = []

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for step in range(1, len(prints)):
        left = np.flatnonzero(entry[step:] == entry[:-step])
        if not len(left):
            break
        left = left[root[left] != root[left + step]]
        differ = prints[left] ^ prints[left + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        left, differ = left[shared >= MIN_SHARED_BYTES], differ[shared >= MIN_SHARED_BYTES]
        left = left[np.bitwise_count(differ) <= MAX_BITS]
        for i in left.tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(left):
            while (root[root] != root).any():
                root = root[root]
    return links


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of the entries in rows sorted by entry; an entry may go on in the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = ((rows["at"] != rows["at"].shift()) | (rows["bytes"] != rows["bytes"].shift())).to_numpy()
        last = int(np.flatnonzero(new)[-1]) if len(rows) else 0
        rest = rows.iloc[last:]
        yield _links_of(rows.iloc[:last], new[:last])
    if rest is not None:
        yield _links_of(rest, np.zeros(len(rest), bool))


def _links_of(rows: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
    links = entry_links(np.cumsum(new), rows["simhash"].to_numpy().view(np.uint64))
    first = rows["first"].to_numpy()
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": first[pairs[:, 0]], "b": first[pairs[:, 1]]})


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most 3 bits are linked; a component
    is what links connect, named by its smallest ``doc_id``. Exact copies and
    texts without words share a fingerprint and so a component. A repeated row
    gives a repeated result. A row whose ``doc_id`` is null belongs to the
    component of its fingerprint but connects no other fingerprints; its
    component is null if no row with a key has that fingerprint.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    index = positional_index(distinct.where("first IS NOT NULL"))
    key = docs.schema["doc_id"].dataType.simpleString()
    links = (index.repartition("at", "bytes").sortWithinPartitions("at", "bytes", "simhash")
             .mapInPandas(_linked, f"a {key}, b {key}"))
    roots = connected_components(links)
    groups = (distinct.join(roots, F.col("first") == F.col("node"), "left")
              .select("simhash", F.coalesce("root", "first").alias("component_id")))
    return prints.join(groups, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: one with the smallest ``doc_id``.

    All columns pass through. Rows that repeat a ``doc_id`` or have none are
    grouped by their text like all others; one without a ``doc_id`` stays only
    if its whole group has none.
    """
    parts = [F.col("doc_id").isNull(), F.col("text").isNull(), "doc_id", "text"]
    # Two hashes of 64 bits name a row; rows equal in both columns share the name.
    name = F.concat_ws("-", F.hex(F.xxhash64(*parts)), F.hex(F.xxhash64(F.lit(1), *parts)))
    rows = docs.withColumn("_row", name)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle)
    members = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id").distinct(), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row").dropDuplicates(["_row"]).select(docs.columns)
