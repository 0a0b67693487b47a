"""Finds passages that documents repeat, by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends wherever it is the lowest of a
window. The hash depends on the last 16 bytes only, so a passage is cut at the same places
in every document, whatever stands before it, and an insertion moves no later cut. Two
windows fit into the shortest passage, so each passage holds a whole chunk. Chunks are
compared by digest across all documents; adjoining repeated chunks make up a passage, which
then grows at both ends for as long as its bytes equal those of the earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spendgrid.llm.tables import saved

GEAR = np.random.default_rng(1).integers(0, 2**16, 256, dtype=np.uint16)
HASHED_BYTES = 16  # that the rolling hash depends on
MIN_PASSAGE_BYTES = 100
WINDOW = (MIN_PASSAGE_BYTES - HASHED_BYTES + 1) // 2


def chunk_ends(raw: bytes, window: int = WINDOW) -> np.ndarray:
    """Positions after which a chunk ends, the end of the text included."""
    rolled = GEAR[np.frombuffer(raw, dtype=np.uint8)]
    for span in (1, 2, 4, 8):  # doubles the bytes that each hash covers, up to 16
        earlier = rolled[:-span] << span
        rolled = rolled.copy()
        rolled[span:] += earlier
    places = np.arange(HASHED_BYTES - 1, len(raw), dtype=np.int64)
    if len(places) < window:
        return np.array([len(raw)])
    lowest, covered = (rolled[HASHED_BYTES - 1 :].astype(np.int64) << 40) - places, 1  # of equal hashes the last
    while covered < window:
        step = min(covered, window - covered)
        lowest, covered = np.minimum(lowest[:-step], lowest[step:]), covered + step
    ends = np.unique(-lowest & (2**40 - 1)) + 1
    return ends if ends[-1] == len(raw) else np.append(ends, len(raw))


def document_chunks(docs: DataFrame) -> DataFrame:
    """``digest``, ``doc_id``, ``at`` and ``size`` (bytes) of every chunk of every text.

    A chunk begins with the bytes hashed for the cut before it, so that none is
    so short that it repeats by chance.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                digests, starts, sizes = [], [], []
                for text in part["text"]:
                    raw = text.encode()
                    ends = chunk_ends(raw)
                    begins = np.maximum(np.append(0, ends[:-1]) - HASHED_BYTES, 0)
                    digests += [xxh3_64_intdigest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                    starts.append(begins)
                    sizes.append(ends - begins)
                yield pd.DataFrame({"digest": np.array(digests, dtype=np.uint64).view(np.int64),
                                    "doc_id": np.repeat(part["doc_id"].array, [len(s) for s in starts]),
                                    "at": np.concatenate(starts), "size": np.concatenate(sizes)})

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id IS NOT NULL AND text != ''").select("doc_id", "text")
    return texts.mapInPandas(cut, f"digest long, doc_id {key}, at long, size long")


def surroundings(docs: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` ``bytes`` that follow each of ``places`` (``doc_id``, ``at``, ``back``), or precede it in reverse if ``back``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text, asked in zip(batch["doc_id"], batch["text"], batch["asked"]):
                raw = text.encode()
                found += [(doc, p["at"], p["back"], raw[max(p["at"] - size, 0) : p["at"]][::-1] if p["back"] else raw[p["at"] : p["at"] + size])
                          for p in asked]
            yield pd.DataFrame(found, columns=["doc_id", "at", "back", "bytes"])

    key = docs.schema["doc_id"].dataType.simpleString()
    asked = places.groupBy("doc_id").agg(F.collect_set(F.struct("at", "back")).alias("asked"))
    return (docs.where("text != ''").select("doc_id", "text").join(asked, "doc_id")
            .mapInPandas(read, f"doc_id {key}, at long, back boolean, bytes binary").distinct())


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """Passages that stood before, in this or another document.

    One row per passage: ``doc_id``, ``start`` and ``length`` in bytes of the UTF-8
    text, and ``first_doc_id``, the document that holds the first occurrence of its
    largest chunk. Occurrences are in order of ``doc_id`` and position; the first is
    not listed. Passages that overlap are listed as one. Every passage of
    ``MIN_PASSAGE_BYTES`` is found; those under ``min_bytes`` are left alone. Null
    and empty texts, and rows without a ``doc_id``, have no passages. Rows that
    repeat a ``doc_id`` are read as one document.
    """

    @F.pandas_udf("long")
    def equal_bytes(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([len(commonprefix([a, b])) for a, b in zip(x, y)], dtype="int64")

    chunks = saved(document_chunks(docs), "chunks")
    often = chunks.groupBy("digest").count().where("count > 1").select("digest")
    repeated = saved(chunks.join(often, "digest"), "repeated-chunks")
    first = repeated.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    later = (repeated.join(first, "digest").where(F.struct("doc_id", "at") != F.col("first"))
             .select("doc_id", "at", "size", F.col("first.doc_id").alias("first_doc_id"), F.col("first.at").alias("first_at")))
    in_order = Window.partitionBy("doc_id").orderBy("at", "size")
    begins = F.coalesce(F.col("at") > F.lag(F.col("at") + F.col("size")).over(in_order), F.lit(True))
    runs = later.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    left = F.struct("at", "first_doc_id", "first_at", F.lit(True).alias("back"))
    right = F.struct((F.col("at") + F.col("size")).alias("at"), "first_doc_id", (F.col("first_at") + F.col("size")).alias("first_at"),
                     F.lit(False).alias("back"))
    borders = saved(runs.groupBy("doc_id", "run")
                    .agg(F.min(left).alias("left"), F.max(right).alias("right"), F.max(F.struct("size", "first_doc_id")).alias("largest"))
                    .select("doc_id", "run", F.col("largest.first_doc_id").alias("source"), F.explode(F.array("left", "right")).alias("border"))
                    .select("doc_id", "run", "source", "border.*"), "passage-borders")
    places = borders.select("doc_id", "at", "back").unionByName(
        borders.select(F.col("first_doc_id").alias("doc_id"), F.col("first_at").alias("at"), "back"))
    # Equal bytes beyond these would hold another repeated chunk.
    around = saved(surroundings(docs, places, MIN_PASSAGE_BYTES), "passage-surroundings")
    earlier = around.select(F.col("doc_id").alias("first_doc_id"), F.col("at").alias("first_at"), "back", F.col("bytes").alias("first_bytes"))
    grown = (borders.join(around, ["doc_id", "at", "back"]).join(earlier, ["first_doc_id", "first_at", "back"])
             .withColumn("more", equal_bytes("bytes", "first_bytes")))
    passages = (grown.groupBy("doc_id", "run")
                .agg(F.max(F.when(F.col("back"), F.col("at") - F.col("more"))).alias("start"),
                     F.min(F.when(~F.col("back"), F.col("at") + F.col("more"))).alias("end"), F.min("source").alias("source"))
                .where(F.col("end") - F.col("start") >= min_bytes))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") >= F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (passages.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(by_start))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max(F.struct(F.col("end") - F.col("start"), "source")).alias("longest"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), F.col("longest.source").alias("first_doc_id")))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the listed passages cut from ``text``; other columns pass through.

    A character cut in two by a passage's border goes with it. Texts without a
    listed passage, null ones included, stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, of_text in zip(texts, spans):
            if text is not None and of_text is not None:
                raw, at, kept = text.encode(), 0, []
                for span in sorted(of_text, key=lambda s: s["start"]):
                    kept.append(raw[at : span["start"]])
                    at = span["start"] + span["length"]
                text = b"".join([*kept, raw[at:]]).decode(errors="ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    return docs.join(spans, "doc_id", "left").select(
        *(cut("text", "_spans").alias(c) if c == "text" else F.col(c) for c in docs.columns))
