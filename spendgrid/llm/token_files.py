"""Raw token-id files with constant-time access by document key.

Documents are written in key order, one shard per range of keys. A shard is a raw
payload of little-endian ids (16 bits each if the vocabulary fits, else 32) and an
index. The index is a minimal perfect hash: it gives every key of the shard its own
slot in tables of payload offsets, with a few bits per key and no keys stored in
it. A fingerprint in each slot tells keys that the shard does not hold. The list
of shards is a small Parquet table beside them, written once all shards are; files
of a task that was lost and run again are simply not listed.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendgrid.llm.pieces import PieceCache, independent_pieces

SHARDS = "shard int, path string, documents long, tokens long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key; different keys never give the same bits."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    A level is a bit array of twice its keys; keys that fall alone on a bit are
    placed there, the others go on to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(bits, dtype=np.int64) - bits for bits in levels]
        self.first = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = (mixed(keys, len(levels) + 1) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; a key that was not placed gets -1 or the slot of another."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = (mixed(keys[left], level + 1) % np.uint64(len(bits))).astype(np.int64)
            slots[left[bits[at]]] = self.first[level] + before[at[bits[at]]]
            left = left[~bits[at]]
        return slots


class ShardIndex:
    """Payload offsets by key. Of rows with one key the first is found; null keys are not indexed."""

    def __init__(self, hashed: PerfectHash, starts: np.ndarray, sizes: np.ndarray, prints: np.ndarray):
        self.hashed, self.starts, self.sizes, self.prints = hashed, starts, sizes, prints

    @classmethod
    def of(cls, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> ShardIndex:
        keys, first = np.unique(keys, return_index=True)
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.slots(keys))
        return cls(hashed, starts[first][order], sizes[first][order], (mixed(keys, 0) >> np.uint64(32)).astype(np.uint32)[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key; -1 and 0 for keys that are not in the shard."""
        slots = self.hashed.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == (mixed(keys[known], 0) >> np.uint64(32))
        starts, sizes = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        starts[known], sizes[known] = self.starts[slots[known]], self.sizes[slots[known]]
        return starts, sizes

    def arrays(self) -> dict[str, np.ndarray]:
        return {"starts": self.starts, "sizes": self.sizes, "prints": self.prints,
                "level_sizes": np.array([len(x) for x in self.hashed.levels], dtype=np.int64),
                "bits": np.packbits(np.concatenate([*self.hashed.levels, np.zeros(0, bool)]))}

    @classmethod
    def load(cls, arrays: dict[str, np.ndarray]) -> ShardIndex:
        ends = np.cumsum(arrays["level_sizes"])
        bits = np.unpackbits(arrays["bits"]).astype(bool)
        levels = np.split(bits[: ends[-1] if len(ends) else 0], ends[:-1]) if len(ends) else []
        return cls(PerfectHash(levels), arrays["starts"], arrays["sizes"], arrays["prints"])


class Encoder:
    """Packed ids of texts under a tokenizers file with byte-level splitting, each distinct piece encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.pieces = PieceCache(self._encode)

    def _encode(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype=self.width).tobytes()

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, independent_pieces(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept for the life of the Python process."""
    return Encoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      shards: int | None = None) -> DataFrame:
    """Writes the ids of every text, each followed by ``end_id``, to shards under ``folder``; returns their list.

    Rows are in ascending order of ``doc_id`` (a long), nulls first and repeated
    keys by text; a null text is empty. ``folder`` is a new folder that every
    executor reaches. Spark sizes the shards unless their number is given. An
    empty table gives none.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        end = np.array([end_id], dtype=encode.width).tobytes()
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}"
        keys, known, sizes = [], [], []
        with store.open_output_stream(f"{path}.ids") as payload:
            for batch in batches:
                for text in batch["text"]:
                    ids = encode(text or "") + end
                    sizes.append(len(ids) // encode.width.itemsize)
                    payload.write(ids)
                known.append(batch["known"].to_numpy(bool))
                keys.append(batch["key"].to_numpy(np.int64))
        if not sizes:
            store.delete_file(f"{path}.ids")
            return
        keys, known, sizes = np.concatenate(keys), np.concatenate(known), np.array(sizes, dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        index = io.BytesIO()
        np.savez(index, keys=keys, known=known, row_sizes=sizes, width=encode.width.itemsize,
                 **ShardIndex.of(keys[known], starts[known], sizes[known]).arrays())
        with store.open_output_stream(f"{path}.index") as out:
            out.write(index.getbuffer())
        yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "path": [path.rpartition("/")[2]],
                            "documents": [len(sizes)], "tokens": [int(sizes.sum())]})

    ordered = (docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("key"), F.col("doc_id").isNotNull().alias("known"), "text")
               .repartitionByRange(*[shards] * (shards is not None), "known", "key").sortWithinPartitions("known", "key", "text"))
    ordered.mapInPandas(write, SHARDS).write.parquet(f"{folder}/shards.parquet")
    return list_shards(docs.sparkSession, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder with ``start``: the ids in all shards before. One row per shard."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(SHARDS).parquet(f"{folder}/shards.parquet")
            .withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))))


def open_index(folder: str, path: str) -> tuple[ShardIndex, dict[str, np.ndarray]]:
    """The index of a shard, and its arrays with the keys in file order."""
    store, root = FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{path}.index") as file:
        arrays = dict(np.load(io.BytesIO(file.read())))
    return ShardIndex.load(arrays), arrays


def read_ids(folder: str, path: str, start: int, size: int, width: int) -> np.ndarray:
    """``size`` ids of a shard from the id at ``start`` on."""
    store, root = FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{path}.ids") as file:
        file.seek(start * width)
        return np.frombuffer(file.read(size * width), dtype=f"<u{width}")


def stored_documents(spark: SparkSession, folder: str, block: int = 500) -> DataFrame:
    """Reads every document back through the index of its shard.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    Rows without a key, and all but the first of a repeated key, are read in file
    order.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (s for batch in batches for s in batch.itertuples()):
            index, rows = open_index(folder, shard.path)
            keys, known, sizes = rows["keys"], rows["known"], rows["row_sizes"]
            starts = np.cumsum(sizes) - sizes
            keyed = np.flatnonzero(known & np.append(True, keys[1:] != keys[:-1]) | known & np.append(True, ~known[:-1]))
            starts[keyed], sizes[keyed] = index.find(keys[keyed])
            for a in range(0, len(keys), block):
                b = min(a + block, len(keys))
                ids = read_ids(folder, shard.path, starts[a], starts[b - 1] + sizes[b - 1] - starts[a], int(rows["width"]))
                ids, at = ids.astype("<u4"), starts[a:b] - starts[a]
                yield pd.DataFrame({
                    "doc_id": pd.arrays.IntegerArray(keys[a:b].copy(), ~known[a:b]),
                    "start": shard.start + starts[a:b], "n_tokens": sizes[a:b],
                    "ids_crc32": [zlib.crc32(ids[i : i + n].tobytes()) for i, n in zip(at, sizes[a:b])]})

    shards = list_shards(spark, folder)
    return shards.repartition("shard").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
