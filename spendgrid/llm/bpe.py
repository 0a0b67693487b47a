"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

The distinct pre-tokens of a batch of texts lie end to end as linked lists of
tokens. Every adjacent pair that the vocabulary can merge waits in the bucket of
its merge rank, as a list position; a two-level bitmap marks the ranks whose
buckets hold something, so the next rank is two find-first-set steps away. One
step merges a whole bucket, and positions whose pair has changed since they were
queued are skipped. The cost grows with the number of merges, so a pre-token of
megabytes is no slower per byte than a short word.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.pieces import Numbers, independent_pieces, spliced

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankBuckets:
    """List positions by merge rank, lowest rank first."""

    def __init__(self):
        self.waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        self.blocks: dict[int, int] = defaultdict(int)  # bit r of block b: rank 256 b + r has positions
        self.top = 0  # bit b: block b has ranks

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            self.waiting[rank].append(positions[a:b])
            self.blocks[rank >> 8] |= 1 << (rank & 255)
            self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        block = (self.top & -self.top).bit_length() - 1
        bits = self.blocks[block]
        rank = block << 8 | (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.top &= self.top - 1
        parts = self.waiting.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


class Merger:
    """Merges pre-tokens by the pair table of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which two neighbouring tokens merge; -1 if they do not."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], -1)

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        size = int(lengths.sum())
        token = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)], -1)
        ends = np.cumsum(lengths)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = before[ends - lengths] = size  # past either end of a piece stands the token -1
        alive = np.ones(size, dtype=bool)
        queued = self.rank_of(token, token[np.minimum(after, size)])  # under which rank each position waits
        queued[size] = -1
        buckets = RankBuckets()
        first = np.flatnonzero(queued >= 0)
        if len(first):
            buckets.put(first, queued[first])
        while buckets.top:
            rank, at = buckets.pop()
            at = at[queued[at] == rank]
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():
                # Overlapping pairs, as in a run of one letter: every other one merges, from the left.
                step = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.append(False, chained), 0, step))
                at = at[(step - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at] = rank
            alive[gone], queued[gone] = False, -1
            follows = after[gone]
            after[at], before[follows] = follows, at
            leads = before[at]
            touched = np.unique(np.concatenate((at, leads[leads < size]))) if len(at) > 1 else np.append(leads[leads < size], at)
            queued[touched] = ranks = self.rank_of(token[touched], token[after[touched]])
            if (some := ranks >= 0).any():
                buckets.put(touched[some], ranks[some])
        kept = np.append(0, np.cumsum(alive))
        return token[:size][alive], kept[ends] - kept[ends - lengths]


class BytePairCodec:
    """Encodes batches of texts to id arrays, and ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = ranks
        self.merge = Merger(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.token_sizes = np.fromiter(map(len, table), dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none. Each distinct pre-token of the batch merges once."""
        pieces, words = Numbers(), Numbers()
        texts = [pieces.of(independent_pieces(t or "")) for t in texts]
        found: list[str] = []
        word_ends_of_pieces = []
        for piece in pieces:
            found += self.split(piece)
            word_ends_of_pieces.append(len(found))
        in_pieces = words.of(found)
        ids, starts, sizes = self._encode_words([w.encode() for w in words])
        ids = spliced(ids, starts, sizes, in_pieces)
        word_ends = np.append(0, np.cumsum(sizes[in_pieces]))
        ends = word_ends[word_ends_of_pieces]
        starts = np.append(0, ends)[:-1]
        for picks in texts:
            yield spliced(ids, starts, ends - starts, picks)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where those of each word start and how many they are."""
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), dtype=np.int32, count=len(words))
        rest = np.flatnonzero(whole < 0)
        merged, counts = self.merge([words[i] for i in rest.tolist()])
        starts, sizes = np.arange(len(words)), np.ones(len(words), dtype=np.int64)
        starts[rest] = len(words) + np.cumsum(counts) - counts
        sizes[rest] = counts
        return np.concatenate((whole, merged)).astype("<u4"), starts, sizes

    def decode(self, ids: np.ndarray) -> bytes:
        return spliced(self.token_bytes, self.token_starts, self.token_sizes, ids).tobytes()


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a rank file, kept for the life of the Python process."""
    return BytePairCodec(read_ranks(path), pattern)


def with_token_ids(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array of int) to each row; a null text has an empty array.

    Rows stay where they are: no shuffle, any further columns pass through, and
    a column already called ``token_ids`` is replaced.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = codec(ranks_path)
        for texts in batches:
            out = pd.Series([None] * len(texts), dtype=object)
            out[:] = [ids.astype(np.int32) for ids in coder.encode(texts)]
            yield out

    return docs.withColumn("token_ids", encode(F.col(text)))


def round_trip_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids and returns digests of both.

    One row per input row, repeated rows included: the key, ``n_tokens``,
    ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the decoded bytes. A null text counts as empty.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(ranks_path)
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest())
                    for ids in coder.encode(batch["text"])]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, key, batch["key"].array)
            yield out

    kind = docs.schema[key].dataType.simpleString()
    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return picked.mapInPandas(digests, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
