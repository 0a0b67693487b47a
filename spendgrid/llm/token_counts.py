"""Token counts of whole texts under a piece model, without encoding whole texts.

A piece model that never joins a character to the space after it encodes each
space-led word by itself, so a text's count is the sum of its words' counts.
``PieceCounts`` proves that from the vocabulary when it is built, and also proves
which vocabulary strings encode alone as one token: those words count one
without any merging. Only the remaining distinct words go through the merger.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how piece models write a space


class PieceCounts(dict):
    """Tokens of a word with one space before it, by the word.

    Words met outside the vocabulary are kept too, up to ``limit`` of them at a
    time, so memory stays bounded.
    """

    def __init__(self, model_path: str, limit: int = 1_000_000, longest: int = 100):
        model = SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model joins text across spaces; words cannot be counted alone")
        if model.encode(" a  b ", out_type=str) != model.encode(f"{SPACE}a{SPACE}{SPACE}b{SPACE}", out_type=str) \
                or "".join(model.encode(" a  b ", out_type=str)) != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model changes white space; words cannot be counted alone")
        words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and SPACE not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, model.encode(words)) if len(ids) == 1}
        self.whole[""] = 1  # a space with no word after it
        super().__init__(self.whole)
        self.encode, self.limit, self.longest = model.encode, limit, longest

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word))
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.whole)
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def piece_counts(model_path: str) -> PieceCounts:
    """The counts of a model file, kept for the life of the Python process."""
    return PieceCounts(model_path)


def token_counts(docs: DataFrame, model_path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Counts have no begin or end token. A null text counts as empty: no bytes and
    no tokens. Repeated rows stay; other columns are not read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = piece_counts(model_path)
        for batch in batches:
            tokens = [counts.count(t or "") for t in batch["text"]]
            yield pd.DataFrame({key: batch["key"].array, "n_bytes": batch["n_bytes"].array, "n_tokens": tokens})

    kind = docs.schema[key].dataType.simpleString()
    picked = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = picked.mapInPandas(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
