"""Quality rules: word and line statistics judged by an isolation forest.

Random axis-parallel splits isolate an unusual document after fewer steps than
an ordinary one. The forest is fitted on the rule statistics of the good documents
in a bounded sample of labelled ones, with splits drawn over the range of the whole
sample, so that bad documents fall where good ones are rare. The path length below
which a document is rejected is the one that tells the labels apart best. Every
document is then judged where it lies, in one pass.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES, TREE_ROWS, TREE_DEPTH = 100, 256, 10
GOOD_WEIGHT = 5  # rejecting a good document is this much worse than keeping a bad one
SAMPLE_ROWS = 20_000  # labelled documents that the forest is fitted on, at most


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    count, covered = 0, 0  # words before ``covered`` are counted or left out already
    for i, window in enumerate(windows):
        if found[window] > 1:
            count += i + 3 - max(i, covered)
            covered = i + 3
    return count


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The statistics of one text, in the order of ``COUNTS``; a null text has no words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    spaces = len(raw) - sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - spaces, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)),
            repeated_words(words))


def rule_shares(counts: pd.DataFrame) -> np.ndarray:
    """Statistics that do not depend on a text's length: the forest's columns.

    Repeated lines show as repeated words, so they have no column of their own.
    """
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    return np.column_stack([
        counts["word_chars"] / words,
        np.minimum(counts["n_symbols"] / words, 1),
        counts["n_repeat_words"] / words,
    ])


def unsplit_length(rows: int) -> float:
    """Average further steps to isolate one of ``rows`` rows."""
    return 0.0 if rows < 2 else 2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: ``column`` and ``split`` of inner nodes, ``length`` of the lowest level."""

    column: np.ndarray
    split: np.ndarray
    length: np.ndarray
    threshold: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
        """Trees over ``rows`` whose splits lie anywhere between ``low`` and ``high``, column by column."""
        inner, leaves = 2**TREE_DEPTH - 1, 2**TREE_DEPTH
        forest = cls(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
        rng = np.random.default_rng(seed)

        def grow(tree: int, node: int, depth: int, part: np.ndarray) -> None:
            if depth == TREE_DEPTH or len(part) < 2:
                first = (node + 1) * 2 ** (TREE_DEPTH - depth) - 1 - inner
                forest.length[tree, first : first + 2 ** (TREE_DEPTH - depth)] = depth + unsplit_length(len(part))
                return
            c = rng.integers(rows.shape[1])
            at = rng.uniform(low[c], high[c])
            forest.column[tree, node], forest.split[tree, node] = c, at
            grow(tree, 2 * node + 1, depth + 1, part[part[:, c] <= at])
            grow(tree, 2 * node + 2, depth + 1, part[part[:, c] > at])

        for tree in range(TREES):
            grow(tree, 0, 0, rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)])
        return forest

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean steps to isolate each row; short paths are anomalies."""
        total = np.zeros(len(rows))
        for column, split, length in zip(self.column, self.split, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(TREE_DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), column[node]] > split[node])
            total += length[node - len(split)]
        return total / len(self.length)

    def calibrate(self, rows: np.ndarray, good: np.ndarray) -> None:
        """Sets the threshold with the best balance of bad rows rejected and good rows lost.

        Without both kinds of labels nothing can be told apart and every row passes.
        """
        if good.all() or not good.any():
            self.threshold = -np.inf
            return
        length = self.path_length(rows)
        order = np.argsort(length, kind="stable")
        length, good = length[order], good[order]
        balance = np.append(0, np.cumsum(~good)) / (~good).sum() \
            - GOOD_WEIGHT * np.append(0, np.cumsum(good)) / good.sum()
        balance[1:-1][length[1:] == length[:-1]] = -np.inf  # equal rows cannot be parted
        cut = int(np.argmax(balance))
        low = length[cut - 1] if cut else -np.inf
        self.threshold = float((low + length[cut]) / 2) if cut < len(length) else np.inf


def passes_base(counts: pd.DataFrame) -> np.ndarray:
    words, repeats = counts["n_words"].to_numpy(), counts["n_repeat_words"].to_numpy()
    return (words >= MIN_WORDS) & (100 * repeats <= MAX_REPEAT_PERCENT * words)


def fit_quality_forest(docs: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """The forest and threshold for ``docs``, from ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``SAMPLE_ROWS`` labels are used, picked by a hash of the document's
    key; only their documents' statistics reach the Spark driver. Labels without
    a document, a key or a quality are ignored. Without any usable good label
    there is no forest.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS)
            yield out.assign(doc_id=batch["doc_id"].array, quality=batch["quality"].array)

    kinds = ", ".join(f"{c} long" for c in COUNTS)
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = chosen.mapInPandas(count, f"{kinds}, doc_id {key}, quality int").toPandas()
    rows = rows[passes_base(rows)].sort_values(["doc_id", *COUNTS, "quality"])
    good = (rows["quality"] == 1).to_numpy()
    if not good.any():
        return None
    shares = rule_shares(rows)
    forest = IsolationForest.fit(shares[good], shares.min(axis=0), shares.max(axis=0))
    forest.calibrate(shares, good)
    return forest


def judge(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The given columns of every row, then the rule counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts more than half of whose
    words repeat; others are kept unless the forest isolates them too fast (all
    are, without a forest). A null text has no words. Given columns that share a
    name with a result are replaced; repeated rows are judged alike.
    """
    results = [*COUNTS, "base_failed", "kept"]
    given = [f for f in docs.schema.fields if f.name not in results]

    def verdicts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["_text"]], columns=COUNTS)
            passed = passes_base(counts)
            kept = passed.copy()
            if forest is not None and passed.any():
                kept[passed] = forest.path_length(rule_shares(counts[passed])) >= forest.threshold
            out = batch.drop(columns="_text").reset_index(drop=True)
            yield pd.concat([out, counts.assign(base_failed=~passed, kept=kept)], axis=1)

    kinds = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in given), *(f"{c} long" for c in COUNTS),
                       "base_failed boolean, kept boolean"])
    return docs.select(*(F.col(f"`{f.name}`") for f in given), F.col("text").alias("_text")).mapInPandas(verdicts, kinds)
