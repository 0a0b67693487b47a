"""Cuts texts where a pre-token always starts, so that repeated pieces are encoded once.

The split pattern of byte-level vocabularies attaches a lone space to the word
after it and keeps a lone line break as a pre-token of its own. A text without
three white-space characters in a row (or two at its end) therefore encodes to
the ids of its space- and line-separated pieces, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

CROWDED = re.compile(r"\s\s(?:\s|\Z)|\0")


def independent_pieces(text: str) -> list[str]:
    """Pieces whose ids, end to end, are the ids of the text; a crowded text is one piece."""
    if CROWDED.search(text):
        return [text]
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceCache(dict):
    """Encoded pieces by their text; cleared when it holds ``limit`` of them, so memory stays bounded."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 1_000_000, longest: int = 100):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids


class Numbers(dict):
    """Numbers distinct strings in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


def spliced(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that ``picks`` names, end to end."""
    size = sizes[picks]
    ends = np.cumsum(size)
    return flat[np.repeat(starts[picks] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
