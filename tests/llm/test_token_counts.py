import os
import random

from sentencepiece import SentencePieceProcessor

from spendgrid.llm.token_counts import PieceCounts, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Invented fragments, with strings that look like special tokens.
PARTS = [" ", "  ", "\n", "\t", "\xa0", "\0", "a", "the", "and", "1", "é", "中", "😀", "<s>", "</s>", "<unk>", "<0x0A>", "▁", "▁▁", "!"]


def test_counts_equal_the_library(monkeypatch):
    library, counts = SentencePieceProcessor(model_file=MODEL), PieceCounts(MODEL, limit=16_000)
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 20)))
        assert counts.count(text) == len(library.encode(text)), repr(text)
    assert len(counts) <= 16_000


def test_shortcut_holds_only_words_that_are_one_token():
    library, counts = SentencePieceProcessor(model_file=MODEL), PieceCounts(MODEL)
    assert len(counts.whole) > 10_000
    assert all(len(library.encode(w)) == 1 for w in counts.whole if w)


def test_odd_rows(spark):
    rows = [(1, "word " * 6000, 0), (2, None, 1), (2, None, 1), (None, "", 2), (3, "é", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(docs, MODEL, 4096).collect()), key=str)
    library = SentencePieceProcessor(model_file=MODEL)
    want = [(k, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for k, t, _ in rows]
    assert got == sorted(want, key=str)
    assert token_counts(docs.limit(0), MODEL, 4096).count() == 0
