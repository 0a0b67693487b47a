import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from spendgrid.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Invented fragments that meet every branch of the split pattern.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "\0", "a", "aa", "ab", "the", "'s", "1", "é", "中",
         "😀", "<|endoftext|>", "!", "==", "́"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_random_texts_encode_as_the_library_does(library):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    coder = bpe.codec(RANKS)
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_001, "ab" * 60_000, "".join(random.Random(1).choices("abcdeth", k=40_000))])
def test_very_long_pre_tokens(library, text):
    assert next(bpe.codec(RANKS).encode([text])).tolist() == library.encode_ordinary(text)


def test_digests_of_odd_rows(spark, library):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, "y"), (None, "", "z"), (3, "tail  \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, bpe.round_trip_digests(docs, RANKS).collect()), key=str)
    want = []
    for key, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((key, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert bpe.round_trip_digests(docs.limit(0), RANKS).count() == 0
    with_ids = bpe.with_token_ids(docs, RANKS)
    assert with_ids.columns == [*docs.columns, "token_ids"]
    assert [r.token_ids for r in with_ids.collect()] == [library.encode_ordinary(t or "") for _, t, _ in rows]
