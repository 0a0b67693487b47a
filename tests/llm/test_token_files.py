import os
import uuid
import zlib

import numpy as np
from tokenizers import Tokenizer

from spendgrid.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 20_000))
    hashed = token_files.PerfectHash.of(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))
    index = token_files.ShardIndex.load(token_files.ShardIndex.of(keys, keys * 2, keys % 7).arrays())
    starts, sizes = index.find(keys)
    assert (starts == keys * 2).all() and (sizes == keys % 7).all()
    assert (index.find(keys + 1)[0][~np.isin(keys + 1, keys)] == -1).all()


def test_files_hold_what_the_library_encodes(spark, scratch):
    # Invented texts; the third looks like a special token.
    rows = [(5, "one two\n three", 1), (2, None, 2), (5, "again", 3), (None, "no key   here", 4), (9, "<|endoftext|> é中", 5),
            (7, "word " * 30_000, 6), (2**40, "", 7), (0, "zero", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    folder = f"{scratch}/{uuid.uuid4().hex}"
    shards = token_files.write_token_files(docs, folder, PATH, shards=4)
    assert shards.count() > 1
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    want, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.stored_documents(spark, folder).collect()), key=lambda r: r[1]) == want


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"{scratch}/{uuid.uuid4().hex}"
    assert token_files.write_token_files(docs, folder, PATH).count() == 0
    assert token_files.stored_documents(spark, folder).count() == 0
