"""The corpus jobs: each applies one operator to the tables of a folder.

Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import bpe, chunks, jaccard, lines, mixing, quality, simhash, token_counts, token_files, topk
from spendgrid.llm.tables import corpus_table
from spendgrid.session import job_folder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encodes and decodes every document with a byte-level vocabulary; digests of ids and bytes."""
    return bpe.round_trip_digests(corpus_table(spark, folder, "documents"), ranks or vocabulary("byte_bpe_50k.tiktoken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(corpus_table(spark, folder, "documents"), shingle=3)


def piece_token_counts(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document, with those too long for a context of ``limit`` tokens marked."""
    return token_counts.token_counts(corpus_table(spark, folder, "documents"), model or vocabulary("piece_bpe_32k.model"), limit)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    forest = quality.fit_quality_forest(docs, corpus_table(spark, folder, "labels"))
    return quality.judge(docs, forest).drop("text")


def nearest_vectors(spark: SparkSession, folder: str, every: int = 100, k: int = 10) -> DataFrame:
    """The highest inner products of every hundredth vector with all others, on components in 1/1024."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", topk.whole_components("embedding").alias("vector"))
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def token_file_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Writes all documents as raw token ids and returns what the files hold of each."""
    out = out or job_folder(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, folder, "documents"), out, tokenizer or vocabulary("byte_bpe_50k.json"))
    return token_files.stored_documents(spark, out)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reading order of all documents that mixes their sources by the square root of their size."""
    docs = corpus_table(spark, folder, "documents")
    return mixing.mixed_order(docs, mixing.tempered_shares(docs)).select("doc_id", "source", "slot", "place")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that stood before."""
    return chunks.repeated_passages(corpus_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stood before, equal or similar."""
    return lines.without_repeated_lines(corpus_table(spark, folder, "documents"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared sequences of five words."""
    return jaccard.similar_groups(corpus_table(spark, folder, "documents"))
