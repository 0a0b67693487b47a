"""Incremental loading of export files into a lines table, exactly once.

Files are loaded in arrival order (``arrived_at``, then ``file_id``), a batch
at a time. A table folder holds:

* ``lines/``: the loaded lines, partitioned by ``billing_month`` and the
  ``load_attempt`` that wrote them;
* ``_rejected/``: files of an attempt that had no lines, with the reason;
* ``_files/``: the file ids each attempt loaded;
* ``_batches/``: one commit row per batch naming the attempt that completed
  it and the arrival position of its last file, written last.

Everything is appended and nothing is ever replaced or removed. Each try of a
batch writes under a new attempt id; only the attempt named by the batch's
commit row is read, so the leftovers of a try that stopped before its commit
stay invisible. A batch that already has a commit row is never loaded again,
the next batch starts after the last committed arrival position, and a file
offered again is skipped by checking its id against the committed files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LINE_COLUMNS, LINE_SCHEMA_DDL
from ..sources.exports import load_lines, name_matches_exports, unique_lines_by_month

log = logging.getLogger(__name__)

BATCH = "load_batch"
ATTEMPT = "load_attempt"
FILES_SCHEMA = "file_id bigint, load_attempt string"
BATCHES_SCHEMA = (
    "load_attempt string, last_arrived_at timestamp, last_file_id bigint, file_count bigint, load_batch bigint"
)
REJECTED_SCHEMA = "file_id bigint, file_name string, reason string, load_attempt string"


def _path(table_dir: str, part: str) -> str:
    return f"{table_dir.rstrip('/')}/{part}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Commit rows, one per committed batch."""
    return read_parquet_or_empty(spark, _path(table_dir, "_batches"), BATCHES_SCHEMA)


def _committed_through(spark: SparkSession, table_dir: str) -> int:
    last = commits(spark, table_dir).agg(F.max(BATCH)).first()[0]
    return -1 if last is None else last


def _committed_part(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    table = read_parquet_or_empty(spark, _path(table_dir, part), schema)
    # A join on the partition column: folders of attempts without a commit row are pruned.
    return table.join(commits(spark, table_dir).select(ATTEMPT), ATTEMPT, "left_semi")


def read_loaded_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines of committed batches, one row per loaded file line."""
    lines = _committed_part(spark, table_dir, "lines", f"{LINE_SCHEMA_DDL}, {ATTEMPT} string")
    return lines.select(*LINE_COLUMNS)


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined files of committed batches with the reason."""
    return _committed_part(spark, table_dir, "_rejected", REJECTED_SCHEMA).drop(ATTEMPT)


def _append(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def load_file_batch(files: DataFrame, raw_lines: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Load the given export files as batch ``batch_id`` and commit it.

    ``files`` holds export_files rows chosen for this batch. Files that do not match the export name pattern are ignored,
    files of committed batches are skipped and files without lines are
    quarantined. When the batch is already committed nothing is written and
    its committed lines are returned. Returns the batch's lines as written, to be cached on first use and
    tagged with their ``load_attempt``; the caller unpersists them.
    """
    spark = files.sparkSession
    done = commits(spark, table_dir).where(F.col(BATCH) == batch_id).collect()
    if done:
        lines = read_parquet_or_empty(spark, _path(table_dir, "lines"), f"{LINE_SCHEMA_DDL}, {ATTEMPT} string")
        return lines.where(F.col(ATTEMPT) == done[0][ATTEMPT]).persist()

    attempt = f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"
    tag = F.lit(attempt).alias(ATTEMPT)
    candidates = files.where(name_matches_exports(F.col("file_name"))).dropDuplicates(["file_id"])
    loaded_before = _committed_part(spark, table_dir, "_files", FILES_SCHEMA)
    new = candidates.join(loaded_before.select("file_id"), "file_id", "left_anti")
    _append(new.select("file_id", tag), _path(table_dir, "_files"), [ATTEMPT])
    # Read back by attempt: what follows stays the same once the batch is committed.
    ids = (read_parquet_or_empty(spark, _path(table_dir, "_files"), FILES_SCHEMA)
           .where(F.col(ATTEMPT) == attempt).select("file_id"))
    batch_files = candidates.join(ids, "file_id", "left_semi").persist()
    lines = raw_lines.join(ids, "file_id", "left_semi").select(raw_lines.columns)
    loaded = unique_lines_by_month(load_lines(batch_files, lines, unique=False)).withColumn(ATTEMPT, F.lit(attempt))
    _append(loaded, _path(table_dir, "lines"), ["billing_month", ATTEMPT])
    loaded = (read_parquet_or_empty(spark, _path(table_dir, "lines"), f"{LINE_SCHEMA_DDL}, {ATTEMPT} string")
              .where(F.col(ATTEMPT) == attempt).select(*LINE_COLUMNS, ATTEMPT))

    with_lines = loaded.select("file_id").distinct()
    rejected = batch_files.join(with_lines, "file_id", "left_anti").select(
        "file_id", "file_name", F.lit("no_rows").alias("reason"), tag
    )
    _append(rejected, _path(table_dir, "_rejected"), [ATTEMPT])

    last = batch_files.agg(
        F.max(F.struct("arrived_at", "file_id")).alias("last"), F.count(F.lit(1)).alias("file_count")
    )
    commit = last.select(
        tag, F.col("last.arrived_at").alias("last_arrived_at"), F.col("last.file_id").alias("last_file_id"),
        "file_count", F.lit(batch_id).cast("bigint").alias(BATCH),
    )
    _append(commit.coalesce(1), _path(table_dir, "_batches"), [BATCH])
    batch_files.unpersist()
    return loaded.persist()


def next_batch_files(files: DataFrame, table_dir: str, batch_files: int | None = None) -> DataFrame:
    """Matching files that no committed batch holds, in arrival order; ``batch_files`` of them if given.

    A file counts as new until it is committed, whatever its arrival time says.
    """
    spark = files.sparkSession
    matching = files.where(name_matches_exports(F.col("file_name")))
    loaded = _committed_part(spark, table_dir, "_files", FILES_SCHEMA).select("file_id")
    pending = matching.join(loaded, "file_id", "left_anti").orderBy("arrived_at", "file_id")
    return pending if batch_files is None else pending.limit(batch_files)


def ingest_increments(files: DataFrame, raw_lines: DataFrame, table_dir: str,
                      batch_files: int | None = None, max_batches: int | None = None) -> int:
    """Load not yet committed files in arrival order, all at once or ``batch_files`` per batch.

    Stops when every file is committed or after ``max_batches`` batches and
    returns the number of batches run. Calling it again resumes after the
    last committed batch; a batch left without a commit by a stop is tried
    again under a new attempt.
    """
    spark = files.sparkSession
    done = 0
    while max_batches is None or done < max_batches:
        chosen = next_batch_files(files, table_dir, batch_files).persist()
        if chosen.isEmpty():
            chosen.unpersist()
            break
        batch_id = _committed_through(spark, table_dir) + 1
        load_file_batch(chosen, raw_lines, table_dir, batch_id).unpersist()
        chosen.unpersist()
        done += 1
        log.info("committed load batch %d", batch_id)
    return done
