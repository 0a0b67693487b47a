"""Exactly-once incremental loading and the upserting monthly stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import FILES_SCHEMA, HEADER, RAW_LINE_SCHEMA, raw_line, rows_of
from spendgrid.operators.analysis import monthly_totals
from spendgrid.sources.exports import load_lines
from spendgrid.streaming.incremental import (ingest_increments, load_file_batch, next_batch_files,
                                             read_loaded_lines, read_rejected)
from spendgrid.streaming.monthly import read_monthly_totals, start_monthly_totals_stream

T0 = dt.datetime(2025, 1, 1)
KEYS = "Billing Month,Created Time,Currency Rate"


@pytest.fixture()
def exports(spark):
    files, lines = [], []
    for i in range(1, 13):
        month = f"2025-{(i % 4) + 1:02d}"
        name = f"acct{i % 3}-instances-{month}.csv" if i != 5 else "acct-summary-2025-01.csv"
        files.append((i, name, T0 + dt.timedelta(days=(37 * i) % 50, seconds=i), KEYS,
                      f"{month},2025-06-01T00:00:00Z,2", HEADER))
        if i != 7:
            for n in range(1, 4):
                lines.append(raw_line(i, n, instance_name=f"inst-{n}", service_name=f"svc-{i % 2}",
                                      cost=str(i * 10 + n), original_cost=str(i * 11 + n)))
    # Replayed copies of one line and an identical line under another number.
    lines.append(raw_line(3, 1, instance_name="inst-1", service_name="svc-1", cost="31", original_cost="34"))
    lines.append(raw_line(3, 9, instance_name="inst-1", service_name="svc-1", cost="31", original_cost="34"))
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, RAW_LINE_SCHEMA)


def test_batches_in_arrival_order_with_restarts(spark, exports, scratch):
    files, lines = exports
    table = os.path.join(scratch, "lines")
    first = [r["file_id"] for r in next_batch_files(files, table, 4).collect()]
    ordered = [r["file_id"] for r in files.where(~F.col("file_name").contains("summary"))
               .orderBy("arrived_at", "file_id").collect()]
    assert first == ordered[:4]
    assert ingest_increments(files, lines, table, batch_files=4, max_batches=1) == 1
    assert ingest_increments(files, lines, table, batch_files=3, max_batches=2) == 2
    assert ingest_increments(files, lines, table, batch_files=5) == 1
    assert ingest_increments(files, lines, table, batch_files=5) == 0
    assert rows_of(read_loaded_lines(spark, table)) == rows_of(load_lines(files, lines))
    assert rows_of(read_rejected(spark, table)) == [(7, "acct1-instances-2025-04.csv", "no_rows")]


def test_redone_batch_after_a_stop_and_reoffered_files(spark, exports, scratch):
    files, lines = exports
    table = os.path.join(scratch, "lines")
    ingest_increments(files, lines, table, batch_files=4, max_batches=1)
    before = read_loaded_lines(spark, table).count()
    # A stop after the lines of batch 1 were written but before its commit:
    # readers do not see them, and the batch is tried again under a new
    # attempt, the stopped one staying unread.
    chosen = next_batch_files(files, table, 4)
    half = load_lines(chosen, lines).withColumn("load_attempt", F.lit("000000001-stopped"))
    half.write.mode("append").partitionBy("billing_month", "load_attempt").parquet(os.path.join(table, "lines"))
    assert read_loaded_lines(spark, table).count() == before
    ingest_increments(files, lines, table, batch_files=4)
    # Offering every file again loads nothing more, and a committed batch is
    # not loaded twice.
    load_file_batch(files, lines, table, 99).unpersist()
    load_file_batch(files, lines, table, 0).unpersist()
    assert rows_of(read_loaded_lines(spark, table)) == rows_of(load_lines(files, lines))


def test_stream_upserts_months_and_survives_restart(spark, exports, scratch):
    files, lines = exports
    landing = os.path.join(scratch, "landing")
    ordered = files.orderBy("arrived_at", "file_id").collect()
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")

    def land(rows, n):
        path = os.path.join(landing, f"arrival-{n:03d}")
        spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.parquet(path)

    def run(checkpoint=checkpoint):
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        start_monthly_totals_stream(stream, lines, state, checkpoint).awaitTermination()

    land(ordered[:5], 0)
    land(ordered[5:8] + ordered[:1], 1)
    run()
    partial = rows_of(read_monthly_totals(spark, state).drop("is_partial"))
    assert partial == rows_of(monthly_totals(load_lines(spark.createDataFrame(ordered[:8], FILES_SCHEMA), lines)))
    land(ordered[8:], 2)
    run()
    expected = rows_of(monthly_totals(load_lines(files, lines)))
    assert rows_of(read_monthly_totals(spark, state).drop("is_partial")) == expected
    # A new checkpoint counts batches from zero again and offers all files once more.
    late = (40, "acct1-instances-2025-02.csv", T0, KEYS, "2025-02,2025-06-01T00:00:00Z,2", HEADER)
    lines = lines.unionByName(spark.createDataFrame([raw_line(40, 1, instance_name="late", cost="8")], RAW_LINE_SCHEMA))
    land([late], 3)
    run(os.path.join(scratch, "new-checkpoint"))
    expected = rows_of(monthly_totals(load_lines(files.unionByName(spark.createDataFrame([late], FILES_SCHEMA)), lines)))
    assert rows_of(read_monthly_totals(spark, state).drop("is_partial")) == expected
