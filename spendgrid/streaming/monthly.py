"""A monthly cost table kept current while export files stream in.

The stream carries ``export_files`` rows as files arrive. Each micro-batch
(in ``foreachBatch``) loads the new files' lines through the exactly-once
batch loader, reduces them to one contribution row per month, service and
instance, and then recomputes the months it touched from all committed
contributions, writing a new version of those months' rows to the monthly
table: an upsert by ``billing_month`` where readers take each month's latest
version. A late file for an old month simply touches that month again.

What is new is decided by file id and by the commits of the state folder, never
by the number of a micro-batch: a stream restarted with a new checkpoint counts
its batches from zero again, offers old files once more and still loses none.
All writes append under a fresh try id and become visible through commit rows
written last, so a micro-batch that Structured Streaming redoes after a restart
neither double counts nor needs to remove anything. One stream at a time may
write to a state folder. Months are
recomputed from the contributions, which are far smaller than the lines, so
a late file costs work in proportion to its month's distinct services and
instances, not to the month's lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import EXACT_SUM_TYPE, rounded_sum
from ..schema import LINE_SCHEMA_DDL
from .incremental import ATTEMPT, BATCH, commits, ingest_increments, read_parquet_or_empty

TRY = "month_try"
MONTHLY_SCHEMA = (
    "total_cost double, original_cost double, unique_services bigint, "
    "unique_instances bigint, is_partial boolean, load_batch bigint, billing_month string, month_try string"
)
CONTRIB_SCHEMA = (
    "service_name string, instance_name string, cost decimal(38,12), original_cost decimal(38,12), "
    "is_partial boolean, billing_month string, month_try string"
)
COMMIT_SCHEMA = "load_attempt string, load_batch bigint, month_try string"


def _paths(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {"table": f"{base}/ingest", "contrib": f"{base}/contributions", "monthly": f"{base}/monthly",
            "commits": f"{base}/_month_commits"}


def _committed_part(spark: SparkSession, paths: dict[str, str], part: str, schema: str) -> DataFrame:
    tries = read_parquet_or_empty(spark, paths["commits"], COMMIT_SCHEMA).select(TRY).distinct()
    return read_parquet_or_empty(spark, paths[part], schema).join(tries, TRY, "left_semi")


def upsert_batch(files: DataFrame, raw_lines: DataFrame, state_dir: str) -> None:
    """Load the arrived ``files`` that are new and bring the months they touch up to date.

    Loads that a stopped run committed without updating their months are made good too.
    """
    paths = _paths(state_dir)
    spark = files.sparkSession
    ingest_increments(files, raw_lines, paths["table"])
    applied = read_parquet_or_empty(spark, paths["commits"], COMMIT_SCHEMA).select(ATTEMPT)
    waiting = commits(spark, paths["table"]).select(ATTEMPT, BATCH).join(applied, ATTEMPT, "left_anti")
    loads = waiting.collect()
    if not loads:
        return
    version = max(r[BATCH] for r in loads)
    this_try = f"{version:09d}-{uuid.uuid4().hex[:12]}"

    loaded = read_parquet_or_empty(spark, f"{paths['table']}/lines", f"{LINE_SCHEMA_DDL}, {ATTEMPT} string")
    contrib = (
        # Named attempts are folders: the lines of earlier batches are not read again.
        loaded.where(F.col("billing_month").isNotNull() & F.col(ATTEMPT).isin([r[ATTEMPT] for r in loads]))
        .groupBy("billing_month", "service_name", "instance_name")
        .agg(
            F.sum(F.col("cost").cast(EXACT_SUM_TYPE)).alias("cost"),
            F.sum(F.col("original_cost").cast(EXACT_SUM_TYPE)).alias("original_cost"),
            F.bool_or("is_partial_month").alias("is_partial"),
        )
        .withColumn(TRY, F.lit(this_try))
    )
    contrib.write.mode("append").partitionBy("billing_month", TRY).parquet(paths["contrib"])
    new = read_parquet_or_empty(spark, paths["contrib"], CONTRIB_SCHEMA).where(F.col(TRY) == this_try)
    months = (
        _committed_part(spark, paths, "contrib", CONTRIB_SCHEMA).unionByName(new)
        # A join on the partition column: folders of other months are pruned.
        .join(new.select("billing_month").distinct(), "billing_month", "left_semi")
        .groupBy("billing_month")
        .agg(
            rounded_sum("cost").alias("total_cost"),
            rounded_sum("original_cost").alias("original_cost"),
            F.countDistinct("service_name").alias("unique_services"),
            F.countDistinct("instance_name").alias("unique_instances"),
            F.bool_or("is_partial").alias("is_partial"),
        )
        .withColumns({BATCH: F.lit(version).cast("bigint"), TRY: F.lit(this_try)})
    )
    months.write.mode("append").partitionBy("billing_month", TRY).parquet(paths["monthly"])
    waiting.withColumn(TRY, F.lit(this_try)).coalesce(1).write.mode("append").parquet(paths["commits"])


def start_monthly_totals_stream(file_stream: DataFrame, raw_lines: DataFrame, state_dir: str,
                                checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the upserting stream over a streaming DataFrame of export_files rows.

    ``available_now`` processes what has arrived, in micro-batches, and stops;
    otherwise the query keeps running on the default trigger.
    """
    writer = (
        file_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, _: upsert_batch(df, raw_lines, state_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly table: the latest committed version of every loaded month."""
    paths = _paths(state_dir)
    versions = _committed_part(spark, paths, "monthly", MONTHLY_SCHEMA)
    # One row per month and version: the window sees one month's versions only.
    latest = Window.partitionBy("billing_month").orderBy(F.desc(BATCH))
    return (
        versions.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1)
        .select("billing_month", "total_cost", "original_cost", "unique_services", "unique_instances",
                "is_partial")
    )
