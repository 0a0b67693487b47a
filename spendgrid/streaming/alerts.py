"""Alerts when a cost group goes over its monthly budget, while export files stream in.

Each micro-batch loads the new files' lines through the exactly-once batch loader and
reduces them to one cost per group, month and file. For the groups and months it touches,
these costs are added up in the order in which the files arrived. The first file after which
the sum is over the budget gives the alert, so the alerts do not depend on how the files
were divided into batches, as long as they come in order.

As in :mod:`spendgrid.streaming.monthly`, everything is appended under a try id and counts once a
commit row, written last, names it. A batch that is redone after a stop neither loses nor
repeats an alert, and a group and month that has an alert gets no other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import allocation as AL
from ..operators import budget as BU
from ..schema import LINE_SCHEMA_DDL
from .incremental import ATTEMPT, BATCH, commits, ingest_increments, read_parquet_or_empty

TRY = "alert_try"
KEY = ["group_name", "billing_month"]
COST_SCHEMA = f"group_name string, file_id bigint, arrived_at timestamp, cost double, billing_month string, {TRY} string"
ALERT_SCHEMA = ("group_name string, billing_month string, budget double, file_id bigint, alerted_at timestamp, "
                f"actual_at_alert double, {TRY} string")
ARRIVAL_SCHEMA = "file_id bigint, arrived_at timestamp"


def _committed(spark: SparkSession, state_dir: str, part: str, schema: str) -> DataFrame:
    tries = read_parquet_or_empty(spark, f"{state_dir}/_commits", f"{ATTEMPT} string, {TRY} string").select(TRY).distinct()
    return read_parquet_or_empty(spark, f"{state_dir}/{part}", schema).join(tries, TRY, "left_semi")


def first_breaches(costs: DataFrame, budgets: DataFrame) -> DataFrame:
    """The first file, by arrival, after which each group and month is over its budget.

    ``costs`` has one ``cost`` per group, month and file. Credits count, also those that come later and take
    the sum below the budget again: they withdraw no alert.
    """
    arrived = Window.partitionBy(*KEY).orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    limits = budgets.where("NOT is_unlimited").select(*KEY, "budget")
    over = costs.withColumn("actual", F.sum("cost").over(arrived)).join(limits, KEY).where("actual > budget")
    first = F.min(F.struct("arrived_at", "file_id", "actual", "budget")).alias("first")
    return over.groupBy(*KEY).agg(first).select(
        *KEY, "first.budget", "first.file_id", F.col("first.arrived_at").alias("alerted_at"), F.col("first.actual").alias("actual_at_alert"))


def alert_batch(files: DataFrame, raw_lines: DataFrame, plan: list[AL.GroupRules], budgets: DataFrame, state_dir: str) -> None:
    """Load the arrived ``files`` that are new and write the alerts they cause.

    Loads that a stopped run committed without writing their alerts are made good too.
    """
    spark = files.sparkSession
    files.select("file_id", "arrived_at").write.mode("append").parquet(f"{state_dir}/arrivals")
    ingest_increments(files, raw_lines, f"{state_dir}/ingest")
    applied = read_parquet_or_empty(spark, f"{state_dir}/_commits", f"{ATTEMPT} string, {TRY} string").select(ATTEMPT)
    waiting = commits(spark, f"{state_dir}/ingest").select(ATTEMPT, BATCH).join(applied, ATTEMPT, "left_anti").persist()
    attempts = [r[ATTEMPT] for r in waiting.collect()]
    if not attempts:
        return
    this_try = uuid.uuid4().hex

    loaded = read_parquet_or_empty(spark, f"{state_dir}/ingest/lines", f"{LINE_SCHEMA_DDL}, {ATTEMPT} string")
    # Named attempts are folders: the lines of earlier batches are not read again.
    new_lines = loaded.where(F.col("billing_month").isNotNull() & F.col(ATTEMPT).isin(attempts))
    arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{state_dir}/arrivals").groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
    costs = (AL.group_line_membership(AL.with_groups(new_lines, plan)).groupBy(*KEY, "file_id").agg(F.sum("cost").alias("cost"))
             .join(arrivals, "file_id").withColumn(TRY, F.lit(this_try)))
    costs.write.mode("append").partitionBy("billing_month", TRY).parquet(f"{state_dir}/costs")

    new = read_parquet_or_empty(spark, f"{state_dir}/costs", COST_SCHEMA).where(F.col(TRY) == this_try)
    touched = _committed(spark, state_dir, "costs", COST_SCHEMA).unionByName(new).join(new.select(*KEY).distinct(), KEY, "left_semi")
    known = _committed(spark, state_dir, "alerts", ALERT_SCHEMA).select(*KEY)
    alerts = first_breaches(touched, budgets).join(known, KEY, "left_anti")
    alerts.withColumn(TRY, F.lit(this_try)).write.mode("append").partitionBy(TRY).parquet(f"{state_dir}/alerts")
    waiting.select(ATTEMPT, F.lit(this_try).alias(TRY)).coalesce(1).write.mode("append").parquet(f"{state_dir}/_commits")
    waiting.unpersist()


def start_budget_alerts(file_stream: DataFrame, raw_lines: DataFrame, rules: DataFrame, budget_entries: DataFrame,
                        state_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the alerts over a streaming DataFrame of export_files rows that come in order of arrival.

    ``available_now`` processes what has arrived, in micro-batches, and stops; otherwise the query keeps running.
    One stream at a time may write to a state folder.
    """
    plan = AL.read_plan(rules, budget_entries)
    budgets = BU.monthly_budgets(BU.budget_entry_validation(budget_entries))
    state = state_dir.rstrip("/")
    writer = (file_stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda files, _: alert_batch(files, raw_lines, plan, budgets, state)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_budget_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts issued so far, one per group and month at most."""
    return _committed(spark, state_dir.rstrip("/"), "alerts", ALERT_SCHEMA).drop(TRY)
