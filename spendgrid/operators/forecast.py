"""Projects months that are still open to their end, per cost group, and compares them with budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.exports import wall_clock

MONTH = "billing_month"


def month_progress(metadata: DataFrame) -> DataFrame:
    """For each partial file, the ``factor`` from its cost so far to that of its whole month.

    A file made on the tenth of a month of 30 days covers ten days: its cost counts three times.
    """
    made = wall_clock(F.col("created_time"))
    return metadata.where("is_partial").select(
        "file_id", MONTH, (F.dayofmonth(F.last_day(made)) / F.dayofmonth(made)).alias("factor")).dropDuplicates(["file_id"])


def open_month_forecast(tagged: DataFrame, metadata: DataFrame, superseded: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per group and open month: ``actual`` cost so far, its ``forecast`` for the whole month, and the budget.

    A month is open if a file that is not superseded covers only part of it; its lines have the month of the file's metadata.
    ``tagged`` are lines with their ``groups``. They are summed per group, month and file before anything is
    joined. Credits are projected like charges. A month without a budget entry has a budget of 0.
    """
    progress = month_progress(metadata).join(superseded, "file_id", "left_anti")
    per_file = (tagged.select(F.explode_outer("groups").alias("group_name"), MONTH, "file_id", "cost").where("group_name IS NOT NULL")
                .groupBy("group_name", MONTH, "file_id").agg(F.sum("cost").alias("cost")))
    costs = (per_file.join(superseded, "file_id", "left_anti").join(progress.select(MONTH).distinct(), MONTH, "left_semi")
             .join(progress.select("file_id", "factor"), "file_id", "left")
             .groupBy("group_name", MONTH).agg(F.sum("cost").alias("actual"), F.sum(F.col("cost") * F.coalesce("factor", F.lit(1.0))).alias("forecast")))
    entries = budgets.select("group_name", MONTH, F.col("budget").alias("_budget"), F.col("is_unlimited").alias("_unlimited"), F.lit(True).alias("_entry"))
    budget = F.when(F.col("_entry"), F.col("_budget")).otherwise(0.0)
    unlimited = F.coalesce("_unlimited", F.lit(False))
    return costs.join(entries, ["group_name", MONTH], "left").select(
        "group_name", MONTH, "actual", "forecast", budget.alias("budget"), unlimited.alias("is_unlimited"),
        (~unlimited & F.coalesce(F.col("forecast") > budget, F.lit(False))).alias("over_budget"))
