"""Corrects a loaded bill in which an account's month was exported more than once.

Accounts export a month again when it was incomplete or wrong, and a load keeps every
file. Of the files that compete for an account's month one stays; the others are superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "billing_month"


def superseded_files(metadata: DataFrame) -> DataFrame:
    """``file_id`` and ``file_name`` of each superseded file, with the file that ``replaced_by`` names.

    Files compete if they have the same account (the name before the first ``-instances-``) and the same
    month in their metadata. A complete file goes before a partial one, then the latest arrival, then the greatest id.
    Files without such a name or month always stay.
    """
    files = metadata.where(F.col("file_name").contains("-instances-") & F.col(MONTH).isNotNull()).select(
        F.substring_index("file_name", "-instances-", 1).alias("account"), MONTH, "file_id", "file_name",
        F.struct(~F.col("is_partial"), "arrived_at", "file_id").alias("rank"))
    best = files.groupBy("account", MONTH).agg(F.max("rank").alias("best"))
    return (files.join(best, ["account", MONTH]).where("file_id != best.file_id")
            .groupBy("file_id").agg(F.max("file_name").alias("file_name"), F.max("best.file_id").alias("replaced_by")))


def corrected_lines(lines: DataFrame, superseded: DataFrame) -> DataFrame:
    """The lines of files that are not superseded."""
    return lines.join(superseded.select("file_id"), "file_id", "left_anti").select(lines.columns)


def corrected_monthly_bill(lines: DataFrame, superseded: DataFrame) -> DataFrame:
    """Per month: the loaded cost, what of it superseded files count twice, and the rest.

    Lines are summed per file before the superseded files are looked up.
    """
    per_file = lines.where(F.col(MONTH).isNotNull()).groupBy(MONTH, "file_id").agg(F.sum("cost").alias("cost"))
    marked = per_file.join(superseded.select("file_id", F.lit(True).alias("old")), "file_id", "left").withColumn("old", F.coalesce("old", F.lit(False)))
    return marked.groupBy(MONTH).agg(
        F.sum("cost").alias("loaded_cost"),
        F.sum(F.when(F.col("old"), F.col("cost")).otherwise(0.0)).alias("superseded_cost"),
        F.sum(F.when(~F.col("old"), F.col("cost")).otherwise(0.0)).alias("total_cost"),
        F.count_if("old").alias("superseded_files"))
