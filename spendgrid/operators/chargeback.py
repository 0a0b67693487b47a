"""Charges the whole bill to cost groups, each line exactly once.

Group membership lets a line count in several groups or in none, which is right
for planning but adds up to more or less than the bill. A statement splits a shared line evenly
between its groups and shows what no group claims in a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .allocation import rule_validation

MONTH = "billing_month"


def without_effect(rules: DataFrame) -> DataFrame:
    """The rules, with those that cannot work as written changed to match no line.

    Such a rule may have lost its only criterion and would then claim the whole bill. Its group
    keeps it, so a group whose include rules are all of this kind stays empty.
    """
    broken = rule_validation(rules).select(F.col("rule_id").alias("_broken")).distinct()
    marked = rules.join(broken, F.col("rule_id") == F.col("_broken"), "left")
    nothing = {"logic": F.lit("and"), "instances": F.array().cast("array<string>"), "pattern_column": F.lit(None).cast("string"),
               **{c: F.lit(None).cast("array<string>") for c in ("services", "regions", "months", "patterns")}}
    return marked.select(*(F.when(F.col("_broken").isNotNull(), nothing[c]).otherwise(F.col(c)).alias(c) if c in nothing else c
                           for c in rules.columns))


def charges(tagged: DataFrame) -> DataFrame:
    """Charges per group and month, from lines with their ``groups``; a NULL ``group_name`` holds unclaimed cost.

    ``own_cost`` comes from lines of this group alone and ``shared_cost`` from lines split between groups.
    ``billed_cost`` counts each line in the first of its groups only, so it adds up to the bill whatever the split.
    """
    parts = F.greatest(F.size("groups"), F.lit(1))
    lines = tagged.select(F.posexplode_outer("groups").alias("nth", "group_name"), MONTH, "cost", parts.alias("parts"))
    zero = F.lit(0.0)
    sums = lines.groupBy("group_name", MONTH).agg(
        F.sum(F.when(F.col("parts") == 1, F.col("cost")).otherwise(zero)).alias("own_cost"),
        F.sum(F.when(F.col("parts") > 1, F.col("cost") / F.col("parts")).otherwise(zero)).alias("shared_cost"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("cost")).otherwise(zero)).alias("billed_cost"))
    return sums.select("group_name", MONTH, (F.col("own_cost") + F.col("shared_cost")).alias("charged_cost"), "own_cost", "shared_cost",
                       "line_count", "billed_cost")


def charges_against_bill(charged: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Charged and billed cost of each month, and whether they agree."""
    months = charged.groupBy(MONTH).agg(F.sum("charged_cost").alias("charged_cost"), F.sum("billed_cost").alias("billed_cost"))
    apart = F.abs(F.col("charged_cost") - F.col("billed_cost"))
    return months.withColumn("agrees", apart <= F.greatest(F.lit(tolerance), F.abs("billed_cost") * 1e-9))


def unclaimed_name_prefixes(tagged: DataFrame) -> DataFrame:
    """Name prefixes under which lines belong to no group, as candidates for new rules.

    A prefix is the lower-case instance name up to its first ``-``, ``.`` or ``_``. ``claimed_cost`` is what groups
    already claim under it. Lines are summed per name and month first, so that a prefix with
    much of the bill costs few rows.
    """
    name = F.regexp_replace(F.lower("instance_name"), r"(?U)^\s+|\s+$", "")
    sums = (tagged.select(F.regexp_extract(name, r"^[^-._]*", 0).alias("name_prefix"), "instance_name", MONTH, "cost",
                          (F.size("groups") > 0).alias("claimed"))
            .groupBy("name_prefix", "instance_name", MONTH, "claimed").agg(F.sum("cost").alias("cost"), F.count("*").alias("lines")))
    free = ~F.col("claimed")
    return sums.groupBy("name_prefix").agg(
        F.sum(F.when(free, F.col("cost"))).alias("unclaimed_cost"), F.sum(F.when(free, F.col("lines"))).alias("unclaimed_lines"),
        F.countDistinct(F.when(free, F.col("instance_name"))).alias("instance_count"),
        F.countDistinct(F.when(free, F.col(MONTH))).alias("months_active"),
        F.sum(F.when(free, 0.0).otherwise(F.col("cost"))).alias("claimed_cost"),
    ).where("name_prefix != '' AND unclaimed_lines > 0")
