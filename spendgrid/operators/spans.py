"""Stored monthly summaries that answer for any span of months without reading lines again.

Costs and line counts add up over months, distinct instances do not. Each summary
therefore keeps a sketch of its instance names, and sketches merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = "billing_month"
SKETCH_BITS = 14  # 16 KB at most; a standard error of 0.8%


def month_summaries(lines: DataFrame) -> DataFrame:
    """Line count, cost and a sketch of the distinct instances per month and service."""
    return (lines.where(F.col(MONTH).isNotNull() & F.col("service_name").isNotNull()).groupBy(MONTH, "service_name")
            .agg(F.count("*").alias("line_count"), F.sum("cost").alias("total_cost"), F.hll_sketch_agg("instance_name", SKETCH_BITS).alias("instances")))


def totals_of_spans(summaries: DataFrame) -> DataFrame:
    """Per span of billed months and service: lines, cost and an estimate of the distinct instances.

    From each first month on, a service's summaries are merged once, month by month. What a
    month adds holds for every span that ends before the service's next billed month.
    """
    months = sorted(r[MONTH] for r in summaries.select(MONTH).distinct().collect())  # of the calendar, so few
    if not months:
        months = [""]
    axis = F.array(*map(F.lit, months))
    started = summaries.withColumn("first_month", F.explode(F.filter(axis, lambda m: m <= F.col(MONTH))))
    order = Window.partitionBy("service_name", "first_month").orderBy(MONTH)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.select(
        "first_month", "service_name", MONTH, F.lead(MONTH).over(order).alias("next"),
        F.sum("line_count").over(so_far).alias("line_count"), F.sum("total_cost").over(so_far).alias("total_cost"),
        F.hll_union_agg("instances").over(so_far).alias("instances"))
    estimated = merged.withColumn("unique_instances_approx", F.coalesce(F.hll_sketch_estimate("instances"), F.lit(0)).cast("double")).drop("instances")
    ends = F.filter(axis, lambda m: (m >= F.col(MONTH)) & (F.col("next").isNull() | (m < F.col("next"))))
    return estimated.select("first_month", F.explode(ends).alias("last_month"), "service_name", "line_count", "total_cost", "unique_instances_approx")
