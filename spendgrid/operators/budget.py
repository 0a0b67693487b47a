"""Budgets of cost groups and the plan reports built on them.

Budget entries name a group, a period (a month, quarter, half or year) and a
value: an amount in USD, ``planned`` (unlimited) or anything else (a zero
budget). Entries are spread evenly over the months of their period; where
periods of one group overlap, the entry declared last decides the month.

All tables here are plan-sized except the group actuals, which arrive already
reduced to one row per group and month. The plan reports join and pivot those
small tables; only the month axis (a few dozen months) is collected, as the
pivot values of the planning grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import covered_months, period_span
from ..functions.text import trimmed
from ..functions.numbers import PLAIN_DECIMAL

MONTH = "billing_month"


def budget_entry_validation(entries: DataFrame) -> DataFrame:
    """Kind, amount and month count of each budget entry.

    ``invalid_period`` marks an entry whose period cannot be read; it has no
    amount and covers no month.
    """
    span = period_span(F.col("period"))
    value = trimmed(F.col("value"))
    kind = (
        F.when(span.isNull(), F.lit("invalid_period"))
        .when(F.lower(value) == "planned", F.lit("unlimited"))
        .when(value.rlike(PLAIN_DECIMAL), F.lit("amount"))
        .otherwise(F.lit("zero"))
    )
    amount = (
        F.when(span.isNull(), F.lit(None).cast("double"))
        .when(F.lower(value) == "planned", F.lit(None).cast("double"))
        .when(value.rlike(PLAIN_DECIMAL), value.try_cast("double"))
        .otherwise(F.lit(0.0))
    )
    return entries.select(
        "entry_id",
        "group_name",
        "period",
        kind.alias("kind"),
        amount.alias("amount"),
        span["months"].cast("bigint").alias("months_covered"),
        span["start"].alias("_start"),
        "entry_pos",
    )


def invalid_budget_entries(validated: DataFrame) -> DataFrame:
    """Quarantine list: entries whose period cannot be read."""
    return validated.where(F.col("kind") == "invalid_period").select("entry_id", "group_name", "period", "kind")


def monthly_budgets(validated: DataFrame) -> DataFrame:
    """Budget of each group per covered month; the last declared entry decides."""
    valid = validated.where(F.col("kind") != "invalid_period")
    spread = valid.select(
        "group_name",
        "entry_id",
        "entry_pos",
        F.explode(covered_months(F.col("_start"), F.col("months_covered").cast("int"))).alias(MONTH),
        (F.col("kind") == "unlimited").alias("is_unlimited"),
        F.when(F.col("kind") == "unlimited", F.lit(None).cast("double"))
        .otherwise(F.col("amount") / F.col("months_covered")).alias("budget"),
    )
    decided = spread.groupBy("group_name", MONTH).agg(
        F.max_by(F.struct("budget", "is_unlimited", "entry_id"), F.struct("entry_pos", "entry_id")).alias("d")
    )
    return decided.select("group_name", MONTH, "d.budget", "d.is_unlimited", "d.entry_id")


def plan_month_axis(budgets: DataFrame) -> DataFrame:
    """Every budgeted month of any group, numbered in calendar order."""
    months = budgets.select(MONTH).distinct()
    # The axis holds one row per budgeted month, a few dozen at most.
    return months.withColumn("axis_pos", F.row_number().over(Window.orderBy(MONTH)).cast("bigint"))


def group_month_table(actuals: DataFrame, budgets: DataFrame, axis: DataFrame) -> DataFrame:
    """Budget, actual, planned and not-planned cost per group and month.

    ``planned`` is the actual under an unlimited budget, the lesser of actual
    and budget under a positive budget, else 0; ``not_planned`` is the rest.
    """
    b = budgets.select("group_name", MONTH, "budget", "is_unlimited", F.lit(True).alias("has_budget_entry"))
    joined = actuals.join(b, ["group_name", MONTH], "full").join(
        axis.select(MONTH, F.lit(True).alias("on_axis")), MONTH, "left"
    )
    has = F.coalesce(F.col("has_budget_entry"), F.lit(False))
    unlimited = F.coalesce(F.col("is_unlimited"), F.lit(False))
    budget = F.when(has, F.col("budget")).otherwise(F.lit(0.0))
    actual = F.coalesce(F.col("actual"), F.lit(0.0))
    planned = (
        F.when(unlimited, actual)
        .when(budget > 0, F.least(actual, budget))
        .otherwise(F.lit(0.0))
    )
    return joined.select(
        "group_name",
        MONTH,
        budget.alias("budget"),
        unlimited.alias("is_unlimited"),
        actual.alias("actual"),
        planned.alias("planned"),
        (actual - planned).alias("not_planned"),
        has.alias("has_budget_entry"),
        F.coalesce(F.col("on_axis"), F.lit(False)).alias("on_axis"),
    )


def axis_months(axis: DataFrame) -> list[str]:
    """The axis months in order; plan-sized, used as pivot values."""
    return [r[MONTH] for r in axis.orderBy("axis_pos").collect()]


def planning_grid_wide(group_month: DataFrame, groups: DataFrame, months: list[str]) -> DataFrame:
    """One row per group with planned and not-planned columns per axis month.

    Every group appears, even one without cost; empty cells are 0.
    """
    rows = groups.join(group_month.where(F.col("on_axis")), "group_name", "left")
    if not months:
        return groups.select("group_name")
    wide = rows.groupBy("group_name").pivot(MONTH, months).agg(
        F.sum("planned").alias("planned"), F.sum("not_planned").alias("not_planned")
    )
    return wide.select(
        "group_name",
        *[F.coalesce(F.col(f"`{m}_{k}`"), F.lit(0.0)).alias(f"{m}_{k}")
          for m in months for k in ("planned", "not_planned")],
    )


def planning_grid(group_month: DataFrame, groups: DataFrame, months: list[str]) -> DataFrame:
    """Planned and not-planned cost of every group in every axis month.

    Besides the month rows, each group has a row with ``billing_month`` NULL
    holding its sums over the axis months, credits included. The totals are
    added across the columns of the wide grid, so the month rows and the
    total row come out of one pass.
    """
    wide = planning_grid_wide(group_month, groups, months)
    null_month = F.lit(None).cast("string")
    if not months:
        cells = F.array(F.struct(null_month.alias(MONTH), F.lit(0.0).alias("planned"),
                                 F.lit(0.0).alias("not_planned")))
    else:
        planned = [F.col(f"`{m}_planned`") for m in months]
        unplanned = [F.col(f"`{m}_not_planned`") for m in months]
        total_row = F.struct(
            null_month.alias(MONTH),
            _row_sum(planned).alias("planned"),
            _row_sum(unplanned).alias("not_planned"),
        )
        cells = F.array(*[
            F.struct(F.lit(m).alias(MONTH), p.alias("planned"), u.alias("not_planned"))
            for m, p, u in zip(months, planned, unplanned)
        ], total_row)
    long = wide.select("group_name", F.inline(cells))
    return long.withColumn("total", F.col("planned") + F.col("not_planned"))


def _row_sum(cols):
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def planning_totals(grid: DataFrame) -> DataFrame:
    """Planned and not-planned totals per axis month plus a grand total row."""
    months = grid.where(F.col(MONTH).isNotNull())
    out = months.rollup(MONTH).agg(
        F.coalesce(F.sum("planned"), F.lit(0.0)).alias("planned"),
        F.coalesce(F.sum("not_planned"), F.lit(0.0)).alias("not_planned"),
    )
    return out.withColumn("total", F.col("planned") + F.col("not_planned"))


def budget_variance(group_month: DataFrame) -> DataFrame:
    """Budget against actual per group and axis month, with a status."""
    kept = group_month.where(
        F.col("on_axis") & (F.col("is_unlimited") | (F.col("budget") > 0) | (F.col("actual") > 0))
    )
    unlimited = F.col("is_unlimited")
    variance = F.when(~unlimited, F.col("actual") - F.col("budget"))
    pct = F.when(unlimited, F.lit(None).cast("double")).when(F.col("budget") == 0, F.lit(0.0)).otherwise(
        (F.col("actual") - F.col("budget")) / F.col("budget") * 100
    )
    status = (
        F.when(unlimited, F.lit("Planned"))
        .when(F.col("budget") == 0, F.lit("Not Planned"))
        .when(F.col("actual") <= F.col("budget"), F.lit("Within Budget"))
        .otherwise(F.lit("Over Budget"))
    )
    return kept.select(
        "group_name", MONTH, "budget", "is_unlimited", "actual",
        variance.alias("variance"), pct.alias("variance_pct"), status.alias("status"),
    )


def group_summary(group_month: DataFrame, groups: DataFrame) -> DataFrame:
    """Per-group totals over all months, on the axis or not."""
    sums = group_month.groupBy("group_name").agg(
        F.sum("actual").alias("total_cost"),
        F.sum("planned").alias("planned"),
        F.sum("not_planned").alias("not_planned"),
        F.count_if(F.col("actual") > 0).alias("months_with_cost"),
        F.sum(F.when(F.col("is_unlimited"), F.col("actual")).otherwise(F.lit(0.0))).alias("unlimited_cost"),
    )
    out = groups.join(sums, "group_name", "left")
    return out.select(
        "group_name",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("total_cost", "planned", "not_planned")],
        F.coalesce(F.col("months_with_cost"), F.lit(0)).cast("bigint").alias("months_with_cost"),
        F.coalesce(F.col("unlimited_cost"), F.lit(0.0)).alias("unlimited_cost"),
    )


def undefined_budget_months(group_month: DataFrame) -> DataFrame:
    """Group-months with cost that no budget entry covers."""
    return group_month.where((F.col("actual") > 0) & ~F.col("has_budget_entry")).select(
        "group_name", MONTH, "actual"
    )


def coverage_reconciliation(billed_monthly: DataFrame, actuals: DataFrame, axis: DataFrame,
                            overlap_above: float = 1.0, gap_below: float = -2.0) -> DataFrame:
    """Billed total against the sum over groups for each axis month.

    ``billed_monthly`` has one row per month with ``billed_total``. A
    difference above ``overlap_above`` is an overlap, below ``gap_below`` a gap.
    """
    group_totals = actuals.groupBy(MONTH).agg(F.sum("actual").alias("group_total"))
    out = axis.select(MONTH).join(billed_monthly, MONTH, "left").join(group_totals, MONTH, "left")
    billed = F.coalesce(F.col("billed_total"), F.lit(0.0))
    grouped = F.coalesce(F.col("group_total"), F.lit(0.0))
    diff = grouped - billed
    status = F.when(diff > overlap_above, F.lit("overlap")).when(diff < gap_below, F.lit("gap")).otherwise(
        F.lit("match")
    )
    return out.select(
        MONTH, billed.alias("billed_total"), grouped.alias("group_total"),
        diff.alias("difference"), status.alias("status"),
    )


def planned_vs_unplanned_series(totals: DataFrame) -> DataFrame:
    """Axis months whose planned plus not-planned total is above 0."""
    return totals.where(F.col(MONTH).isNotNull() & (F.col("total") > 0))


def group_budget_burn(group_month: DataFrame) -> DataFrame:
    """Year-to-date actual against year-to-date budget per group and budgeted month.

    Months with an unlimited budget are left out. Within each group and
    calendar year the running sums of budget and actual run in month order over
    all other months: cost in a month without a budget entry counts as well,
    and ``burn_pct`` is the running actual as a percent of the running budget
    (NULL while that budget is 0). The window is partitioned by group and
    year over the plan-sized group-month table.
    """
    rows = group_month.where(F.col(MONTH).isNotNull() & ~F.coalesce("is_unlimited", F.lit(False)))
    w = (
        Window.partitionBy("group_name", F.substring(MONTH, 1, 4))
        .orderBy(MONTH)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ytd_budget = F.sum("budget").over(w)
    ytd_actual = F.sum("actual").over(w)
    out = rows.select(
        "group_name", MONTH, "budget", "actual", "has_budget_entry",
        ytd_budget.alias("ytd_budget"), ytd_actual.alias("ytd_actual"),
    )
    return out.where("has_budget_entry").drop("has_budget_entry").withColumn(
        "burn_pct", F.when(F.col("ytd_budget") != 0, F.col("ytd_actual") / F.col("ytd_budget") * 100)
    ).withColumn("over_budget", F.col("ytd_actual") > F.col("ytd_budget"))
