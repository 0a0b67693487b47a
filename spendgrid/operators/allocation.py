"""Allocation of billing lines to cost groups by name-pattern rules.

A cost plan names groups in ``plan_rules`` and ``budget_entries``. Each rule
row is a filter (see :mod:`spendgrid.operators.filters`) that either includes
or excludes lines. A line belongs to a group when it matches at least one of
the group's include rules (or the group has only exclude rules) and none of
its exclude rules; a group without rules has no lines. Groups are
independent, so one line may count in several.

The rules are plan-sized, so they are read on the Spark driver and compiled into a
single projection: every line gets the sorted array of its groups in the same
scan that reads it, with no join and no pass per rule.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import rounded_sum
from ..functions.text import tags_where
from ..schema import HEADER_NAMES
from ..functions.compiled import compiled
from .filters import (LOWER_PREFIX, LineFilter, criteria_text_columns, filter_from_row, filter_predicate,
                      with_lowered)

MONTH = "billing_month"


@dataclass(frozen=True)
class GroupRules:
    """Include and exclude filters of one cost group."""

    name: str
    includes: tuple[LineFilter, ...]
    excludes: tuple[LineFilter, ...]


def plan_group_names(rules: DataFrame, budget_entries: DataFrame) -> DataFrame:
    """Distinct group names (exact text) of the rules and the budget entries."""
    return (
        rules.select("group_name").union(budget_entries.select("group_name"))
        .where(F.col("group_name").isNotNull()).distinct()
    )


def read_plan(rules: DataFrame, budget_entries: DataFrame) -> list[GroupRules]:
    """Rules of every plan group, ordered by group name then rule position.

    Both tables are plan-sized (they do not grow with the bill), so they are
    collected, in one job, to build the allocation expression.
    """
    budget_names = budget_entries.select("group_name").distinct().withColumn("_rule", F.lit(False))
    rows = (
        rules.withColumn("_rule", F.lit(True))
        .unionByName(budget_names, allowMissingColumns=True)
        .where(F.col("group_name").isNotNull())
        .collect()
    )
    names = sorted({r["group_name"] for r in rows})
    inc: dict[str, list[LineFilter]] = defaultdict(list)
    exc: dict[str, list[LineFilter]] = defaultdict(list)
    ordered = sorted((r for r in rows if r["_rule"]), key=lambda r: (r["group_name"], r["rule_pos"], r["rule_id"]))
    for row in ordered:
        flt = filter_from_row(row)
        flt = LineFilter(flt.criteria, flt.logic, False)
        (exc if row["exclude"] else inc)[row["group_name"]].append(flt)
    return [GroupRules(n, tuple(inc[n]), tuple(exc[n])) for n in names]


def _any(schema: T.StructType, filters) -> Column:
    pred = F.lit(False)
    for flt in filters:
        pred = pred | filter_predicate(schema, flt)
    return pred


def member_predicate(schema: T.StructType, group: GroupRules) -> Column:
    """Whether a line belongs to ``group``; never NULL."""
    if group.includes:
        base = _any(schema, group.includes)
    elif group.excludes:
        base = F.lit(True)
    else:
        return F.lit(False)
    return base & ~_any(schema, group.excludes) if group.excludes else base


def with_groups(lines: DataFrame, plan: list[GroupRules]) -> DataFrame:
    """``lines`` plus ``groups``: the sorted names of every group a line is in."""
    filters = [f for g in plan for f in g.includes + g.excludes]
    lowered = criteria_text_columns(lines.schema, filters)
    prepared = with_lowered(lines, lowered)
    schema = prepared.schema
    groups = compiled(
        ("groups", repr(plan), schema.simpleString()),
        lambda: tags_where([(member_predicate(schema, g), g.name) for g in plan]),
    )
    return prepared.withColumn("groups", groups).drop(*[LOWER_PREFIX + c for c in lowered])


def group_line_membership(tagged: DataFrame) -> DataFrame:
    """One row per group and member line.

    ``explode_outer`` plus a NULL filter keeps the optimizer from copying the
    membership expression into an inferred ``size(groups) > 0`` filter, so
    the rules are evaluated once per line.
    """
    return (
        tagged.select(F.explode_outer("groups").alias("group_name"), "file_id", "line_no", MONTH, "cost")
        .where(F.col("group_name").isNotNull())
    )


def uncategorized_lines(tagged: DataFrame) -> DataFrame:
    """Lines that no group claims.

    ``explode_outer`` gives a line without groups exactly one row with a NULL
    group; filtering on that generated column keeps the optimizer from
    pushing a ``size(groups)`` test, and with it a second evaluation of every
    rule, below the projection that computes the groups.
    """
    return (
        tagged.select(F.explode_outer("groups").alias("_group"), "file_id", "line_no", MONTH,
                      "service_name", "resource", "cost", "usage")
        .where(F.col("_group").isNull())
        .drop("_group")
    )


def group_monthly_costs(members: DataFrame) -> DataFrame:
    """Actual cost of each group per month, from the membership rows."""
    return (
        members.where(F.col(MONTH).isNotNull())
        .groupBy("group_name", MONTH).agg(F.sum("cost").alias("actual"))
    )


def coverage_summary(tagged: DataFrame) -> DataFrame:
    """Categorized, uncategorized and allocated cost with record counts.

    Categorized counts each line once; allocated counts a line once per group,
    so overlaps show as allocated above categorized.
    """
    in_group = F.size("groups") > 0
    total = F.coalesce(F.sum("cost"), F.lit(0.0))
    categorized = F.coalesce(F.sum(F.when(in_group, F.col("cost"))), F.lit(0.0))
    out = tagged.agg(
        total.alias("total_cost"),
        categorized.alias("categorized_cost"),
        F.coalesce(F.sum(F.when(~in_group, F.col("cost"))), F.lit(0.0)).alias("uncategorized_cost"),
        F.coalesce(F.sum(F.col("cost") * F.size("groups")), F.lit(0.0)).alias("allocated_cost"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(in_group).alias("categorized_records"),
        F.count_if(~in_group).alias("uncategorized_records"),
    )
    pct = F.when(F.col("total_cost") > 0, F.col("categorized_cost") / F.col("total_cost") * 100).otherwise(
        F.lit(100.0)
    )
    return out.withColumn("coverage_pct", pct)


def uncategorized_breakdown(unclaimed: DataFrame) -> DataFrame:
    """Uncategorized cost and usage by month, service and resource.

    A NULL service or resource counts as ``Unknown``; a NULL usage as 0.
    """
    return (
        unclaimed.where(F.col(MONTH).isNotNull())
        .select(
            MONTH,
            F.coalesce("service_name", F.lit("Unknown")).alias("service_name"),
            F.coalesce("resource", F.lit("Unknown")).alias("resource"),
            "cost",
            F.coalesce("usage", F.lit(0.0)).alias("usage"),
        )
        .groupBy(MONTH, "service_name", "resource")
        .agg(rounded_sum("cost").alias("total_cost"), rounded_sum("usage").alias("total_usage"))
    )


def uncategorized_monthly(breakdown: DataFrame) -> DataFrame:
    """Sum of the breakdown's rounded costs by month, rounded again."""
    return breakdown.groupBy(MONTH).agg(rounded_sum("total_cost").alias("total_cost"))


def top_uncategorized(breakdown: DataFrame, n: int = 5) -> DataFrame:
    """The n largest ``service - resource`` labels across months."""
    label = F.concat_ws(" - ", "service_name", "resource")
    return (
        breakdown.groupBy(label.alias("label")).agg(F.sum("total_cost").alias("total_cost"))
        .orderBy(F.desc("total_cost"), "label").limit(n)
    )


def group_overlap_pairs(tagged: DataFrame) -> DataFrame:
    """Pairs of groups sharing member lines, with the shared lines and cost.

    A line's group array is bounded by the plan's group count, so the pairs of
    one line are too; only lines in two or more groups produce pairs, and the
    pair totals are partial-aggregated before the shuffle.
    """
    g = F.col("groups")
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("group_a"), b.alias("group_b")),
            ),
        )
    )
    # explode_outer and a NULL filter on the generated pair, for the same
    # reason as in uncategorized_lines: no size test gets pushed below the
    # projection that evaluates the rules.
    return (
        tagged.select(F.explode_outer(pairs).alias("p"), "cost")
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.group_a").alias("group_a"), F.col("p.group_b").alias("group_b"))
        .agg(F.count(F.lit(1)).alias("shared_lines"), F.sum("cost").alias("shared_cost"))
    )


# Names a rule's pattern column may use: the export header spelling or the
# snake_case name of a loaded-line column.
PATTERN_COLUMN_NAMES = sorted(set(HEADER_NAMES) | set(HEADER_NAMES.values()))


def rule_validation(rules: DataFrame) -> DataFrame:
    """Rules that cannot match as written, one row per rule and problem."""
    lists = ["instances", "services", "regions", "months", "patterns"]
    unknown = F.col("pattern_column").isNotNull() & ~F.col("pattern_column").isin(PATTERN_COLUMN_NAMES)
    empty = F.lit(False)
    for c in lists:
        empty = empty | F.coalesce(F.size(c) == 0, F.lit(False))
    no_criteria = F.lit(True)
    for c in lists:
        no_criteria = no_criteria & F.col(c).isNull()
    problems = F.filter(
        F.array(
            F.when(unknown, F.lit("unknown_column")),
            F.when(empty, F.lit("empty_list")),
            F.when(no_criteria, F.lit("no_criteria")),
        ),
        lambda x: x.isNotNull(),
    )
    return rules.select("rule_id", "group_name", F.explode(problems).alias("problem"))


# Business key of a line when lines are identified by their values.
VALUE_KEY = ["account_id", "billing_month", "service_name", "instance_name", "cost"]


MASK_BITS = 62  # groups marked in one long


def _masks(flags: list[Column], name: str) -> list[Column]:
    """Longs ``<name>0``, ``<name>1``... with a bit for each of ``flags``."""
    masks = []
    for start in range(0, len(flags), MASK_BITS):
        mask = F.lit(0).cast("long")
        for bit, flag in enumerate(flags[start:start + MASK_BITS]):
            mask = mask.bitwiseOR(F.when(flag, F.lit(2**bit).cast("long")).otherwise(F.lit(0).cast("long")))
        masks.append(mask.alias(f"{name}{start // MASK_BITS}"))
    return masks


def with_value_marks(lines: DataFrame, plan: list[GroupRules]) -> DataFrame:
    """Line identity and business key of ``lines``, with marks for :func:`value_totals`.

    ``in`` and ``out`` longs have a bit for each group whose include or exclude rules match the line. Two
    hashes of 64 bits and the places of its nulls stand for all values of a line but its identity, so whole lines
    need not be shuffled to find equal ones.
    """
    filters = [f for g in plan for f in g.includes + g.excludes]
    lowered = criteria_text_columns(lines.schema, filters)
    prepared = with_lowered(lines, lowered)
    schema = prepared.schema
    values = [c for c in lines.columns if c not in ("file_id", "line_no", "file_name")]
    nulls = F.concat(*(F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in values))
    return prepared.select(
        "file_id", "line_no", *VALUE_KEY, F.conv(nulls, 2, 10).cast("long").alias("nulls"),
        F.xxhash64(*values).alias("hash"), F.xxhash64(F.lit(1), *values).alias("more"),
        *_masks([_any(schema, g.includes) for g in plan], "in"), *_masks([_any(schema, g.excludes) for g in plan], "out"))


def value_totals(marked: DataFrame, plan: list[GroupRules]) -> DataFrame:
    """Group monthly cost and line count of lines marked by :func:`with_value_marks`.

    Equal lines are counted before any group is looked at, and a line's groups are only listed
    where its business key has been summed up, so no line is copied for each group.
    """
    longs = range(-(-len(plan) // MASK_BITS))
    ins, outs = [f"in{k}" for k in longs], [f"out{k}" for k in longs]

    def either(names: list[str]) -> list[Column]:
        return [F.bit_or(c).alias(c) for c in names]

    values = marked.groupBy(*VALUE_KEY, "nulls", "hash", "more").agg(F.count(F.lit(1)).alias("n_lines"), *either(ins + outs))
    keys = values.groupBy(*VALUE_KEY, *ins).agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_values"), *either(outs))
    same_key = Window.partitionBy(*VALUE_KEY)
    keys = keys.withColumns({c: F.bit_or(c).over(same_key) for c in outs})

    def has(name: str, i: int) -> Column:
        return F.col(f"{name}{i // MASK_BITS}").bitwiseAND(F.lit(2 ** (i % MASK_BITS)).cast("long")) != 0

    counts = [F.when(~has("out", i) & (has("in", i) if g.includes else F.lit(True)), F.struct(
                F.lit(g.name).alias("group_name"), F.col("n_values" if g.includes else "n_lines").alias("n")))
              for i, g in enumerate(plan) if g.includes or g.excludes]
    if not counts:
        counts = [F.lit(None).cast("struct<group_name: string, n: bigint>")]
    return (
        keys.where(F.col(MONTH).isNotNull()).select(MONTH, "cost", F.explode(F.array(*counts)).alias("of"))
        .where(F.col("of").isNotNull())
        .groupBy("of.group_name", MONTH)
        .agg(F.sum(F.col("cost") * F.col("of.n")).alias("total_cost"), F.sum("of.n").alias("record_count"))
    )


def allocate_by_value(lines: DataFrame, plan: list[GroupRules]) -> DataFrame:
    """Group monthly cost and line count when lines are identified by value.

    A group with include rules keeps the distinct value tuples (all columns
    but the line identity) of its included lines; a group with only exclude
    rules starts from every line. Then every line whose business key equals,
    NULL matching NULL, that of a line matched by one of the group's exclude
    rules is removed.
    """
    return value_totals(with_value_marks(lines, plan), plan)


__all__ = [
    "GroupRules", "plan_group_names", "read_plan", "member_predicate", "with_groups",
    "group_line_membership", "uncategorized_lines", "group_monthly_costs", "coverage_summary",
    "uncategorized_breakdown", "uncategorized_monthly", "top_uncategorized", "group_overlap_pairs",
    "rule_validation", "allocate_by_value", "with_value_marks", "value_totals",
]
