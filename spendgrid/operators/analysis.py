"""Cost breakdowns of loaded billing lines.

Every function takes the loaded-lines DataFrame (or a filtered part of it) and
returns a small aggregate. Groupings drop NULL keys while overall totals keep
every line. Sums are partial-aggregated before the shuffle, so a hot key (one
instance may carry a tenth of all lines) costs one row per task, not one per
line. Top-n views use ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-n followed by a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.months import month_label
from ..functions.numbers import rounded_sum
from ..functions.text import trimmed, service_category

MONTH = "billing_month"
# What the views of the full report read of a line.
REPORT_COLUMNS = [MONTH, "service_name", "instance_name", "region", "cost", "original_cost", "usage_quantity"]


def _non_null(df: DataFrame, *keys: str) -> DataFrame:
    pred = F.lit(True)
    for k in keys:
        pred = pred & F.col(k).isNotNull()
    return df.where(pred)


def _sum(c: str) -> Column:
    return F.sum(c)


def complete_months_only(lines: DataFrame) -> DataFrame:
    """Lines of months whose exports were complete when created."""
    return lines.where(~F.col("is_partial_month"))


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Cost, original cost and distinct services and instances per month."""
    return _non_null(lines, MONTH).groupBy(MONTH).agg(
        rounded_sum("cost").alias("total_cost"),
        rounded_sum("original_cost").alias("original_cost"),
        F.countDistinct("service_name").alias("unique_services"),
        F.countDistinct("instance_name").alias("unique_instances"),
    )


def cost_summary(lines: DataFrame) -> DataFrame:
    """Cost, usage and distinct instances per month and service."""
    return _non_null(lines, MONTH, "service_name").groupBy(MONTH, "service_name").agg(
        rounded_sum("cost").alias("total_cost"),
        rounded_sum("original_cost").alias("original_cost"),
        rounded_sum("usage_quantity").alias("total_usage"),
        F.countDistinct("instance_name").alias("unique_instances"),
    )


def approx_distinct_instances(lines: DataFrame, lg_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct instances per month and service.

    With 2 ** 14 registers the standard error is under 1%, so estimates stay
    well inside 5% of the exact count; small counts are exact but for rounding.
    """
    return (
        _non_null(lines, MONTH, "service_name")
        .groupBy(MONTH, "service_name")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("instance_name", F.lit(lg_registers))).cast("double").alias("unique_instances_approx"))
    )


def service_breakdown(lines: DataFrame, with_usage: bool = True) -> DataFrame:
    """Cost, usage, distinct instances and active months per service."""
    aggs = [rounded_sum("cost").alias("total_cost"), rounded_sum("original_cost").alias("original_cost")]
    if with_usage:
        aggs.append(rounded_sum("usage_quantity").alias("total_usage"))
    aggs += [
        F.countDistinct("instance_name").alias("unique_instances"),
        F.countDistinct(MONTH).alias("months_active"),
    ]
    return _non_null(lines, "service_name").groupBy("service_name").agg(*aggs)


def region_breakdown(lines: DataFrame) -> DataFrame:
    """Cost and distinct services and instances per region (blank regions kept)."""
    return _non_null(lines, "region").groupBy("region").agg(
        rounded_sum("cost").alias("total_cost"),
        F.countDistinct("service_name").alias("unique_services"),
        F.countDistinct("instance_name").alias("unique_instances"),
    )


def summary_columns() -> list[Column]:
    """Aggregates of the one-row bill summary, NULL keys included."""
    total = F.coalesce(F.sum("cost"), F.lit(0.0))
    original = F.coalesce(F.sum("original_cost"), F.lit(0.0))
    return [
        total.alias("total_cost"),
        original.alias("original_cost"),
        (original - total).alias("savings"),
        F.when(original > 0, (original - total) / original * 100).otherwise(F.lit(0.0)).alias("savings_pct"),
        F.countDistinct("service_name").alias("unique_services"),
        F.countDistinct("instance_name").alias("unique_instances"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
    ]


def overall_summary(lines: DataFrame) -> DataFrame:
    """One row: cost, original cost, savings, distinct counts and month span."""
    return lines.agg(*summary_columns())


def quick_stats(lines: DataFrame) -> DataFrame:
    """One row: total cost, average per billed month and distinct counts."""
    total = F.coalesce(F.sum("cost"), F.lit(0.0))
    return lines.agg(
        total.alias("total_cost"),
        F.try_divide(total, F.countDistinct(MONTH)).alias("avg_monthly_cost"),
        F.countDistinct("service_name").alias("unique_services"),
        F.countDistinct("instance_name").alias("unique_instances"),
    )


def monthly_cost_trend(lines: DataFrame) -> DataFrame:
    """Cost per month with a flag for months that are still incomplete."""
    return _non_null(lines, MONTH).groupBy(MONTH).agg(
        _sum("cost").alias("total_cost"),
        F.bool_or("is_partial_month").alias("is_partial"),
    )


def month_subtotals(lines: DataFrame) -> DataFrame:
    """Cost and line count per month."""
    return _non_null(lines, MONTH).groupBy(MONTH).agg(
        _sum("cost").alias("total_cost"), F.count(F.lit(1)).alias("record_count")
    )


def cost_by_dimension(lines: DataFrame, column: str) -> DataFrame:
    """Unrounded cost by any column, such as ``plan_name``."""
    return _non_null(lines, column).groupBy(column).agg(_sum("cost").alias("total_cost"))


def top_cost_instances(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n costliest instance, service and region combinations."""
    keys = ["instance_name", "service_name", "region"]
    out = _non_null(lines, *keys).groupBy(*keys).agg(
        rounded_sum("cost").alias("total_cost"),
        rounded_sum("usage_quantity").alias("total_usage"),
        F.countDistinct(MONTH).alias("months_active"),
    )
    return out.orderBy(F.desc("total_cost"), *keys).limit(n)


def service_record_counts(lines: DataFrame, n: int = 15) -> DataFrame:
    """The n services with the most lines."""
    out = _non_null(lines, "service_name").groupBy("service_name").agg(
        F.count(F.lit(1)).alias("record_count")
    )
    return out.orderBy(F.desc("record_count"), "service_name").limit(n)


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    # ``top`` is already cut to n rows, so the single-partition window is tiny.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_services(lines: DataFrame, n: int = 10) -> DataFrame:
    """Services ranked by total cost, the top n."""
    order = [F.desc("total_cost"), F.asc("service_name")]
    top = (
        _non_null(lines, "service_name").groupBy("service_name")
        .agg(_sum("cost").alias("total_cost")).orderBy(*order).limit(n)
    )
    return _ranked(top, order).select("rank", "service_name", "total_cost")


def ranked_instances(lines: DataFrame, n: int = 10) -> DataFrame:
    """Instances by name alone ranked by cost, with the service of the first line.

    The first line is the one first in load order: file name, then line number.
    """
    order = [F.desc("total_cost"), F.asc("instance_name")]
    top = (
        _non_null(lines, "instance_name").groupBy("instance_name")
        .agg(
            _sum("cost").alias("total_cost"),
            F.min_by("service_name", F.struct("file_name", "line_no")).alias("service_name"),
        )
        .orderBy(*order).limit(n)
    )
    return _ranked(top, order).select("rank", "instance_name", "total_cost", "service_name")


def top_regions(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n costliest regions; blank names are removed after the cut."""
    top = region_breakdown(lines).orderBy(F.desc("total_cost"), "region").limit(n)
    return top.where(trimmed(F.col("region")) != "")


def region_cost_share(lines: DataFrame, n: int = 8) -> DataFrame:
    """Share of cost of each of the n costliest regions among those n, complete months."""
    top = (
        _non_null(complete_months_only(lines), "region").groupBy("region")
        .agg(_sum("cost").alias("total_cost"))
        .orderBy(F.desc("total_cost"), "region").limit(n)
    )
    # At most n rows remain, so the window over all of them is one tiny task.
    share = F.col("total_cost") / F.sum("total_cost").over(Window.partitionBy()) * 100
    return top.withColumn("share_pct", share)


def first_to_last_trend(lines: DataFrame) -> DataFrame:
    """Percent change of cost from the first to the last billed month.

    No row when fewer than two months are billed.
    """
    monthly = monthly_cost_trend(lines)
    first_cost = F.min_by("total_cost", MONTH)
    last_cost = F.max_by("total_cost", MONTH)
    out = monthly.agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        first_cost.alias("first_cost"),
        last_cost.alias("last_cost"),
        F.count(F.lit(1)).alias("_months"),
    ).where(F.col("_months") >= 2)
    change = F.when(
        F.col("first_cost") != 0,
        (F.col("last_cost") - F.col("first_cost")) / F.col("first_cost") * 100,
    )
    return (
        out.withColumn("change_pct", change)
        .withColumn(
            "direction",
            F.when(F.col("change_pct") > 0, F.lit("increasing"))
            .when(F.col("change_pct").isNotNull(), F.lit("decreasing")),
        )
        .drop("_months")
    )


def month_labels(lines: DataFrame) -> DataFrame:
    """Each distinct month with its plan label such as ``Jan-25``."""
    months = _non_null(lines.select(MONTH), MONTH).distinct()
    return months.withColumn("label", month_label(F.col(MONTH)))


def service_categories(lines: DataFrame) -> DataFrame:
    """Each distinct service with its coarse category."""
    services = _non_null(lines.select("service_name"), "service_name").distinct()
    return services.withColumn("category", service_category(F.col("service_name")))


def key_insights(lines: DataFrame) -> DataFrame:
    """Highest and lowest month, costliest service and region, complete months.

    One pass: grouping sets give the month, service and region totals in one
    shuffle, and a global aggregate picks the winners (ties: earlier month,
    smaller name).
    """
    complete = complete_months_only(lines)
    sets = (
        complete.groupingSets([[MONTH], ["service_name"], ["region"]], MONTH, "service_name", "region")
        .agg(_sum("cost").alias("cost"), F.grouping_id().alias("gid"))
    )
    # grouping_id is a bit mask over (month, service, region): a set of one
    # column leaves the other two bits on.
    by_month = (F.col("gid") == 3) & F.col(MONTH).isNotNull()
    by_service = (F.col("gid") == 5) & F.col("service_name").isNotNull()
    by_region = (F.col("gid") == 6) & F.col("region").isNotNull()

    def pick(cond: Column, key: str, highest: bool) -> Column:
        value = F.when(cond, F.struct(F.col(key).alias("k"), F.col("cost").alias("c")))
        order = F.struct((-F.col("cost") if highest else F.col("cost")).alias("o"), F.col(key).alias("k"))
        return F.min_by(value, F.when(cond, order))

    out = sets.agg(
        pick(by_month, MONTH, True).alias("hi"),
        pick(by_month, MONTH, False).alias("lo"),
        pick(by_service, "service_name", True).alias("svc"),
        pick(by_region, "region", True).alias("reg"),
    )
    return out.select(
        F.col("hi.k").alias("highest_month"),
        F.col("hi.c").alias("highest_month_cost"),
        F.col("lo.k").alias("lowest_month"),
        F.col("lo.c").alias("lowest_month_cost"),
        F.col("svc.k").alias("top_service"),
        F.col("svc.c").alias("top_service_cost"),
        F.col("reg.k").alias("top_region"),
        F.col("reg.c").alias("top_region_cost"),
    )


def top_service_names(lines: DataFrame, n: int) -> list[str]:
    """Names of the n costliest services (ties: smaller name); n values only."""
    top = (
        _non_null(lines, "service_name").groupBy("service_name")
        .agg(_sum("cost").alias("total_cost"))
        .orderBy(F.desc("total_cost"), "service_name").limit(n)
    )
    return [r["service_name"] for r in top.collect()]


def top_service_pivot(lines: DataFrame, n: int = 5) -> DataFrame:
    """Month by service cost of the n costliest services, complete months only.

    The top names (n of them) are the pivot values; the pivot is one
    aggregation keyed by month, then unpivoted to one row per month and
    service with 0 where the service has no line.
    """
    complete = complete_months_only(lines)
    names = top_service_names(complete, n)  # lines without a month count here
    complete = _non_null(complete, MONTH)
    if not names:
        return complete.select(MONTH, "service_name", F.col("cost").alias("total_cost")).limit(0)
    wide = complete.groupBy(MONTH).pivot("service_name", names).agg(_sum("cost"))
    aliases = [f"_s{i}" for i in range(len(names))]
    wide = wide.select(MONTH, *[F.coalesce(F.col(f"`{nm}`"), F.lit(0.0)).alias(a)
                                for nm, a in zip(names, aliases)])
    long = wide.unpivot(MONTH, aliases, "_slot", "total_cost")
    slot_names = F.create_map(*[x for a, nm in zip(aliases, names) for x in (F.lit(a), F.lit(nm))])
    return long.select(MONTH, slot_names[F.col("_slot")].alias("service_name"), "total_cost")


def recent_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The n latest months of a monthly view."""
    return monthly.orderBy(F.desc(MONTH)).limit(n).orderBy(MONTH)


def filtered_summary(kept: DataFrame, logic: str, exclude: bool) -> DataFrame:
    """Summary of the lines a filter keeps, with the filter's logic and mode."""
    return kept.agg(F.count(F.lit(1)).alias("record_count"), *summary_columns()).withColumns(
        {"logic": F.lit(logic), "exclude": F.lit(bool(exclude))}
    )


def filtered_monthly_costs(kept: DataFrame) -> DataFrame:
    """Monthly cost of kept lines; instance count before service count."""
    return monthly_totals(kept).select(
        MONTH, "total_cost", "original_cost", "unique_instances", "unique_services"
    )


def filtered_service_breakdown(kept: DataFrame) -> DataFrame:
    """Per-service cost of kept lines, without usage."""
    return service_breakdown(kept, with_usage=False)


def filtered_instance_details(kept: DataFrame) -> DataFrame:
    """Per instance and service: sums, active months and first non-NULL region."""
    first_region = F.min_by(
        "region", F.when(F.col("region").isNotNull(), F.struct("file_name", "line_no"))
    )
    return _non_null(kept, "instance_name", "service_name").groupBy("instance_name", "service_name").agg(
        rounded_sum("cost").alias("total_cost"),
        rounded_sum("original_cost").alias("original_cost"),
        rounded_sum("usage_quantity").alias("total_usage"),
        F.countDistinct(MONTH).alias("months_active"),
        first_region.alias("region"),
    )


def line_detail(lines: DataFrame) -> DataFrame:
    """Per-line review columns; NULL region or plan shows as empty text."""
    return _non_null(lines, MONTH).select(
        MONTH,
        "instance_name",
        "service_name",
        "cost",
        F.coalesce("region", F.lit("")).alias("region"),
        F.coalesce("plan_name", F.lit("")).alias("plan_name"),
        "file_id",
        "line_no",
    )


def unique_line_detail(lines: DataFrame, tasks: int) -> DataFrame:
    """The line detail of ``lines`` that may hold replayed copies, without these.

    Lines are dealt out to ``tasks`` in the order of :func:`line_detail_order`, which also brings copies together, so
    sorting the result shuffles no line again.
    """
    return line_detail(lines).repartitionByRange(tasks, *line_detail_order()).dropDuplicates([MONTH, "cost", "file_id", "line_no"])


def line_detail_order() -> list[Column]:
    """Order of the line detail: month, cost descending, then the line key."""
    return [F.asc(MONTH), F.desc("cost"), F.asc("file_id"), F.asc("line_no")]


def currency_audit(files_lines_native: DataFrame) -> DataFrame:
    """Per exchange rate: native and converted totals and whether they agree.

    Input rows carry ``exchange_rate_used``, ``native_cost`` and ``cost``.
    """
    out = files_lines_native.groupBy("exchange_rate_used").agg(
        F.sum("native_cost").alias("native_total"), F.sum("cost").alias("converted_total")
    )
    expected = F.col("native_total") / F.col("exchange_rate_used")
    return out.withColumn("expected_total", expected).withColumn(
        "matches", F.abs(F.col("converted_total") - F.col("expected_total")) < 0.01
    )


def service_month_over_month(lines: DataFrame) -> DataFrame:
    """Each service's cost per month against its previous billed month.

    The lines are first reduced to one row per service and month; the window
    then runs per service over those rows, so no task sees more than one
    service's months.
    """
    monthly = (
        _non_null(lines, "service_name", MONTH).groupBy("service_name", MONTH)
        .agg(_sum("cost").alias("total_cost"))
    )
    w = Window.partitionBy("service_name").orderBy(MONTH)
    prev_cost = F.lag("total_cost").over(w)
    out = monthly.select(
        "service_name", MONTH, "total_cost",
        F.lag(MONTH).over(w).alias("previous_month"),
        prev_cost.alias("previous_cost"),
    )
    change = F.col("total_cost") - F.col("previous_cost")
    return out.withColumn("change", change).withColumn(
        "change_pct",
        F.when(F.col("previous_cost") != 0, change / F.col("previous_cost") * 100),
    )


def cost_change_drivers(lines: DataFrame) -> DataFrame:
    """What moved each service's cost since the billed month before: new, vanished and changed resources.

    A resource is an instance of a service. Lines are first reduced to one row
    per resource and month; each of these rows then counts for its own month
    and, as the earlier cost, for the next one, so no month is joined with another.
    """
    costs = (
        complete_months_only(lines).where(F.col(MONTH).isNotNull())
        .groupBy(MONTH, "service_name", "instance_name").agg(F.sum("cost").alias("cost"))
    )
    # One row per billed month: the only rows that a single task sees together.
    order = Window.orderBy(MONTH)
    months = costs.select(MONTH).distinct().select(
        MONTH, F.lag(MONTH).over(order).isNotNull().alias("_compared"), F.lead(MONTH).over(order).alias("_next"))
    none = F.lit(None).cast("double")
    counted = F.array(
        F.struct(F.when(F.col("_compared"), F.col(MONTH)).alias("month"), F.col("cost").alias("now"), none.alias("before")),
        F.struct(F.col("_next").alias("month"), none.alias("now"), F.col("cost").alias("before")),
    )
    resources = (
        costs.join(months, MONTH).select("service_name", "instance_name", F.explode(counted).alias("c"))
        .where("c.month IS NOT NULL").groupBy(F.col("c.month").alias(MONTH), "service_name", "instance_name")
        .agg(F.sum("c.now").alias("now"), F.sum("c.before").alias("before"))
    )
    new, gone = F.col("before").isNull(), F.col("now").isNull()
    change = F.col("now") - F.col("before")

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0.0))

    return resources.groupBy(MONTH, "service_name").agg(
        total(F.col("before")).alias("previous_cost"),
        total(F.when(new, F.col("now"))).alias("new_cost"),
        total(F.when(gone, F.col("before"))).alias("gone_cost"),
        total(F.when(change > 0, change)).alias("increase"),
        total(F.when(change < 0, -change)).alias("decrease"),
        total(F.col("now")).alias("total_cost"),
        F.count_if(new).alias("new_resources"),
        F.count_if(gone).alias("gone_resources"),
    )


def native_currency_statement(native_lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Charges per account, month and invoice currency, to compare with the provider's invoices.

    ``native_lines`` are lines loaded without conversion. The currency is that of
    the export's metadata, else the line's own; null keys keep their lines.
    """
    accounts = metadata.select("file_id", "account_owner_id", F.col("currency").alias("_invoiced"))
    return (
        native_lines.join(accounts, "file_id")
        .groupBy("account_owner_id", MONTH, F.coalesce("_invoiced", "currency").alias("currency"))
        .agg(
            F.sum("cost").alias("billed_cost"),
            F.sum("original_cost").alias("list_cost"),
            F.count(F.lit(1)).alias("line_count"),
            F.bool_or("is_partial_month").alias("is_partial"),
        )
    )
