"""Named billing jobs over a folder of billing tables.

Each function takes a session and the folder holding ``export_files``,
``export_lines``, ``plan_rules``, ``budget_entries`` and ``saved_filters`` (one
Parquet table each) and returns the job's result as a lazy DataFrame. Jobs
that also write files take an output folder; when none is given they use a
new folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import allocation as AL
from ..operators import analysis as AN
from ..operators import budget as BU
from ..operators import catalogue as CA
from ..operators import chargeback as CB
from ..operators import corrections as CO
from ..operators import forecast as FC
from ..operators import saved as SV
from ..operators import spans as SP
from ..operators.filters import LineFilter, filter_lines, filter_month_range, requested_month_check, with_filter_ids
from ..schema import FALLBACK_RATE, LINE_COLUMNS, LINE_SCHEMA_DDL
from ..session import job_folder
from ..sinks import write_csv, write_csv_each, write_csv_parts, write_sorted_by_month, write_table, write_views
from ..sources import exports as EX
from ..sources.export_csv import read_export_folder
from .bill import Bill

log = logging.getLogger(__name__)

# The production virtual-server filter used by the filtered views.
PROD_VIRTUAL_SERVERS = LineFilter(
    {"instance_name": ["*PROD*"], "service_name": ["*Power Virtual Server*"]}, "and"
)
# Production instances or storage services, in October 2025 only.
PROD_OR_STORAGE_OCT = LineFilter(
    {"instance_name": ["*prod*"], "service_name": ["*Storage*"], "billing_month": ["2025-10"]}, "or"
)
FILTER_COLUMNS = ["file_id", "line_no", "billing_month", "instance_name", "service_name", "cost"]


# ---------------------------------------------------------------- ingestion

def discover_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return EX.discover_exports(Bill(spark, base_dir).files)


def export_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).metadata.select(
        "file_id", "file_name", "account_name", "account_owner_id", "billing_month",
        "created_time", "currency", "currency_rate_text", "exchange_rate_used",
        "used_fallback", "is_partial",
    )


def rejected_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return EX.rejected_exports(bill.files, bill.raw_lines)


def invalid_numeric_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return EX.invalid_numeric_cells(bill.files, bill.raw_lines)


def reexported_months(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return EX.reexported_months(bill.files, bill.lines).select(
        "account", "billing_month", "file_count", "total_cost", "first_arrived", "last_arrived"
    )


def partial_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return EX.partial_months(Bill(spark, base_dir).metadata)


def account_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return EX.account_rate_summary(Bill(spark, base_dir).metadata)


def currency_conversion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    lines = EX.load_lines(bill.files, bill.raw_lines, keep_native_cost=True)
    return AN.currency_audit(lines).select(
        "exchange_rate_used", "native_total", "converted_total", "expected_total", "matches"
    )


@dataclass
class IngestResult:
    lines: DataFrame
    metadata: DataFrame
    rejected: DataFrame
    partial_months: DataFrame
    folder: str


def ingest(bill: Bill, out_dir: str) -> IngestResult:
    """Load every export and write the lines, metadata, quarantine and partial months.

    The loaded lines land as a Parquet table partitioned by ``billing_month``
    so month filters later prune whole folders. Which files have lines is
    then read from the written table's ``file_id`` column, a narrow columnar
    scan, instead of the raw lines again; the result reads the table back,
    which also cuts the lineage of the load.
    """
    spark = bill.spark
    folder = out_dir.rstrip("/")
    write_table(bill.lines_by_month(), f"{folder}/lines", partition_by=["billing_month"], together=True)
    lines = spark.read.schema(LINE_SCHEMA_DDL).parquet(f"{folder}/lines").select(*LINE_COLUMNS)
    with_lines = EX.files_with_lines(lines).persist()
    matching = bill.files.where(EX.name_matches_exports(F.col("file_name")))
    metadata = EX.file_metadata(matching, bill.fallback_rate).join(with_lines, "file_id", "left_semi")
    write_table(metadata.drop("metadata"), f"{folder}/export_metadata")
    problem = F.col("problem") if "problem" in matching.columns else F.lit(None)
    rejected = matching.join(with_lines, "file_id", "left_anti").select(
        "file_id", "file_name", F.coalesce(problem, F.lit("no_rows")).alias("reason"))
    write_table(rejected, f"{folder}/rejected_exports")
    with_lines.unpersist()
    metadata = spark.read.parquet(f"{folder}/export_metadata")
    write_table(EX.partial_months(metadata), f"{folder}/partial_months")
    return IngestResult(lines, metadata, spark.read.parquet(f"{folder}/rejected_exports"),
                        spark.read.parquet(f"{folder}/partial_months"), folder)


def ingest_billing_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loaded lines of every accepted export, after writing the ingest tables."""
    out = out_dir or job_folder(spark, "ingest_billing_exports")
    return ingest(Bill(spark, base_dir), out).lines


def ingest_csv_folder(spark: SparkSession, csv_dir: str, out_dir: str, convert: bool = True,
                      fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """Loaded lines of a folder of delivered CSV exports, after writing the ingest tables to ``out_dir``.

    Files without lines and files that cannot be read are quarantined with the reason.
    ``Bill.of_ingest(spark, out_dir)`` analyses the lines later without loading again.
    """
    files, lines = read_export_folder(spark, csv_dir)
    write_table(files, f"{out_dir.rstrip('/')}/export_files")  # the whole files are not read again for their first lines
    files = spark.read.parquet(f"{out_dir.rstrip('/')}/export_files")
    bill = Bill(spark, csv_dir, convert, fallback_rate)
    bill.files, bill.raw_lines = files, lines
    return ingest(bill, out_dir).lines


def correct_bill(loaded: Bill, out_dir: str) -> DataFrame:
    """The corrected monthly bill of an ingest, after writing what it consists of to ``out_dir``.

    Writes ``superseded_files``, the corrected ``lines`` partitioned by month, and ``monthly_bill``. The ingest stays
    as it is, so correcting it again gives the same.
    """
    out = out_dir.rstrip("/")
    write_table(CO.superseded_files(loaded.metadata), f"{out}/superseded_files")
    superseded = loaded.spark.read.parquet(f"{out}/superseded_files")
    write_table(CO.corrected_lines(loaded.lines, superseded), f"{out}/lines", partition_by=["billing_month"], together=True)
    write_table(CO.corrected_monthly_bill(loaded.lines, superseded), f"{out}/monthly_bill")
    return loaded.spark.read.parquet(f"{out}/monthly_bill")


def corrected_monthly_bill(spark: SparkSession, base_dir: str, ingest_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Monthly bill in which a month that an account exported again counts once.

    Starts from the tables in ``ingest_dir``; without it, the folder is ingested first.
    """
    if ingest_dir is None:
        ingest_dir = ingest(Bill(spark, base_dir), job_folder(spark, "ingest_billing_exports")).folder
    return correct_bill(Bill.of_ingest(spark, ingest_dir), out_dir or job_folder(spark, "corrected_monthly_bill"))


# ---------------------------------------------------------------- analysis

def service_totals_any_span(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per service for every span of months, from monthly summaries that are written first."""
    folder = f"{out_dir or job_folder(spark, 'service_totals_any_span')}/month_summaries"
    write_table(SP.month_summaries(Bill(spark, base_dir).lines), folder)
    return SP.totals_of_spans(spark.read.parquet(folder))


def cost_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.cost_change_drivers(Bill(spark, base_dir).lines)


def native_currency_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir, convert=False)
    return AN.native_currency_statement(bill.lines, EX.file_metadata(bill.files))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.monthly_totals(Bill(spark, base_dir).lines)


def cost_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.cost_summary(Bill(spark, base_dir).lines)


def service_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.service_breakdown(Bill(spark, base_dir).lines)


def region_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.region_breakdown(Bill(spark, base_dir).lines)


def overall_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.overall_summary(Bill(spark, base_dir).lines)


def quick_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.quick_stats(Bill(spark, base_dir).lines)


def monthly_cost_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.monthly_cost_trend(Bill(spark, base_dir).lines)


def month_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.month_subtotals(Bill(spark, base_dir).lines)


def plan_cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.cost_by_dimension(Bill(spark, base_dir).lines, "plan_name")


def approx_distinct_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.approx_distinct_instances(Bill(spark, base_dir).lines)


def top_cost_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.top_cost_instances(Bill(spark, base_dir).lines, 10)


def service_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.service_record_counts(Bill(spark, base_dir).lines, 15)


def top_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.top_services(Bill(spark, base_dir).lines, 10)


def ranked_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.ranked_instances(Bill(spark, base_dir).lines, 10)


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.top_regions(Bill(spark, base_dir).lines, 5)


def region_cost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.region_cost_share(Bill(spark, base_dir).lines, 8)


def first_to_last_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.first_to_last_trend(Bill(spark, base_dir).lines)


def month_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.month_labels(Bill(spark, base_dir).lines)


def service_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.service_categories(Bill(spark, base_dir).lines)


def key_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.key_insights(Bill(spark, base_dir).lines)


def top_service_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.top_service_pivot(Bill(spark, base_dir).lines, 5)


def service_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.service_month_over_month(Bill(spark, base_dir).lines)


# ---------------------------------------------------------------- filters

def filter_lines_and(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, PROD_VIRTUAL_SERVERS)).select(*FILTER_COLUMNS)


def filter_lines_or(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, PROD_OR_STORAGE_OCT)).select(*FILTER_COLUMNS)


def filter_lines_exclude(spark: SparkSession, base_dir: str) -> DataFrame:
    flt = LineFilter(PROD_OR_STORAGE_OCT.criteria, "or", exclude=True)
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, flt)).select(*FILTER_COLUMNS)


def filter_pattern_column(spark: SparkSession, base_dir: str) -> DataFrame:
    flt = LineFilter({"service_name": ["Bare Metal*"], "Plan Name": ["*Ghz*"]}, "and")
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, flt)).select(
        "file_id", "line_no", "service_name", "plan_name", "cost"
    )


def filter_numeric_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    flt = LineFilter({"Cost": "0"}, "and")
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, flt)).select("file_id", "line_no", "cost")


def filter_numeric_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    flt = LineFilter({"Usage Quantity": "1*.5*"}, "and")
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, flt)).select("file_id", "line_no", "usage_quantity")


def month_range_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_month_range(lines, "2024-07", "2025-06")).select(
        "file_id", "line_no", "billing_month", "cost"
    )


REQUESTED_MONTHS = ["2024-12", "2025-01", "2025-13", "2026-01", "2023-01"]


def requested_month_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requested_month_check(Bill(spark, base_dir).lines, REQUESTED_MONTHS)


def _prod_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).kept_lines(lambda lines: filter_lines(lines, PROD_VIRTUAL_SERVERS))


def filtered_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.filtered_summary(_prod_kept(spark, base_dir), "and", False)


def filtered_monthly_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.filtered_monthly_costs(_prod_kept(spark, base_dir))


def filtered_service_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.filtered_service_breakdown(_prod_kept(spark, base_dir))


def filtered_instance_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.filtered_instance_details(_prod_kept(spark, base_dir))


def recent_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return AN.recent_months(AN.filtered_monthly_costs(_prod_kept(spark, base_dir)), 3)


def _by_saved_filter(bill: Bill) -> DataFrame:
    """What each saved filter keeps; only lines that one keeps are shuffled to remove copies."""
    return SV.by_filter(bill.kept_lines(lambda lines: SV.kept_values(lines, bill.saved_filters)))


def saved_filter_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return SV.saved_filter_summaries(_by_saved_filter(bill), bill.table("saved_filters"))


def saved_filter_monthly_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.monthly_costs(_by_saved_filter(Bill(spark, base_dir)))


def saved_filter_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Instance details of every saved filter; writes each filter's lines, monthly costs and details as CSV.

    The exports are read once for all filters. ``kept`` has each line that any filter keeps once, with the ids of
    its filters. ``without_lines`` lists the filters that keep none. The lines are compressed CSV.
    """
    out = (out_dir or job_folder(spark, "saved_filter_export")).rstrip("/")
    bill = Bill(spark, base_dir)
    tagged = bill.kept_lines(lambda lines: with_filter_ids(lines, bill.saved_filters))
    write_table(tagged.where(F.size("filter_ids") > 0), f"{out}/kept")
    tagged = spark.read.parquet(f"{out}/kept")
    kept = tagged.withColumn("filter_id", F.explode("filter_ids")).drop("filter_ids")
    write_table(SV.instance_details(kept), f"{out}/details")
    details = spark.read.parquet(f"{out}/details")
    used = [r["filter_id"] for r in kept.select("filter_id").distinct().orderBy("filter_id").collect()]
    write_csv_each(tagged, f"{out}/lines", "filter_ids", "filter_id", used)
    write_csv_parts(SV.monthly_costs(kept), f"{out}/monthly_costs", "filter_id")
    write_csv_parts(details, f"{out}/instance_details", "filter_id")
    unused = bill.table("saved_filters").select("filter_id").distinct().join(kept, "filter_id", "left_anti")
    write_csv(unused, f"{out}/without_lines")
    return details


# ---------------------------------------------------------------- allocation

def group_line_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).members


def allocate_groups_value_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return AL.value_totals(bill.kept_lines(lambda lines: AL.with_value_marks(lines, bill.plan)), bill.plan)


def uncategorized_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).uncategorized


def group_monthly_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).actuals


def coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.coverage_summary(Bill(spark, base_dir).tagged).select(
        "total_cost", "categorized_cost", "uncategorized_cost", "allocated_cost",
        "total_records", "categorized_records", "uncategorized_records", "coverage_pct",
    )


def uncategorized_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).uncategorized_breakdown


def uncategorized_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.uncategorized_monthly(Bill(spark, base_dir).uncategorized_breakdown)


def top_uncategorized(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.top_uncategorized(Bill(spark, base_dir).uncategorized_breakdown, 5)


def group_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.group_overlap_pairs(Bill(spark, base_dir).tagged)


def rule_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return AL.rule_validation(Bill(spark, base_dir).rules)


def _chargeable(bill: Bill) -> DataFrame:
    """Loaded lines with the groups that rules able to work put them in."""
    return AL.with_groups(bill.lines, AL.read_plan(CB.without_effect(bill.rules), bill.budget_entries))


def unclaimed_name_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return CB.unclaimed_name_prefixes(_chargeable(Bill(spark, base_dir)))


def pattern_catalogue_allocation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost per name pattern and month, for a catalogue of patterns derived from the names on the bill."""
    out = (out_dir or job_folder(spark, "pattern_catalogue_allocation")).rstrip("/")
    lines = Bill(spark, base_dir).lines
    write_table(lines.groupBy("instance_name", "billing_month").agg(F.count("*").alias("line_count"), F.sum("cost").alias("cost")), f"{out}/names")
    names = spark.read.parquet(f"{out}/names")
    by_name = CA.by_name_and_month(names)
    write_table(CA.matching_patterns(by_name.select("name").distinct(), CA.name_patterns(names)), f"{out}/matches")
    return CA.catalogue_costs(by_name, spark.read.parquet(f"{out}/matches"))


def chargeback_statement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole bill charged to cost groups; writes the rules left out and a check against the bill."""
    out = out_dir or job_folder(spark, "chargeback_statement")
    bill = Bill(spark, base_dir)
    write_csv(AL.rule_validation(bill.rules), f"{out}/rules_left_out")
    write_table(CB.charges(_chargeable(bill)), f"{out}/charges")
    charged = spark.read.parquet(f"{out}/charges")
    check = CB.charges_against_bill(charged)
    write_csv(check, f"{out}/monthly_check")
    wrong = check.where("NOT agrees").count()
    if wrong:
        raise ValueError(f"charges of {wrong} months do not add up to the bill; see {out}/monthly_check")
    return charged.drop("billed_cost")


# ---------------------------------------------------------------- budgets

def budget_entry_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).validated_budgets.select(
        "entry_id", "group_name", "period", "kind", "amount", "months_covered"
    )


def monthly_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).budgets


def plan_month_axis(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).axis


def group_month_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).group_month


def planning_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).grid


def planning_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return Bill(spark, base_dir).planning_totals


def budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return BU.budget_variance(Bill(spark, base_dir).group_month)


def group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return BU.group_summary(bill.group_month, bill.groups)


def undefined_budget_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return BU.undefined_budget_months(Bill(spark, base_dir).group_month)


def coverage_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return BU.coverage_reconciliation(bill.billed_monthly(), bill.actuals, bill.axis)


def group_budget_burn(spark: SparkSession, base_dir: str) -> DataFrame:
    return BU.group_budget_burn(Bill(spark, base_dir).group_month)


def open_month_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    bill = Bill(spark, base_dir)
    return FC.open_month_forecast(bill.tagged, bill.metadata, CO.superseded_files(bill.metadata).select("file_id"), bill.budgets)


def planned_vs_unplanned_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return BU.planned_vs_unplanned_series(Bill(spark, base_dir).planning_totals)


# ---------------------------------------------------------------- reports

def full_analysis_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overall summary row; writes the monthly, month-by-service, service,
    region and top-instance views as CSV (empty views are skipped)."""
    out = out_dir or job_folder(spark, "full_analysis_report")
    lines = Bill(spark, base_dir).lines.select(*AN.REPORT_COLUMNS).persist()
    views = {
        "monthly_totals": AN.monthly_totals(lines),
        "cost_summary": AN.cost_summary(lines),
        "service_breakdown": AN.service_breakdown(lines),
        "region_breakdown": AN.region_breakdown(lines),
        "top_cost_instances": AN.top_cost_instances(lines, 10),
    }
    write_views(views, out)
    # The summary row is kept as a table beside the views; returning it read
    # back lets the cached lines go.
    write_table(AN.overall_summary(lines), f"{out}/overall_summary")
    lines.unpersist()
    return spark.read.parquet(f"{out}/overall_summary")


@dataclass
class QuickReport:
    stats: DataFrame
    top_services: DataFrame
    trend: DataFrame


def quick_report(bill: Bill, n: int = 5) -> QuickReport:
    lines = bill.lines
    return QuickReport(AN.quick_stats(lines), AN.top_services(lines, n), AN.monthly_cost_trend(lines))


def quick_analysis_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quick totals; writes the top 5 services and the monthly trend as CSV."""
    report = quick_report(Bill(spark, base_dir))
    write_views({"top_services": report.top_services, "monthly_cost_trend": report.trend},
                out_dir or job_folder(spark, "quick_analysis_report"), skip_empty=False)
    return report.stats


EXPORT_MONTHS = ["2025-01", "2025-02", "2025-03", "2026-01"]


def filtered_cost_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         months: list[str] | None = None) -> DataFrame:
    """Production virtual-server lines of the requested months, exported as CSV.

    Requested months missing from the bill are reported and dropped; with
    none left the job returns no rows and writes nothing.
    """
    bill = Bill(spark, base_dir)
    lines = bill.lines
    requested = months or EXPORT_MONTHS
    check = requested_month_check(lines, requested).collect()
    present = [r["requested_month"] for r in check if r["present"]]
    missing = [r["requested_month"] for r in check if not r["present"]]
    if missing:
        log.warning("requested months not in the bill: %s", ", ".join(sorted(missing)))
    if not present:
        return lines.limit(0)
    criteria = dict(PROD_VIRTUAL_SERVERS.criteria)
    criteria["billing_month"] = present
    kept = bill.kept_lines(lambda lines: filter_lines(lines, LineFilter(criteria, "and"))).persist()
    out = out_dir or job_folder(spark, "filtered_cost_export")
    write_csv(kept, f"{out}/lines")
    write_csv(AN.filtered_monthly_costs(kept), f"{out}/monthly_costs")
    write_csv(AN.filtered_instance_details(kept), f"{out}/instance_details")
    kept.unpersist()
    return kept


def line_detail_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-line detail written as tab-separated files, one folder per month."""
    out = out_dir or job_folder(spark, "line_detail_export")
    bill = Bill(spark, base_dir)
    detail = AN.unique_line_detail(bill.loaded_lines(), bill.line_tasks)
    write_sorted_by_month(detail, f"{out}/detail", AN.line_detail_order())
    write_csv(AN.month_subtotals(bill.lines), f"{out}/month_subtotals")
    return detail.orderBy(*AN.line_detail_order())


def budget_plan_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group-month table; writes every plan view and the budget quarantine."""
    out = out_dir or job_folder(spark, "budget_plan_report")
    bill = Bill(spark, base_dir)
    # Later views reuse the cached plans of these two tables, which hold only what the views read.
    tagged = bill.tagged = bill.tagged.select("file_id", "line_no", "billing_month", "service_name", "resource", "cost", "usage", "groups").persist()
    group_month = bill.group_month.persist()
    views = {
        "invalid_budget_entries": BU.invalid_budget_entries(bill.validated_budgets),
        "planning_grid": bill.grid,
        "planning_totals": bill.planning_totals,
        "budget_variance": BU.budget_variance(group_month),
        "group_summary": BU.group_summary(group_month, bill.groups),
        "undefined_budget_months": BU.undefined_budget_months(group_month),
        "coverage_reconciliation": BU.coverage_reconciliation(bill.billed_monthly(), bill.actuals, bill.axis),
        "coverage_summary": AL.coverage_summary(tagged),
        "uncategorized_breakdown": bill.uncategorized_breakdown,
    }
    for name, df in views.items():
        write_csv(df, f"{out}/{name}")
    write_table(group_month, f"{out}/group_month_table")
    tagged.unpersist()
    group_month.unpersist()
    return spark.read.parquet(f"{out}/group_month_table")


@dataclass
class DashboardData:
    insights: DataFrame
    trend: DataFrame
    top_services: DataFrame
    region_share: DataFrame
    service_pivot: DataFrame
    planned_series: DataFrame


def dashboard_data(bill: Bill) -> DashboardData:
    lines = bill.lines
    return DashboardData(
        AN.key_insights(lines), AN.monthly_cost_trend(lines), AN.top_services(lines, 10),
        AN.region_cost_share(lines, 8), AN.top_service_pivot(lines, 5),
        BU.planned_vs_unplanned_series(bill.planning_totals),
    )


def billing_dashboard_data(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key insights; writes the series of each chart as CSV."""
    data = dashboard_data(Bill(spark, base_dir))
    write_views({"monthly_cost_trend": data.trend, "top_services": data.top_services, "region_cost_share": data.region_share,
                 "top_service_pivot": data.service_pivot, "planned_vs_unplanned_series": data.planned_series},
                out_dir or job_folder(spark, "billing_dashboard_data"), skip_empty=False)
    return data.insights
