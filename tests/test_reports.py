"""Report jobs: the files they write and the rows they return."""

import csv
import glob
import os

from pyspark.sql import functions as F

from spendgrid.plans import jobs
from spendgrid.sources.tables import loaded_lines, loaded_lines_of


def read_csv_rows(folder, sep=","):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.DictReader(fh, delimiter=sep)))
    return rows


def test_full_report_writes_views_and_returns_summary(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    summary = jobs.full_analysis_report(spark, folder, out_dir=scratch).collect()
    assert len(summary) == 1
    written = sorted(os.listdir(scratch))
    assert written == ["cost_summary", "monthly_totals", "overall_summary", "region_breakdown",
                       "service_breakdown", "top_cost_instances"]
    monthly = read_csv_rows(os.path.join(scratch, "monthly_totals"))
    expected = {r["billing_month"]: r["total_cost"] for r in jobs.monthly_totals(spark, folder).collect()}
    assert {r["billing_month"]: float(r["total_cost"]) for r in monthly} == expected
    assert len(read_csv_rows(os.path.join(scratch, "top_cost_instances"))) == 10


def test_line_detail_files_keep_the_row_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.line_detail_export(spark, folder, out_dir=scratch)
    months = sorted(d for d in os.listdir(os.path.join(scratch, "detail")) if d.startswith("billing_month="))
    assert len(months) == out.select("billing_month").distinct().count()
    total = 0
    for m in months:
        rows = read_csv_rows(os.path.join(scratch, "detail", m), sep="\t")
        total += len(rows)
        keys = [(-float(r["cost"]), int(r["file_id"]), int(r["line_no"])) for r in rows]
        assert keys == sorted(keys)
    assert total == out.count()
    subtotals = read_csv_rows(os.path.join(scratch, "month_subtotals"))
    assert sum(int(r["record_count"]) for r in subtotals) == total


def test_filtered_export_drops_missing_months_and_stops_when_none_remain(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    kept = jobs.filtered_cost_export(spark, folder, out_dir=scratch)
    months = {r[0] for r in kept.select("billing_month").distinct().collect()}
    assert months <= {"2025-01", "2025-02", "2025-03"}
    assert len(read_csv_rows(os.path.join(scratch, "lines"))) == kept.count()
    none = jobs.filtered_cost_export(spark, folder, out_dir=os.path.join(scratch, "none"), months=["2031-01"])
    assert none.count() == 0 and not os.path.exists(os.path.join(scratch, "none"))


def test_plan_report_writes_every_view(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    gm = jobs.budget_plan_report(spark, folder, out_dir=scratch)
    assert gm.count() > 0
    assert set(os.listdir(scratch)) == {
        "group_month_table", "invalid_budget_entries", "planning_grid", "planning_totals", "budget_variance", "group_summary",
        "undefined_budget_months", "coverage_reconciliation", "coverage_summary", "uncategorized_breakdown"}
    invalid = read_csv_rows(os.path.join(scratch, "invalid_budget_entries"))
    assert {r["period"] for r in invalid} == {"Q5-25", "Sept-24"}


def test_folders_combine_by_name_without_dedup(spark, data_root):
    one = os.path.join(data_root, "sf0.001")
    both = loaded_lines_of(spark, [one, one])
    assert both.count() == 2 * loaded_lines(spark, one).count()
    assert both.agg(F.countDistinct("file_id", "line_no")).first()[0] == loaded_lines(spark, one).count()
