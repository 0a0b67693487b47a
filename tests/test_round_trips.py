"""Values that exports and reports must carry unchanged."""

import uuid

import pytest
from pyspark.sql import functions as F

from spendgrid.functions.numbers import rounded_sum
from spendgrid.functions.text import matches_pattern
from spendgrid.operators import analysis
from spendgrid.operators.budget import budget_entry_validation
from spendgrid.plans import jobs
from spendgrid.sinks import write_csv

# Invented cells with everything that needs quoting.
CELLS = [" ", " edge ", 'say "hi", ok', "two\nlines", "tab\there", "back\\slash", "plain"]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_written_csv_reads_back(spark, scratch, sep):
    path = write_csv(spark.createDataFrame([(c, "end") for c in CELLS], "a string, b string"), f"{scratch}/{uuid.uuid4().hex}", sep)
    back = spark.read.options(header=True, sep=sep, escape='"', multiLine=True).csv(path)
    assert sorted(map(tuple, back.collect())) == sorted((c, "end") for c in CELLS)


def test_case_folding_and_escaped_stars(spark):
    df = spark.createDataFrame([("İstanbul-1",), ("a*",), ("a..",)], "v string")

    def hits(pattern):
        return df.where(matches_pattern(F.col("v"), pattern)).count()

    assert hits("istanbul*") == hits("ista.?nbul*") == 1
    assert hits(r"^a\*") == 2


def test_very_large_cell_is_summed(spark):
    df = spark.createDataFrame([(1e30,), (0.005,), (None,)], "cost double")
    assert df.agg(rounded_sum("cost")).first()[0] == pytest.approx(1e30)
    assert df.where("cost < 1").agg(rounded_sum("cost")).first()[0] == 0.0


def test_budget_values_lose_white_space_of_any_kind(spark):
    entries = spark.createDataFrame([(1, "G", 1, "2025-01", "\t100 ")], "entry_id long, group_name string, entry_pos int, period string, value string")
    assert tuple(budget_entry_validation(entries).select("kind", "amount").first()) == ("amount", 100.0)


def test_pivot_ranks_services_over_lines_without_a_month(spark):
    lines = spark.createDataFrame([(None, "big", 100.0, False), ("2025-01", "small", 1.0, False), ("2025-01", "big", 0.5, False)],
                                  "billing_month string, service_name string, cost double, is_partial_month boolean")
    assert [r.service_name for r in analysis.top_service_pivot(lines, 1).collect()] == ["big"]


@pytest.mark.parametrize("job", [jobs.filter_lines_and, jobs.month_range_lines])
def test_filters_run_before_copies_are_removed(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    top = plan.split("Aggregate", 1)[1]
    assert "2024-07" in top or "prod" in top.lower()


def test_reports_write_the_views_they_name(spark, data_root, scratch):
    folder, out = f"{data_root}/sf0.001", f"{scratch}/{uuid.uuid4().hex}"
    jobs.billing_dashboard_data(spark, folder, f"{out}/dashboard")
    jobs.quick_analysis_report(spark, folder, f"{out}/quick")

    def read(path):
        return spark.read.options(header=True, escape='"').csv(f"{out}/{path}").count()

    assert read("dashboard/top_service_pivot") == jobs.top_service_pivot(spark, folder).count()
    assert read("dashboard/region_cost_share") == jobs.region_cost_share(spark, folder).count()
    assert read("quick/monthly_cost_trend") == jobs.monthly_cost_trend(spark, folder).count()
