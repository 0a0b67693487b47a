"""Budget spreading, overrides and the plan reports built on the group-month table."""

import pytest

from helpers import rows_of
from spendgrid.operators import budget as BU

BUDGET_SCHEMA = "entry_id bigint, group_name string, entry_pos int, period string, value string"
ACTUAL_SCHEMA = "group_name string, billing_month string, actual double"


def validated(spark, entries):
    return BU.budget_entry_validation(spark.createDataFrame(entries, BUDGET_SCHEMA))


def test_entry_kinds_and_periods(spark):
    v = validated(spark, [
        (1, "G", 1, "Q1-25", "300"), (2, "G", 2, "h2-25", "planned"), (3, "G", 3, "Annual-24", " 1.2e4 "),
        (4, "G", 4, "Sept-24", "5"), (5, "G", 5, "Q5-25", "5"), (6, "G", 6, "2025-13", "5"),
        (7, "G", 7, "Mar-25", "not_planned"), (8, "G", 8, "Year-26", "tbd"), (9, "G", 9, "2024-11", "-7"),
    ])
    got = {r["entry_id"]: (r["kind"], r["amount"], r["months_covered"]) for r in v.collect()}
    assert got == {1: ("amount", 300.0, 3), 2: ("unlimited", None, 6), 3: ("amount", 12000.0, 12),
                   4: ("invalid_period", None, None), 5: ("invalid_period", None, None),
                   6: ("invalid_period", None, None), 7: ("zero", 0.0, 1), 8: ("zero", 0.0, 12),
                   9: ("amount", -7.0, 1)}


def test_spread_and_last_entry_wins(spark):
    b = BU.monthly_budgets(validated(spark, [(1, "G", 1, "Q1-25", "300"), (2, "G", 2, "Feb-25", "50")]))
    assert rows_of(b, "billing_month", "budget", "entry_id") == [
        ("2025-01", 100.0, 1), ("2025-02", 50.0, 2), ("2025-03", 100.0, 1)]
    b = BU.monthly_budgets(validated(spark, [(1, "G", 2, "Q1-25", "300"), (2, "G", 1, "Feb-25", "50")]))
    assert rows_of(b, "billing_month", "budget") == [("2025-01", 100.0), ("2025-02", 100.0), ("2025-03", 100.0)]
    axis = BU.plan_month_axis(b)
    assert rows_of(axis) == [("2025-01", 1), ("2025-02", 2), ("2025-03", 3)]


@pytest.fixture()
def plan_tables(spark):
    entries = [(1, "G", 1, "Q1-25", "300"), (2, "U", 1, "Jan-25", "planned"), (3, "Z", 1, "Feb-25", "not_planned")]
    budgets = BU.monthly_budgets(validated(spark, entries))
    axis = BU.plan_month_axis(budgets)
    actuals = spark.createDataFrame([
        ("G", "2025-01", 80.0), ("G", "2025-02", 100.0), ("G", "2025-03", 130.0), ("G", "2025-04", 9.0),
        ("U", "2025-01", 70.0), ("N", "2025-02", -10.0), ("Z", "2025-02", 5.0),
    ], ACTUAL_SCHEMA)
    groups = spark.createDataFrame([(g,) for g in ["G", "U", "Z", "N", "Empty"]], "group_name string")
    gm = BU.group_month_table(actuals, budgets, axis)
    return gm, groups, axis, actuals


def test_planned_split_and_variance(plan_tables):
    gm, _, _, _ = plan_tables
    split = {(r[0], r[1]): (r[2], r[3]) for r in gm.select("group_name", "billing_month", "planned", "not_planned").collect()}
    assert split[("G", "2025-01")] == (80.0, 0.0)
    assert split[("G", "2025-02")] == (100.0, 0.0)
    assert split[("G", "2025-03")] == (100.0, 30.0)
    assert split[("N", "2025-02")] == (0.0, -10.0)
    assert split[("U", "2025-01")] == (70.0, 0.0)
    for r in gm.collect():
        assert r["planned"] + r["not_planned"] == pytest.approx(r["actual"])
    var = {(r[0], r[1]): (r["variance"], r["variance_pct"], r["status"]) for r in BU.budget_variance(gm).collect()}
    assert var[("G", "2025-03")] == (pytest.approx(30.0), pytest.approx(30.0), "Over Budget")
    assert var[("G", "2025-01")][2] == "Within Budget" and var[("G", "2025-02")][2] == "Within Budget"
    assert var[("U", "2025-01")] == (None, None, "Planned")
    assert var[("Z", "2025-02")] == (5.0, 0.0, "Not Planned")
    assert ("G", "2025-04") not in var


def test_grid_totals_summary_and_notes(plan_tables):
    gm, groups, axis, actuals = plan_tables
    months = BU.axis_months(axis)
    grid = BU.planning_grid(gm, groups, months)
    assert grid.count() == 5 * 3 + 5
    g_total = [r for r in grid.collect() if r["group_name"] == "G" and r["billing_month"] is None][0]
    assert (g_total["planned"], g_total["not_planned"], g_total["total"]) == (280.0, 30.0, 310.0)
    empty = [r for r in grid.collect() if r["group_name"] == "Empty"]
    assert all(r["total"] == 0 for r in empty)
    totals = {r[0]: r[3] for r in BU.planning_totals(grid).collect()}
    assert totals[None] == pytest.approx(sum(v for k, v in totals.items() if k is not None))
    summary = {r[0]: r for r in BU.group_summary(gm, groups).collect()}
    assert summary["G"]["total_cost"] == 319.0 and summary["G"]["months_with_cost"] == 4
    assert summary["U"]["unlimited_cost"] == 70.0 and summary["Empty"]["total_cost"] == 0.0
    notes = rows_of(BU.undefined_budget_months(gm))
    assert notes == [("G", "2025-04", 9.0)]


def test_reconciliation_statuses(spark):
    axis = spark.createDataFrame([("2025-01", 1), ("2025-02", 2), ("2025-03", 3), ("2025-04", 4)],
                                 "billing_month string, axis_pos bigint")
    billed = spark.createDataFrame([(m, 100.0) for m in ["2025-01", "2025-02", "2025-03", "2025-04"]],
                                   "billing_month string, billed_total double")
    actuals = spark.createDataFrame([("A", "2025-01", 101.0), ("A", "2025-02", 101.01),
                                     ("A", "2025-03", 98.0), ("A", "2025-04", 97.99)], ACTUAL_SCHEMA)
    out = {r[0]: r["status"] for r in BU.coverage_reconciliation(billed, actuals, axis).collect()}
    assert out == {"2025-01": "match", "2025-02": "overlap", "2025-03": "match", "2025-04": "gap"}


def test_budget_burn_runs_within_the_year(spark):
    rows = [("G", m, b, False, a, 0.0, 0.0, True, True) for m, b, a in
            [("2024-12", 50.0, 60.0), ("2025-01", 100.0, 80.0), ("2025-02", 100.0, 130.0), ("2025-03", 0.0, 10.0)]]
    rows.append(("G", "2025-04", None, False, 500.0, 0.0, 500.0, False, True))
    rows.append(("G", "2025-05", 700.0, False, 0.0, 0.0, 0.0, True, True))
    rows.append(("U", "2025-01", None, True, 5.0, 5.0, 0.0, True, True))
    gm = spark.createDataFrame(rows, "group_name string, billing_month string, budget double, is_unlimited boolean, "
                                     "actual double, planned double, not_planned double, has_budget_entry boolean, "
                                     "on_axis boolean")
    got = {r["billing_month"]: r for r in BU.group_budget_burn(gm).collect()}
    assert sorted(got) == ["2024-12", "2025-01", "2025-02", "2025-03", "2025-05"]
    assert got["2025-05"]["ytd_actual"] == 720.0
    assert got["2024-12"]["over_budget"] and got["2024-12"]["burn_pct"] == pytest.approx(120.0)
    assert got["2025-02"]["ytd_budget"] == 200.0 and got["2025-02"]["ytd_actual"] == 210.0
    assert got["2025-02"]["over_budget"] and not got["2025-01"]["over_budget"]
    assert got["2025-03"]["burn_pct"] == pytest.approx(110.0)
