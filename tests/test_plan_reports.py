"""Plan reports on real billing data against Python sums over the group-month table."""

import math
import os

import pytest

from spendgrid.plans import jobs


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def table(spark, folder):
    return [r.asDict() for r in jobs.group_month_table(spark, folder).collect()]


def test_group_month_laws(table):
    assert len({(r["group_name"], r["billing_month"]) for r in table}) == len(table)
    for r in table:
        assert close(r["planned"] + r["not_planned"], r["actual"])
        if r["is_unlimited"]:
            assert r["budget"] is None and close(r["planned"], r["actual"])
        elif not r["has_budget_entry"]:
            assert r["budget"] == 0.0 and r["planned"] == 0.0


def test_grid_and_totals(spark, folder, table):
    axis = [r[0] for r in jobs.plan_month_axis(spark, folder).orderBy("axis_pos").collect()]
    groups = {r["group_name"] for r in jobs.group_summary(spark, folder).collect()}
    grid = {(r["group_name"], r["billing_month"]): r for r in jobs.planning_grid(spark, folder).collect()}
    assert len(grid) == len(groups) * (len(axis) + 1)
    cells = {(r["group_name"], r["billing_month"]): r for r in table if r["on_axis"]}
    for g in groups:
        for m in axis:
            want = cells.get((g, m), {"planned": 0.0, "not_planned": 0.0})
            assert close(grid[(g, m)]["planned"], want["planned"])
            assert close(grid[(g, m)]["not_planned"], want["not_planned"])
        total = grid[(g, None)]
        assert close(total["planned"], sum(grid[(g, m)]["planned"] for m in axis))
        assert close(total["total"], total["planned"] + total["not_planned"])
    totals = {r["billing_month"]: r for r in jobs.planning_totals(spark, folder).collect()}
    for m in axis:
        assert close(totals[m]["total"], sum(grid[(g, m)]["total"] for g in groups))
    assert close(totals[None]["total"], sum(totals[m]["total"] for m in axis))
    series = {r["billing_month"] for r in jobs.planned_vs_unplanned_series(spark, folder).collect()}
    assert series == {m for m in axis if totals[m]["total"] > 0}


def test_variance_summary_notes(spark, folder, table):
    variance = {(r["group_name"], r["billing_month"]): r for r in jobs.budget_variance(spark, folder).collect()}
    kept = [r for r in table if r["on_axis"] and (r["is_unlimited"] or r["budget"] > 0 or r["actual"] > 0)]
    assert set(variance) == {(r["group_name"], r["billing_month"]) for r in kept}
    statuses = {v["status"] for v in variance.values()}
    assert statuses == {"Planned", "Not Planned", "Within Budget", "Over Budget"}
    summary = {r["group_name"]: r for r in jobs.group_summary(spark, folder).collect()}
    for g, s in summary.items():
        rows = [r for r in table if r["group_name"] == g]
        assert close(s["total_cost"], sum(r["actual"] for r in rows))
        assert s["months_with_cost"] == sum(1 for r in rows if r["actual"] > 0)
    notes = {(r[0], r[1]) for r in jobs.undefined_budget_months(spark, folder).collect()}
    assert notes == {(r["group_name"], r["billing_month"]) for r in table
                     if r["actual"] > 0 and not r["has_budget_entry"]}


def test_reconciliation_against_line_totals(spark, folder):
    billed = {r[0]: r[2] for r in jobs.month_subtotals(spark, folder).select(
        "billing_month", "record_count", "total_cost").collect()}
    actual = {}
    for r in jobs.group_monthly_costs(spark, folder).collect():
        actual[r["billing_month"]] = actual.get(r["billing_month"], 0.0) + r["actual"]
    for r in jobs.coverage_reconciliation(spark, folder).collect():
        m = r["billing_month"]
        assert close(r["billed_total"], billed.get(m, 0.0)) and close(r["group_total"], actual.get(m, 0.0))
        diff = r["group_total"] - r["billed_total"]
        assert r["status"] == ("overlap" if diff > 1 else "gap" if diff < -2 else "match")


def test_budget_burn_against_python(spark, folder, table):
    rows = sorted((r for r in table if not r["is_unlimited"]),
                  key=lambda r: (r["group_name"], r["billing_month"]))
    expected, running = {}, {}
    for r in rows:
        key = (r["group_name"], r["billing_month"][:4])
        b, a = running.get(key, (0.0, 0.0))
        b, a = b + r["budget"], a + r["actual"]
        running[key] = (b, a)
        if r["has_budget_entry"]:
            expected[(r["group_name"], r["billing_month"])] = (b, a)
    got = {(r["group_name"], r["billing_month"]): (r["ytd_budget"], r["ytd_actual"])
           for r in jobs.group_budget_burn(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (b, a) in expected.items():
        assert close(got[k][0], b) and close(got[k][1], a)
