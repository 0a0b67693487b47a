"""Single-pass rule and filter evaluation against a plain-Python evaluation.

The Python side matches every pattern with the ``re`` module, one line and one
rule at a time, on the smallest billing folder.
"""

import math
import os
import re

import pytest

from spendgrid.plans import jobs
from spendgrid.plans.bill import Bill

LISTS = [("instances", "instance_name"), ("services", "service_name"), ("regions", "region"),
         ("months", "billing_month")]
HEADERS = {"Instance Name": "instance_name", "Service Name": "service_name", "Plan Name": "plan_name",
           "Region": "region", "Resource": "resource", "Consumer ID": "consumer_id", "Account ID": "account_id",
           "Billing Month": "billing_month", "Usage Quantity": "usage_quantity", "Cost": "cost",
           "Original Cost": "original_cost"}
NUMERIC = {"usage_quantity", "usage", "original_cost", "volume_cost", "cost", "currency_rate", "exchange_rate_used"}


def item_matches(value, item, numeric):
    if value is None:
        return False
    if numeric:
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", item.strip()):
            return value == float(item)
        value = repr(float(value))
    if "*" in item:
        return re.search(item.replace("*", ".*"), value, re.IGNORECASE) is not None
    return re.fullmatch(item, value, re.IGNORECASE) is not None


def criteria_of(row):
    crit = {}
    for field, col in LISTS:
        if row[field] is not None:
            crit[col] = list(row[field])
    if row["patterns"] is not None:
        name = row["pattern_column"] or "instance_name"
        crit[HEADERS.get(name, name)] = list(row["patterns"])
    return crit


def keeps(line, crit, logic):
    known = {c: v for c, v in crit.items() if c in line}
    def col_ok(c, items):
        return any(item_matches(line[c], i, c in NUMERIC) for i in items)
    if not (isinstance(logic, str) and logic.lower() == "or"):
        return all(col_ok(c, v) for c, v in known.items())
    months = known.pop("billing_month", None)
    if known:
        hit = any(col_ok(c, v) for c, v in known.items())
    else:
        hit = len(crit) == (1 if months is not None else 0)
    if months is not None:
        hit = hit and line["billing_month"] in months
    return hit


@pytest.fixture(scope="module")
def bill(spark, data_root):
    return Bill(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def lines(bill):
    return [r.asDict() for r in bill.lines.collect()]


def test_group_membership_matches_python(spark, bill, lines):
    rules = bill.rules.collect()
    groups = {r["group_name"] for r in rules} | {r["group_name"] for r in bill.budget_entries.collect()}
    expected = set()
    for g in groups:
        inc = [r for r in rules if r["group_name"] == g and not r["exclude"]]
        exc = [r for r in rules if r["group_name"] == g and r["exclude"]]
        if not inc and not exc:
            continue
        for ln in lines:
            member = any(keeps(ln, criteria_of(r), r["logic"]) for r in inc) if inc else True
            if member and not any(keeps(ln, criteria_of(r), r["logic"]) for r in exc):
                expected.add((g, ln["file_id"], ln["line_no"]))
    got = {(r[0], r[1], r[2]) for r in bill.members.select("group_name", "file_id", "line_no").collect()}
    assert got == expected


def test_saved_filter_summaries_match_python(spark, bill, lines, data_root):
    summaries = {r["filter_id"]: r for r in jobs.saved_filter_summaries(spark, bill.base_dir).collect()}
    for f in bill.table("saved_filters").collect():
        hit = [ln for ln in lines if keeps(ln, criteria_of(f), f["logic"]) != bool(f["exclude"])]
        got = summaries[f["filter_id"]]
        assert got["record_count"] == len(hit), f["filter_name"]
        assert math.isclose(got["total_cost"], sum(ln["cost"] for ln in hit), rel_tol=1e-9, abs_tol=1e-6)
        assert got["unique_instances"] == len({ln["instance_name"] for ln in hit if ln["instance_name"] is not None})
        months = [ln["billing_month"] for ln in hit if ln["billing_month"] is not None]
        assert got["first_month"] == (min(months) if months else None)


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_instances(spark, folder).collect()}
    exact = {(r[0], r[1]): r[5] for r in jobs.cost_summary(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_value_identity_matches_python(spark, bill, lines):
    rules = bill.rules.collect()
    groups = {r["group_name"] for r in rules}
    value_cols = [c for c in lines[0] if c not in ("file_id", "line_no", "file_name")]
    key_cols = ["account_id", "billing_month", "service_name", "instance_name", "cost"]
    expected = {}
    for g in groups:
        inc = [r for r in rules if r["group_name"] == g and not r["exclude"]]
        exc = [r for r in rules if r["group_name"] == g and r["exclude"]]
        if inc:
            start = {tuple(ln[c] for c in value_cols) for ln in lines
                     if any(keeps(ln, criteria_of(r), r["logic"]) for r in inc)}
            start = [dict(zip(value_cols, t)) for t in start]
        else:
            start = list(lines)
        removed = {tuple(ln[c] for c in key_cols) for ln in lines
                   if any(keeps(ln, criteria_of(r), r["logic"]) for r in exc)}
        for ln in start:
            if tuple(ln[c] for c in key_cols) in removed or ln["billing_month"] is None:
                continue
            cost, count = expected.get((g, ln["billing_month"]), (0.0, 0))
            expected[(g, ln["billing_month"])] = (cost + ln["cost"], count + 1)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.allocate_groups_value_identity(spark, bill.base_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (cost, count) in expected.items():
        assert got[k][1] == count, k
        assert math.isclose(got[k][0], cost, rel_tol=1e-9, abs_tol=1e-6), k


def test_numeric_pattern_matches_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = Bill(spark, folder).lines.select("file_id", "line_no", "usage_quantity").collect()
    expected = {(r[0], r[1]) for r in lines if re.search("1.*.5.*", repr(r[2]), re.IGNORECASE)}
    got = {(r[0], r[1]) for r in jobs.filter_numeric_pattern(spark, folder).collect()}
    assert got == expected
