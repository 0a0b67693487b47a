"""Exports that replace each other, and months projected to their end."""

import calendar
from collections import defaultdict
from datetime import datetime

import pytest

from spendgrid.operators import corrections as CO
from spendgrid.operators import forecast as FC
from spendgrid.plans import jobs
from spendgrid.plans.bill import Bill


def superseded_by_hand(files):
    """File id -> id of the file that replaces it."""
    rivals = defaultdict(list)
    for f in files:
        if f["billing_month"] is not None and "-instances-" in f["file_name"]:
            rivals[f["file_name"].split("-instances-")[0], f["billing_month"]].append(f)
    gone = {}
    for group in rivals.values():
        best = max(group, key=lambda f: (not f["is_partial"], f["arrived_at"] or datetime.min, f["file_id"]))
        gone |= {f["file_id"]: best["file_id"] for f in group if f["file_id"] != best["file_id"]}
    return gone


def test_bill_is_corrected_from_the_ingested_table(spark, loaded, scratch):
    folder, lines = loaded
    ingested = jobs.ingest(Bill(spark, folder), f"{scratch}/ingest")
    rows = jobs.corrected_monthly_bill(spark, folder, ingested.folder, f"{scratch}/first").collect()
    gone = superseded_by_hand(ingested.metadata.collect())
    assert gone
    stored = {r["file_id"]: r["replaced_by"] for r in spark.read.parquet(f"{scratch}/first/superseded_files").collect()}
    assert stored == gone
    sums, files = defaultdict(lambda: [0.0, 0.0]), defaultdict(set)
    for line in lines:
        if line["billing_month"] is not None:
            sums[line["billing_month"]][line["file_id"] in gone] += line["cost"]
            if line["file_id"] in gone:
                files[line["billing_month"]].add(line["file_id"])
    assert {r["billing_month"] for r in rows} == set(sums)
    for r in rows:
        kept, old = sums[r["billing_month"]]
        assert (r["total_cost"], r["superseded_cost"], r["loaded_cost"]) == pytest.approx((kept, old, kept + old))
        assert r["superseded_files"] == len(files[r["billing_month"]])
    assert spark.read.parquet(f"{scratch}/first/lines").count() == sum(line["file_id"] not in gone for line in lines)


def test_who_replaces_whom(spark):
    day = [datetime(2025, 1, d) for d in range(1, 9)]
    files = spark.createDataFrame([
        (1, "a-instances-x.csv", "2025-01", True, day[7]), (2, "a-instances-y.csv", "2025-01", False, day[1]),  # complete first
        (3, "a-instances-z.csv", "2025-01", False, day[1]), (4, "a-instances-x.csv", "2025-02", True, None),  # then the greatest id
        (5, "b-instances-x.csv", None, False, day[3]), (6, "b-instances-x.csv", None, False, day[4]),
        (7, "instances-x.csv", "2025-01", False, day[3]), (8, "instances-x.csv", "2025-01", False, day[4])],
        "file_id long, file_name string, billing_month string, is_partial boolean, arrived_at timestamp")
    got = {(r["file_id"], r["replaced_by"]) for r in CO.superseded_files(files).collect()}
    assert got == {(1, 3), (2, 3)}


def test_forecast_of_written_lines(spark):
    made = {1: "2024-02-10T08:00:00Z", 2: "2024-02-20T23:30:00-05:00", 3: None, 4: "2024-02-29"}
    metadata = spark.createDataFrame([(i, "2024-02", t, t is not None) for i, t in made.items()],
                                     "file_id long, billing_month string, created_time string, is_partial boolean")
    lines = [(1, 10.0, ["web", "all"]), (1, -5.0, ["web"]), (2, 100.0, ["all"]), (3, 7.0, ["web"]), (4, 900.0, ["all"]), (1, 1.0, [])]
    tagged = spark.createDataFrame([("2024-02", *line) for line in lines] + [("2024-01", 3, 50.0, ["web"])],
                                   "billing_month string, file_id long, cost double, groups array<string>")
    budgets = spark.createDataFrame([("web", "2024-02", 21.0, False)], "group_name string, billing_month string, budget double, is_unlimited boolean")
    superseded = spark.createDataFrame([(4,)], "file_id long")
    got = {r["group_name"]: tuple(r)[1:] for r in FC.open_month_forecast(tagged, metadata, superseded, budgets).collect()}
    assert got["web"] == ("2024-02", 12.0, pytest.approx(5 * 2.9 + 7), 21.0, False, True)
    assert got["all"] == ("2024-02", 110.0, pytest.approx(10 * 2.9 + 100 * 29 / 20), 0.0, False, True)
    assert len(got) == 2


def test_forecast_against_python(spark, loaded):
    folder, lines = loaded
    bill = Bill(spark, folder)
    files = {f["file_id"]: f for f in bill.metadata.collect()}
    gone = superseded_by_hand(files.values())
    open_months = {x["billing_month"] for x in lines if x["is_partial_month"] and x["file_id"] not in gone}
    expected = defaultdict(lambda: [0.0, 0.0])
    for m in bill.members.collect():
        if m["billing_month"] in open_months and m["file_id"] not in gone:
            f, factor = files[m["file_id"]], 1.0
            if f["is_partial"]:
                year, month, day = map(int, f["created_time"][:10].split("-"))
                factor = calendar.monthrange(year, month)[1] / day
            sums = expected[m["group_name"], m["billing_month"]]
            sums[0] += m["cost"]
            sums[1] += m["cost"] * factor
    budgets = {(r["group_name"], r["billing_month"]): r for r in bill.group_month.collect()}
    rows = jobs.open_month_forecast(spark, folder).collect()
    assert {(r["group_name"], r["billing_month"]) for r in rows} == set(expected)
    for r in rows:
        key = r["group_name"], r["billing_month"]
        assert (r["actual"], r["forecast"]) == pytest.approx(expected[key])
        assert (r["budget"], r["is_unlimited"]) == (budgets[key]["budget"], budgets[key]["is_unlimited"])
        assert r["over_budget"] == (not r["is_unlimited"] and r["forecast"] > r["budget"])
