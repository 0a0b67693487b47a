"""Totals of any span of months, and the export of all saved filters."""

from collections import defaultdict

import pytest

from spendgrid.operators.filters import tag_filters
from spendgrid.plans import jobs
from spendgrid.plans.bill import Bill


def test_every_span_against_python(spark, loaded):
    folder, lines = loaded
    lines = [x for x in lines if x["billing_month"] is not None and x["service_name"] is not None]
    months = sorted({x["billing_month"] for x in lines})
    monthly = defaultdict(lambda: [0, 0.0, set()])
    for x in lines:
        sums = monthly[x["service_name"], x["billing_month"]]
        sums[0] += 1
        sums[1] += x["cost"]
        sums[2] |= {x["instance_name"]} - {None}
    expected = {}
    for service in {s for s, _ in monthly}:
        for i, first in enumerate(months):
            count, cost, names = 0, 0.0, set()
            for last in months[i:]:
                if (service, last) in monthly:
                    more = monthly[service, last]
                    count, cost, names = count + more[0], cost + more[1], names | more[2]
                if count:
                    expected[first, last, service] = (count, cost, len(names))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.service_totals_any_span(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (count, cost, names) in expected.items():
        assert got[key][0] == count and got[key][1] == pytest.approx(cost, abs=1e-6)
        assert abs(got[key][2] - names) <= 0.05 * names


def test_saved_filters_are_exported_apart(spark, loaded, scratch):
    folder, _ = loaded
    bill = Bill(spark, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.saved_filter_export(spark, folder, f"{scratch}/out").collect()}
    kept = tag_filters(bill.lines, bill.saved_filters).collect()
    expected, counts = defaultdict(list), defaultdict(int)
    for x in kept:
        counts[x["filter_id"]] += 1
        if x["instance_name"] is not None and x["service_name"] is not None:
            expected[x["filter_id"], x["instance_name"], x["service_name"]].append(x)
    assert set(got) == set(expected)
    for key, rows in expected.items():
        regions = [x["region"] for x in sorted(rows, key=lambda x: (x["file_name"], x["file_id"], x["line_no"])) if x["region"] is not None]
        sums = [sum(x[c] for x in rows) for c in ("cost", "original_cost", "usage_quantity")]
        assert got[key][:3] == pytest.approx(sums, abs=0.0101)
        assert got[key][3:] == (len({x["billing_month"] for x in rows} - {None}), regions[0] if regions else None)

    options = {"header": True, "escape": '"', "multiLine": True}
    unused = {int(r["filter_id"]) for r in spark.read.csv(f"{scratch}/out/without_lines", **options).collect()}
    assert unused == {i for i, _ in bill.saved_filters} - set(counts)
    some = min(counts, key=counts.get)
    cells = spark.read.csv(f"{scratch}/out/lines/filter_id={some}", **options).collect()
    as_text = sorted(str((x["file_id"], x["line_no"], x["instance_name"], x["region"])) for x in kept if x["filter_id"] == some)
    assert sorted(str((int(x["file_id"]), int(x["line_no"]), x["instance_name"], x["region"])) for x in cells) == as_text
