"""Reading export CSV files with their metadata preamble."""

import os

import pytest

from spendgrid.operators.analysis import monthly_totals
from spendgrid.plans import jobs
from spendgrid.plans.bill import Bill

# Invented exports of a bakery chain.
MARCH = '''Billing Month,Account Name,Created Time,Currency,Currency Rate
2024-03,"Bakery, North",2024-04-02T06:15:00Z,PLN,4

Service Name,Plan Name,Instance Name,Cost,Region,Currency
Oven Telemetry,"Hourly, ""hot"" ovens",rye-sensor,36,pl-waw,PLN
Message Queue,Free,orders,2,pl-waw,PLN
Message Queue,Free,returns,-0.5,,PLN
'''
APRIL = '''Created Time,Billing Month
2024-04-11T19:40:00Z,2024-04

Cost,Instance Name
7.77,orders
pending,van-tracker
'''
NO_LINES = '''Account Name,Billing Month
"Bakery, North",2024-05

Cost,Instance Name
'''


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "exports")
    os.makedirs(path)
    for name, text in [("bakery-instances-2024-03.csv", MARCH), ("bakery-instances-2024-04.csv", APRIL),
                       ("bakery-instances-2024-05.csv", NO_LINES), ("bakery-summary-2024-03.csv", MARCH)]:
        with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return path


def test_folder_is_loaded_once_and_analysed_later(spark, folder, scratch):
    def totals(name, **options):
        out = os.path.join(scratch, name)
        jobs.ingest_csv_folder(spark, folder, out, **options)
        bill = Bill.of_ingest(spark, out)
        march = bill.kept_lines(lambda rows: rows.where("billing_month = '2024-03'"))
        plan = march._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(billing_month" in plan
        assert bill.metadata.count() == 2 and march.count() == 3
        return {r["billing_month"]: r["total_cost"] for r in monthly_totals(bill.lines).collect()}

    converted, native = totals("converted"), totals("native", convert=False)
    assert converted["2024-04"] == 1.4 and native["2024-04"] == 7.77
    assert native["2024-03"] == pytest.approx(4 * converted["2024-03"], abs=0.03)
    assert totals("other-rate", fallback_rate=2.0)["2024-04"] == pytest.approx(3.88, abs=0.011)


def written(scratch, **texts):
    path = os.path.join(scratch, "made")
    for name, text in texts.items():
        os.makedirs(os.path.join(path, name))
        with open(os.path.join(path, name, "a-instances-1.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return path


def test_broken_files_are_set_aside(spark, scratch):
    path = written(scratch, good="Billing Month\n2024-01\n\nCost\n1\n", broken='Billing Month\n2024-01\n\nCost\n"1\n2\n', empty="\n")
    out = os.path.join(scratch, "loaded")
    assert [r["cost"] for r in jobs.ingest_csv_folder(spark, path, out, convert=False).collect()] == [1]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{out}/rejected_exports").collect()) == ["no_rows", "unclosed_quote"]
