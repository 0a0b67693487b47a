"""Budget alerts over arriving files."""

import re
from datetime import datetime, timedelta

import pytest

from spendgrid.streaming import alerts
from helpers import FILES_SCHEMA, RAW_LINE_SCHEMA, raw_line

RULES = ("rule_id bigint, group_name string, rule_pos int, logic string, exclude boolean, instances array<string>, services array<string>, "
         "regions array<string>, months array<string>, pattern_column string, patterns array<string>")
# Invented costs of one file each, in order of arrival: month, instance and cost.
DELIVERED = [("2024-01", "web-1", 60), ("2024-01", "db-1", 500), ("2024-01", "web-2", 41), ("2024-02", "web-1", 150), ("2024-01", "web-1", -90),
             ("2024-01", "web-1", 900), ("2024-03", "web-1", 1), ("2024-02", "db-1", 5)]


def tables_of(spark):
    start = datetime(2024, 5, 1)
    files = [(i, f"a-instances-{i}.csv", start + timedelta(hours=i // 2), "Billing Month,Currency Rate", f"{month},1", ["Cost"])
             for i, (month, _, _) in enumerate(DELIVERED)]
    lines = [raw_line(i, 1, instance_name=name, cost=str(cost)) for i, (_, name, cost) in enumerate(DELIVERED) for _ in "ab"]  # replayed
    rules = [(1, "web", 1, "and", False, ["web*"], None, None, None, None, None), (2, "db", 1, "and", False, ["db*"], None, None, None, None, None)]
    entries = [(1, "web", 1, "2024-01", "100"), (2, "web", 2, "2024-02", "200"), (3, "web", 3, "2024-03", "0"), (4, "db", 1, "2024-01", "planned"),
               (5, "db", 2, "2024-02", "-1")]
    return (spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, RAW_LINE_SCHEMA), spark.createDataFrame(rules, RULES),
            spark.createDataFrame(entries, "entry_id bigint, group_name string, entry_pos int, period string, value string"))


def issued(spark, state):
    return sorted((r["group_name"], r["billing_month"], r["budget"], r["file_id"], r["actual_at_alert"])
                  for r in alerts.read_budget_alerts(spark, state).collect())


EXPECTED = [("db", "2024-02", -1.0, 7, 5.0), ("web", "2024-01", 100.0, 2, 101.0), ("web", "2024-03", 0.0, 6, 1.0)]


@pytest.mark.parametrize("size", [3, 8])
def test_one_alert_for_any_batches_and_restarts(spark, scratch, monkeypatch, size):
    files, lines, rules, entries = tables_of(spark)
    for start in range(0, len(DELIVERED), size):
        files.where(f"file_id BETWEEN {start} AND {start + size - 1}").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run(checkpoint):
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
        alerts.start_budget_alerts(stream, lines, rules, entries, f"{scratch}/state", f"{scratch}/{checkpoint}").awaitTermination()

    # The first run stops after its second batch of lines is loaded and before its alerts are written.
    whole, calls = alerts.first_breaches, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == min(2, len(DELIVERED) // size):
            raise RuntimeError("stopped for the test")
        return whole(*args)

    monkeypatch.setattr(alerts, "first_breaches", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        run("checkpoint")
    monkeypatch.setattr(alerts, "first_breaches", whole)
    run("checkpoint")
    assert issued(spark, f"{scratch}/state") == EXPECTED
    run("new-checkpoint")  # offers all files again
    assert issued(spark, f"{scratch}/state") == EXPECTED


def test_lines_of_earlier_batches_are_not_read_again(spark, scratch, monkeypatch):
    files, lines, rules, entries = tables_of(spark)
    plan, budgets = alerts.AL.read_plan(rules, entries), alerts.BU.monthly_budgets(alerts.BU.budget_entry_validation(entries))
    plans, with_groups = [], alerts.AL.with_groups

    def noting(new_lines, plan):
        plans.append(new_lines._jdf.queryExecution().executedPlan().toString())
        return with_groups(new_lines, plan)

    monkeypatch.setattr(alerts.AL, "with_groups", noting)
    for start in (0, 4):
        alerts.alert_batch(files.where(f"file_id BETWEEN {start} AND {start + 3}"), lines, plan, budgets, scratch)
    assert len(plans) == 2 and all(re.search(r"PartitionFilters: \[.*load_attempt#\d+ (=|IN) ", p) for p in plans)
    assert issued(spark, scratch) == EXPECTED
