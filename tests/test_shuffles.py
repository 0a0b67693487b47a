"""How often the lines of a bill are moved: this decides what a large bill takes in memory and disk."""

import re

from pyspark.sql import functions as F

from spendgrid.operators import allocation as AL
from spendgrid.operators import analysis as AN
from spendgrid.operators.filters import LineFilter
from spendgrid.plans import jobs
from spendgrid.plans.bill import Bill
from spendgrid.sources import exports
from spendgrid.sources.exports import unique_lines


def physical(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def shuffles(plan):
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_copies_are_removed_without_sorting_input_splits(spark, data_root, capsys):
    lines = Bill(spark, f"{data_root}/sf0.001").raw_lines
    below = physical(unique_lines(lines), capsys).split("Exchange hashpartitioning")
    assert len(below) == 2 and "Sort" not in below[1]
    rows = spark.createDataFrame([(1, n % 9000, "x") for n in range(18000)], "file_id long, line_no long, cost string")
    assert unique_lines(rows).columns == rows.columns and unique_lines(rows).count() == 9000


def test_more_lines_take_more_tasks_not_larger_ones(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(exports, "LINES_A_TASK", 100)
    bill = Bill(spark, f"{data_root}/sf0.001")
    tasks = -(-bill.raw_lines.count() // 100)
    assert tasks > 10
    for lines in (bill.lines, bill.kept_lines(lambda rows: rows)):
        assert f", {tasks}), REPARTITION_BY_NUM" in physical(lines, capsys)


def test_metadata_of_many_files_costs_no_other_shuffle_of_lines(spark, data_root, monkeypatch, capsys):
    def opened():
        bill = Bill(spark, f"{data_root}/sf0.001")
        bill.raw_lines = bill.raw_lines.withColumn("line_no", F.col("line_no") * 3000)  # lines of a file in several tasks
        return bill.lines, bill.kept_lines(lambda rows: rows.where("cost > 1")), bill.loaded_lines()

    expected = [sorted(map(repr, lines.collect())) for lines in opened()]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(exports, "FILES_TO_SEND", 0)
    monkeypatch.setattr(exports, "LINES_A_TASK", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for lines, rows in zip(opened(), expected):
            plan = physical(lines, capsys)
            assert shuffles(plan) == 2 and plan.count("REPARTITION_BY_NUM") == 1  # the lines and the metadata
            assert sorted(map(repr, lines.collect())) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_code_of_the_plan_rules_is_short_enough_to_be_compiled(spark, data_root, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        Bill(spark, f"{data_root}/sf0.001").actuals.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods


def test_lines_are_shuffled_once_to_be_written_by_month(spark, data_root, capsys):
    bill = Bill(spark, f"{data_root}/sf0.001")
    assert shuffles(physical(bill.lines_by_month(), capsys)) == 1
    assert bill.lines_by_month().count() == bill.lines.count()


def test_line_detail_is_shuffled_once(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(exports, "LINES_A_TASK", 500)
    bill = Bill(spark, f"{data_root}/sf0.001")
    detail = jobs.line_detail_export(spark, bill.base_dir)
    assert shuffles(physical(detail, capsys)) == 1
    assert detail.collect() == AN.line_detail(bill.lines).orderBy(*AN.line_detail_order()).collect()


def test_lines_that_no_filter_keeps_are_not_shuffled(spark, data_root, capsys):
    for job in (jobs.saved_filter_summaries, jobs.saved_filter_monthly_costs):
        below = physical(job(spark, f"{data_root}/sf0.001"), capsys).split("REPARTITION_BY_NUM")
        assert len(below) == 2 and "Filter (size(filter_ids" in below[1]


def test_values_are_counted_before_groups_are_listed(spark, data_root):
    lines = Bill(spark, f"{data_root}/sf0.001").lines.limit(10)
    plan = [AL.GroupRules(f"group {n}", (LineFilter({"instance_name": ["*"]}, "and"),), ()) for n in range(70)]
    named = lines.where("instance_name IS NOT NULL")
    assert AL.with_value_marks(named, plan).count() == named.count()
    assert {r.record_count for r in AL.value_totals(AL.with_value_marks(named, plan), plan).groupBy("group_name").agg(
        F.sum("record_count").alias("record_count")).collect()} == {named.drop("file_id", "line_no", "file_name").distinct().where("billing_month IS NOT NULL").count()}


def test_a_line_kept_by_several_filters_is_stored_once(spark, data_root, scratch):
    jobs.saved_filter_export(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    kept = spark.read.parquet(f"{scratch}/out/kept")
    assert kept.where(F.size("filter_ids") > 1).count() > 0
    assert kept.count() == kept.select("file_id", "line_no").distinct().count()


def test_lines_written_by_month_take_tasks_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr(exports, "LINES_A_TASK", 100)
    monkeypatch.setattr(exports, "BLOCK_BITS", 3)
    # Invented lines, each twice: 900 of one month, 300 without a month and 20 of another month.
    lines = spark.sql("SELECT CASE WHEN id < 900 THEN '2024-01' WHEN id >= 1200 THEN '2024-02' END billing_month, id DIV 50 file_id, id line_no, "
                      "id * 2 cost FROM range(1220) LATERAL VIEW explode(array(1, 2)) AS copy")
    rows = exports.unique_lines_by_month(lines)
    plan = physical(rows, capsys)
    assert shuffles(plan) == 1 and "rangepartitioning" not in plan and ", 25), REPARTITION_BY_NUM" in plan
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, lines.distinct().collect()))
    sizes = rows.groupBy("billing_month", F.spark_partition_id()).count().groupBy("billing_month").count().collect()
    tasks = {r["billing_month"]: r["count"] for r in sizes}
    assert tasks["2024-01"] > 5 and tasks[None] > 2 and tasks["2024-02"] == 1
