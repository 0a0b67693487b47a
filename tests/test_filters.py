"""Filter semantics: wildcards, exact regex matches, AND / OR / exclude, numbers."""

import pytest
from pyspark.sql import functions as F

from helpers import lines_df, rows_of
from spendgrid.functions.numbers import float_text
from spendgrid.operators.filters import LineFilter, filter_lines, filter_month_range, requested_month_check


@pytest.fixture()
def logic_lines(spark):
    rows = [
        dict(instance_name="till-harbour", service_name="Message Queue", billing_month="2024-02"),
        dict(instance_name="till-market", service_name="Object Archive", billing_month="2024-12"),
        dict(instance_name="oven-market", service_name="Message Queue", billing_month="2024-12"),
        dict(instance_name="oven-harbour", service_name="Object Archive", billing_month="2024-12"),
        dict(instance_name="van-7", service_name="Maps", billing_month="2024-12"),
    ]
    return lines_df(spark, rows)


def kept(df, criteria, logic="and", exclude=False):
    return sorted(r["line_no"] for r in filter_lines(df, criteria, logic, exclude).select("line_no").collect())


def test_or_with_months_keeps_month_as_and(logic_lines):
    crit = {"Instance Name": ["*till*"], "Service Name": ["*Archive*"], "Billing Month": ["2024-12"]}
    assert kept(logic_lines, crit, "or") == [2, 4]
    assert kept(logic_lines, {"instance_name": ["*oven*"], "billing_month": ["2024-12"]}, "and") == [3, 4]
    crit = {"instance_name": ["*van*"], "service_name": ["*queue*"], "billing_month": ["2024-12"]}
    assert kept(logic_lines, crit, "OR") == [3, 5]


def test_or_months_are_literal_and_months_alone_select_them(logic_lines):
    assert kept(logic_lines, {"billing_month": ["2024-1*"]}, "or") == []
    assert kept(logic_lines, {"billing_month": ["2024-02"]}, "or") == [1]
    assert kept(logic_lines, {"billing_month": ["2024-1*"]}, "and") == [2, 3, 4, 5]


def test_each_line_once_under_or(logic_lines):
    assert kept(logic_lines, {"instance_name": ["*market*"], "service_name": ["*Queue*"]}, "or") == [1, 2, 3]


def test_empty_criteria_and_unknown_columns(logic_lines):
    assert kept(logic_lines, {}, "and") == [1, 2, 3, 4, 5]
    assert kept(logic_lines, {}, "or") == [1, 2, 3, 4, 5]
    assert kept(logic_lines, {"Tags": ["x"]}, "and") == [1, 2, 3, 4, 5]
    assert kept(logic_lines, {"Tags": ["x"]}, "or") == []
    assert kept(logic_lines, {"Tags": ["x"], "instance_name": ["*van*"]}, "or") == [5]
    assert kept(logic_lines, {"Tags": ["x"], "billing_month": ["2024-12"]}, "or") == []


def test_wildcards_are_unanchored_regex_and_exact_is_whole_value(spark):
    df = lines_df(spark, [
        dict(instance_name="my-dev-1"), dict(instance_name="a-b"), dict(instance_name="SERVER-01"),
        dict(instance_name="server-01-x"), dict(instance_name=None), dict(instance_name="München-1"),
    ])
    assert kept(df, {"instance_name": ["dev-*"]}) == [1]
    assert kept(df, {"instance_name": ["a.b"]}) == [2]
    assert kept(df, {"instance_name": ["server-01"]}) == [3]
    assert kept(df, {"instance_name": ["*MÜNCHEN*"]}) == [6]
    assert kept(df, {"instance_name": []}) == []
    assert kept(df, {"instance_name": ["prod-db-01", "dev-*"]}) == [1]


def test_exclude_keeps_nulls_and_partitions_the_input(spark):
    df = lines_df(spark, [
        dict(instance_name="fleet-map", service_name="Maps", cost=12.5),
        dict(instance_name="orders", service_name="Queue", cost=3.0),
        dict(instance_name=None, service_name="Queue", cost=0.5),
        dict(instance_name="orders-eu", service_name=None, cost=9.0),
    ])
    queue = {"service_name": ["Queue"]}
    assert filter_lines(df, queue).agg(F.sum("cost")).first()[0] == 3.5
    assert filter_lines(df, queue, exclude=True).agg(F.sum("cost")).first()[0] == 21.5
    assert kept(df, {"instance_name": ["orders*"]}, exclude=True) == [1, 3]
    either = {"instance_name": ["*-eu"], "service_name": ["Queue"], "billing_month": ["2025-01"]}
    assert kept(df, either, "or") == [2, 3, 4]
    assert kept(df, either, "or", exclude=True) == [1]


def test_numeric_equality_and_patterns(spark):
    df = lines_df(spark, [dict(cost=0.0, usage_quantity=150.5), dict(cost=-0.0, usage_quantity=12.0),
                          dict(cost=3.5, usage_quantity=4.2e-05), dict(cost=7.0, usage_quantity=15.25)])
    assert kept(df, {"Cost": "0"}) == [1, 2]
    assert kept(df, {"cost": ["0.0", "3.5"]}) == [1, 2, 3]
    assert kept(df, {"Usage Quantity": "1*.5*"}) == [1, 4]
    assert kept(df, {"usage_quantity": "*e-05"}) == [3]
    assert dict(filter_lines(df, {"Cost": "0"}).dtypes)["cost"] == "double"


def test_float_text_matches_python_repr(spark):
    values = [150.5, 12.0, 4.2e-05, 12345678.0, 1e16, 1e-5, 0.1 + 0.2, 123456789012.5, -0.0,
              0.00042, 1e22, 2.5e-200, -7.5e-7, 1234567.0, 0.001, 99999999.99, 1.5e300]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_pattern_column_by_header_or_snake_name(spark):
    df = lines_df(spark, [dict(plan_name="2.0 Ghz, 8 Cores", service_name="Bare Metal Servers"),
                          dict(plan_name="Standard", service_name="Bare Metal Servers")])
    assert kept(df, {"Plan Name": ["*Ghz, 8*"], "service_name": ["Bare Metal*"]}) == [1]
    assert kept(df, {"plan_name": ["*ghz*"]}) == [1]


def test_exact_pattern_matches_the_whole_value(spark):
    df = lines_df(spark, [dict(instance_name=n) for n in ["prod-1", "prod-1\n", "prod-1x"]])
    assert kept(df, {"instance_name": ["prod.1"]}) == kept(df, {"instance_name": ["prod-1"]}) == [1]


def test_month_range_and_requested_months(spark):
    df = lines_df(spark, [dict(billing_month=m) for m in ["2024-06", "2024-07", "2025-06", "2025-07", None]])
    assert kept_range(df) == [2, 3]
    check = {r[0]: r[1] for r in requested_month_check(df, ["2024-07", "2026-01"]).collect()}
    assert check == {"2024-07": True, "2026-01": False}


def kept_range(df):
    return sorted(r[0] for r in filter_month_range(df, "2024-07", "2025-06").select("line_no").collect())


def test_filter_stays_in_the_scan_without_python(spark, tmp_path, capsys):
    df = lines_df(spark, [dict(instance_name="prod-1", cost=1.0)])
    df.write.parquet(str(tmp_path / "l"))
    plan = filter_lines(spark.read.parquet(str(tmp_path / "l")),
                        LineFilter({"instance_name": ["*prod*"], "billing_month": ["2025-01"]}, "or"))
    capsys.readouterr()
    plan.explain(mode="formatted")
    text = capsys.readouterr().out
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "PushedFilters" in text and "billing_month" in text
    assert rows_of(plan, "line_no") == [(1,)]
