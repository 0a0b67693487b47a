"""Cost-group allocation: independence, include/exclude rules, coverage, overlaps."""

import itertools

import pytest

from helpers import lines_df, rows_of
from spendgrid.operators import allocation as AL

RULES_SCHEMA = (
    "rule_id bigint, group_name string, rule_pos int, logic string, exclude boolean, "
    "instances array<string>, services array<string>, regions array<string>, months array<string>, "
    "pattern_column string, patterns array<string>"
)
BUDGET_SCHEMA = "entry_id bigint, group_name string, entry_pos int, period string, value string"


def rule(rid, group, pos, exclude=False, logic="and", instances=None, services=None, regions=None,
         months=None, pattern_column=None, patterns=None):
    return (rid, group, pos, logic, exclude, instances, services, regions, months, pattern_column, patterns)


def plan(spark, rules, budgets=()):
    r = spark.createDataFrame(rules, RULES_SCHEMA)
    b = spark.createDataFrame(list(budgets), BUDGET_SCHEMA)
    return r, b, AL.read_plan(r, b)


@pytest.fixture()
def month_lines(spark):
    costs = [("2025-01", "till", "Queue", 4.0), ("2025-01", "fleet", "Maps", 6.0), ("2025-01", "books", "Archive", 1.5),
             ("2025-02", "till", "Queue", 8.0), ("2025-02", "fleet", "Maps", 10.0), ("2025-02", "books", "Archive", 2.0)]
    return lines_df(spark, [dict(billing_month=m, instance_name=i, service_name=s, cost=c) for m, i, s, c in costs])


def group_costs(spark, lines, rules, budgets=()):
    _, _, p = plan(spark, rules, budgets)
    members = AL.group_line_membership(AL.with_groups(lines, p))
    return {(r[0], r[1]): r[2] for r in AL.group_monthly_costs(members).collect()}


def test_months_per_rule_and_include_minus_exclude(spark, month_lines):
    rules = [
        rule(1, "Shop in January", 1, services=["Queue", "Maps"], months=["2025-01"]),
        rule(2, "Archive in February", 1, services=["Archive"], months=["2025-02"]),
        rule(3, "Without January queues", 1, services=["*"]),
        rule(4, "Without January queues", 2, exclude=True, services=["Queue"], months=["2025-01"]),
    ]
    assert group_costs(spark, month_lines, rules) == {
        ("Shop in January", "2025-01"): 10, ("Archive in February", "2025-02"): 2,
        ("Without January queues", "2025-01"): 7.5, ("Without January queues", "2025-02"): 20}


def test_groups_without_rules_or_matches_are_empty_and_exclude_only_starts_from_all(spark, month_lines):
    rules = [
        rule(1, "Nothing", 1, instances=["ghost-*"]),
        rule(2, "No queues", 1, exclude=True, services=["Queue"]),
    ]
    budgets = [(9, "Budget only", 1, "Jan-25", "10")]
    r, b, p = plan(spark, rules, budgets)
    assert [g.name for g in p] == ["Budget only", "No queues", "Nothing"]
    got = group_costs(spark, month_lines, rules, budgets)
    assert not any(k[0] in ("Nothing", "Budget only") for k in got)
    assert got[("No queues", "2025-01")] == 7.5 and got[("No queues", "2025-02")] == 12


def test_overlaps_count_in_each_group_and_coverage_counts_lines_once(spark):
    lines = lines_df(spark, [dict(instance_name="a", cost=60.0), dict(instance_name="b", cost=40.0)])
    rules = [rule(1, "G1", 1, instances=["a"]), rule(2, "G2", 1, instances=["a"])]
    _, _, p = plan(spark, rules)
    tagged = AL.with_groups(lines, p)
    cov = AL.coverage_summary(tagged).first()
    assert cov["categorized_cost"] == 60 and cov["allocated_cost"] == 120
    assert cov["uncategorized_cost"] == 40 and cov["coverage_pct"] == pytest.approx(60.0)
    assert cov["categorized_records"] + cov["uncategorized_records"] == cov["total_records"] == 2
    assert rows_of(AL.group_overlap_pairs(tagged)) == [("G1", "G2", 1, 60.0)]


def test_uncategorized_are_true_non_members(spark):
    lines = lines_df(spark, [dict(instance_name="x", service_name=None, resource="r1", cost=1.0, usage=None),
                             dict(instance_name="y", service_name="S", resource=None, cost=2.0, usage=3.0),
                             dict(instance_name="z", cost=3.0)])
    _, _, p = plan(spark, [rule(1, "Z", 1, instances=["z"])])
    un = AL.uncategorized_lines(AL.with_groups(lines, p))
    assert sorted(r["line_no"] for r in un.collect()) == [1, 2]
    br = AL.uncategorized_breakdown(un)
    assert rows_of(br) == [("2025-01", "S", "Unknown", 2.0, 3.0), ("2025-01", "Unknown", "r1", 1.0, 0.0)]
    assert rows_of(AL.uncategorized_monthly(br)) == [("2025-01", 3.0)]
    assert rows_of(AL.top_uncategorized(br, 1)) == [("S - Unknown", 2.0)]


def test_overlap_pairs_match_brute_force(spark):
    rows = [dict(instance_name=f"i{n}", service_name=f"s{n % 3}", region=f"r{n % 2}", cost=float(n))
            for n in range(30)]
    lines = lines_df(spark, rows)
    rules = [rule(1, "S0", 1, services=["s0"]), rule(2, "R1", 1, regions=["r1"]),
             rule(3, "All", 1, instances=["*"]), rule(4, "S1", 1, services=["s1"])]
    _, _, p = plan(spark, rules)
    tagged = AL.with_groups(lines, p)
    members = {}
    for r in tagged.collect():
        for g in r["groups"]:
            members.setdefault(g, {})[r["line_no"]] = r["cost"]
    expected = []
    for a, b in itertools.combinations(sorted(members), 2):
        shared = set(members[a]) & set(members[b])
        if shared:
            expected.append((a, b, len(shared), float(sum(members[a][i] for i in shared))))
    assert rows_of(AL.group_overlap_pairs(tagged)) == sorted(expected)


def test_value_identity_collapses_copies_and_excludes_by_key(spark):
    lines = lines_df(spark, [
        dict(instance_name="a", service_name="S", cost=10.0, region="east"),
        dict(instance_name="a", service_name="S", cost=10.0, region="east"),
        dict(instance_name="b", service_name="S", cost=5.0, region="east"),
        dict(instance_name="b", service_name="S", cost=5.0, region="west"),
    ])
    rules = [rule(1, "G", 1, services=["S"]), rule(2, "G", 2, exclude=True, regions=["west"])]
    _, _, p = plan(spark, rules)
    by_row = {k: v for k, v in group_costs(spark, lines, rules).items()}
    assert by_row[("G", "2025-01")] == 25.0
    by_value = rows_of(AL.allocate_by_value(lines, p))
    assert by_value == [("G", "2025-01", 10.0, 1)]


def test_rule_validation(spark):
    rules = spark.createDataFrame([
        rule(1, "A", 1, pattern_column="Tags", patterns=["x"]),
        rule(2, "B", 1, instances=[]),
        rule(3, "C", 1),
        rule(4, "D", 1, pattern_column="plan_name", patterns=["x"]),
        rule(5, "E", 1, pattern_column="Plan Name", patterns=[], services=["s"]),
    ], RULES_SCHEMA)
    assert rows_of(AL.rule_validation(rules)) == [(1, "A", "unknown_column"), (2, "B", "empty_list"),
                                                  (3, "C", "no_criteria"), (5, "E", "empty_list")]


def test_rules_are_evaluated_once_per_line(spark, capsys):
    lines = lines_df(spark, [dict(instance_name="zzq-1", cost=1.0), dict(instance_name="other", cost=2.0)])
    _, _, p = plan(spark, [rule(1, "Z", 1, instances=["zzq-*"]), rule(2, "Y", 1, instances=["*"])])
    tagged = AL.with_groups(lines, p)
    for df in (AL.group_line_membership(tagged), AL.uncategorized_lines(tagged),
               AL.group_overlap_pairs(tagged), AL.allocate_by_value(lines, p)):
        capsys.readouterr()
        df.explain()
        physical = capsys.readouterr().out
        assert physical.count("zzq-") == 1, physical
