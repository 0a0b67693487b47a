"""Catalogues of name patterns, and prefixes of names that no group claims."""

import random
import re
from collections import defaultdict

import pytest

from helpers import lines_df
from spendgrid.operators import catalogue as CA
from spendgrid.operators import chargeback as CB
from spendgrid.plans import jobs


def matches_by_hand(names, patterns):
    tests = {p: re.compile(".*".join(map(re.escape, p.split("*"))), re.S) for p in patterns if p.strip("*")}
    return {(n, p) for p, test in tests.items() for n in names if test.search(n)}


def test_thousands_of_patterns_match_like_plain_evaluation(spark):
    rng = random.Random(3)
    words = ["prod", "db", "web", "a", "ü", "(x", "cache", "q", "node", "50%", "_", "\n"]
    names = {"-".join(rng.choices(words, k=rng.randint(1, 6))) + str(rng.randrange(40)) for _ in range(400)} | {"", "aa", "long" * 2000}
    patterns = {"*".join(rng.choices(words + ["od", "1", "12", "e-", "a*a"], k=rng.randint(1, 6))) for _ in range(12000)} | {"*", "", "*aa*", "longlong"}
    assert len(patterns) > 5000
    found = CA.matching_patterns(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == matches_by_hand(names, patterns)


def test_catalogue_costs_against_python(spark, loaded):
    folder, lines = loaded
    names = {x["instance_name"] for x in lines} - {None}
    patterns = {re.sub("[-._]", "*", n.lower().strip()[:-1]) for n in names}
    matched = defaultdict(set)
    for name, pattern in matches_by_hand({n.lower() for n in names}, patterns):
        matched[name].add(pattern)
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for x in lines:
        found = matched[(x["instance_name"] or "").lower()]
        for pattern in found if x["billing_month"] is not None else ():
            sums = expected[pattern, x["billing_month"]]
            sums[0] += 1
            sums[1] += x["cost"]
            sums[2] += x["cost"] if len(found) == 1 else 0
    got = {(r["pattern"], r["billing_month"]): tuple(r)[2:] for r in jobs.pattern_catalogue_allocation(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k], abs=1e-6) for k in got)


def test_unclaimed_prefixes(spark):
    names = [("PROD-x", 1.0, []), ("prod.x", 2.0, []), (" Prod_y ", 4.0, ["g"]), ("prod.x", 8.0, ["g", "h"]), ("prod.x", -3.0, []),
             ("solo", 1.0, []), ("own-1", 5.0, ["g"]), ("-x", 1.0, []), (None, 1.0, []), ("ÜBER-1", 2.0, [])]
    lines = lines_df(spark, [{"instance_name": n, "cost": c, "billing_month": None if n == "solo" else "2025-01"} for n, c, _ in names])
    groups = spark.createDataFrame([(i, g) for i, (_, _, g) in enumerate(names, 1)], "line_no long, groups array<string>")
    got = {r["name_prefix"]: tuple(r)[1:] for r in CB.unclaimed_name_prefixes(lines.join(groups, "line_no")).collect()}
    assert got == {"prod": (0.0, 3, 2, 1, 12.0), "solo": (1.0, 1, 1, 0, 0.0), "über": (2.0, 1, 1, 1, 0.0)}


def test_prefixes_cover_all_unclaimed_cost(spark, loaded):
    folder, _ = loaded
    rows = jobs.unclaimed_name_prefixes(spark, folder).collect()
    unclaimed = sum(r["line_count"] for r in jobs.chargeback_statement(spark, folder).collect() if r["group_name"] is None)
    assert 0 < sum(r["unclaimed_lines"] for r in rows) <= unclaimed
