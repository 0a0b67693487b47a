"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from spendgrid.plans import jobs
from spendgrid.plans.oracles import ORACLE_SQL

TABLES = ["export_files", "export_lines", "plan_rules", "budget_entries", "saved_filters"]
JOB = {"requested_month_check": jobs.requested_month_check_job}
# Columns rounded to cents may differ by one cent where the exact sum is a half-cent tie.
CENT = 0.0101


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (abs(a - b) <= CENT and round(a, 2) == a)
    return a == b


def _key(row):
    return tuple((x is None, round(x, 1) if isinstance(x, float) else str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, duck, folder, name):
    job = JOB.get(name) or getattr(jobs, name)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=_key)
    expected = sorted((tuple(r) for r in duck.execute(ORACLE_SQL[name]).fetchall()), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
