"""Reference SQL of the jobs, keyed by job name."""

from __future__ import annotations

from ..operators.sql import reference_names, reference_sql

ORACLE_SQL = {name: reference_sql(name) for name in reference_names()}
