"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file states one job's result over views named after the
billing tables. Files read the parsed file metadata as ``file_meta`` and the
loaded lines as ``loaded``; those relations are defined once, in
``file_meta.sql`` and ``loaded_lines.sql``, and put in front of every query.
The tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

LOADED_LINES = "loaded_lines"
FILE_META = "file_meta"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in (LOADED_LINES, FILE_META))


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, loaded lines included."""
    body = _text(name).strip().rstrip(";")
    meta = _text(FILE_META).strip().rstrip(";")
    loaded = _text(LOADED_LINES).strip().rstrip(";")
    shared = f"WITH file_meta AS (\n{meta}\n),\nloaded AS (\n{loaded}\n)"
    if body.upper().startswith("WITH "):
        return f"{shared},\n{body[5:]}"
    return f"{shared}\n{body}"
