"""Access to the billing tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .exports import load_lines

# Tables a billing folder holds: exports as they land, plus the cost plan
# and saved filters that the analysis jobs read.
BILLING_TABLES = ["export_files", "export_lines", "plan_rules", "budget_entries", "saved_filters"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw ``export_files`` and ``export_lines`` tables."""
    return read_table(spark, base_dir, "export_files"), read_table(spark, base_dir, "export_lines")


def loaded_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, converted line items of every accepted export under ``base_dir``."""
    files, lines = read_exports(spark, base_dir)
    return load_lines(files, lines)


def loaded_lines_of(spark: SparkSession, base_dirs: list[str]) -> DataFrame:
    """Loaded lines of several billing folders as one table.

    The folders are combined by column name; a column one folder lacks is
    NULL for its lines, and nothing is de-duplicated across folders, so two
    exports of the same month in different folders both count.
    """
    parts = [loaded_lines(spark, d) for d in base_dirs]
    if not parts:
        raise ValueError("no billing folder given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
