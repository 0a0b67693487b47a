"""Reading the corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.session import job_folder


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows once to a new table under ``spark.checkpoint.dir`` and reads them from there.

    What follows can read them several times, and does not repeat the work when
    an executor is lost.
    """
    folder = job_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
