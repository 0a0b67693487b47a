"""Named incremental jobs over a folder of billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources.tables import read_exports
from .incremental import ingest_increments, read_loaded_lines


def incremental_export_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                              batch_files: int | None = None) -> DataFrame:
    """Load every export file in arrival order and read the table.

    With an existing ``table_dir`` the load resumes after its last committed
    batch; a new folder under the shared checkpoint folder is used otherwise.
    """
    files, lines = read_exports(spark, base_dir)
    table = table_dir or job_folder(spark, "incremental_export_ingest")
    ingest_increments(files, lines, table, batch_files=batch_files)
    return read_loaded_lines(spark, table)
