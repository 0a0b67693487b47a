"""Writers of report views: CSV with headers, tab-separated detail, Parquet tables.

Every writer refuses to write over an existing folder: jobs write into new
folders of their own, and nothing a caller points at is ever replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Cells read back as they were: quotes doubled, white space at the edges kept.
CSV_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write one view as CSV with a header row; returns the path."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, sep=sep).csv(path)
    return path


def write_views(views: Mapping[str, DataFrame], folder: str, skip_empty: bool = True) -> dict[str, str]:
    """Write each named view as CSV under ``folder``; empty views are skipped.

    The views are aggregates, so checking them for rows is cheap.
    """
    written = {}
    for name, df in views.items():
        if skip_empty and df.isEmpty():
            log.info("view %s has no rows; not written", name)
            continue
        written[name] = write_csv(df, f"{folder.rstrip('/')}/{name}")
    return written


def write_sorted_by_month(df: DataFrame, path: str, order: list[Column], month: str = "billing_month",
                          sep: str = "\t") -> str:
    """Tab-separated files with a header, one folder per month, rows in ``order``.

    ``order`` must start with the month. The global sort range-partitions the
    rows, so a large month is written by several tasks; its part files, read
    in name order, continue the row order. The partitioned write keeps the
    sort because its required ordering (the month) is a prefix of ``order``.
    """
    (df.orderBy(*order).write.mode("errorifexists").partitionBy(month)
     .options(**CSV_OPTIONS, sep=sep).csv(path))
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", together: bool = False) -> str:
    """Write a Parquet table, optionally partitioned.

    The rows of a partition are brought together first, so the number of files follows its size;
    adaptive execution splits large ones over several tasks. With ``together`` they already are,
    and no row is shuffled.
    """
    if partition_by:
        (df if together else df.hint("rebalance", *partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return path


def write_csv_each(df: DataFrame, path: str, tags: str, part: str, values: list[int]) -> str:
    """Write, for each of ``values``, the rows whose array ``tags`` holds it: as compressed CSV in a folder ``<part>=<value>``.

    A row with several tags is neither copied nor shuffled before it is written.
    """
    for value in values:
        (df.where(F.array_contains(tags, F.lit(value))).drop(tags).write.mode("errorifexists")
         .options(**CSV_OPTIONS, compression="gzip").csv(f"{path}/{part}={value}"))
    return path


def write_csv_parts(df: DataFrame, path: str, part: str) -> str:
    """Write CSV with a header row, apart for each value of ``part``: one folder ``<part>=<value>`` each."""
    df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).options(**CSV_OPTIONS).csv(path)
    return path
