"""Billing exports: discovery, file metadata and typed, converted line items.

An export file is delivered as one row of ``export_files`` (its name, arrival
time, the two metadata lines and the body header) and one row of
``export_lines`` per body line, every cell kept as raw text. Delivery is at
least once, so a body line may arrive again as an exact copy with the same
``(file_id, line_no)``.

Loading keeps the files whose name matches ``*instances-*.csv`` and that have
lines, removes replayed copies, parses numbers, divides amounts by the file's
exchange rate and stamps every line with its file's month and partial flag.
The file-level work runs on the small per-file table; the line-level work is a
single projection after one shuffle (the de-duplication on the line key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.compiled import compiled
from ..functions.numbers import is_invalid_number, number_or_zero, parse_number
from ..functions.text import csv_fields
from ..schema import CONVERTED_CELLS, EXPORT_NAME_GLOB, FALLBACK_RATE, LINE_COLUMNS, NUMERIC_CELLS

# Shapes of creation times that are read; anything else is unparseable.
_ISO_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
BLOCK_BITS = 12  # of the line number: so many lines of a file are shuffled together
LINES_A_TASK = 1 << 16  # that are sorted together to remove copies
FILES_TO_SEND = 1 << 17  # so many files' metadata is sent to every task; that of more files is shuffled like the lines
SHARES = 16  # in which the lines of one file meet its metadata when both are shuffled
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def name_matches_exports(file_name: Column) -> Column:
    """Whole-name, case-sensitive match of the ``*instances-*.csv`` glob.

    The glob has no ``%`` or ``_``, so it becomes a LIKE pattern by turning
    each ``*`` into ``%``.
    """
    return file_name.like(EXPORT_NAME_GLOB.replace("*", "%"))


def discover_exports(files: DataFrame) -> DataFrame:
    """Export files a load would pick up by name, with or without lines."""
    return files.where(name_matches_exports(F.col("file_name"))).select("file_id", "file_name")


def _meta_pairs() -> Column:
    """Metadata key/value pairs of a file, empty keys or values dropped."""
    keys = csv_fields(F.col("meta_keys_line"))
    values = csv_fields(F.col("meta_values_line"))
    pairs = F.transform(keys, lambda k, i: F.struct(k.alias("k"), F.get(values, i).alias("v")))
    return F.filter(
        pairs,
        lambda p: p["k"].isNotNull() & p["v"].isNotNull() & (p["k"] != "") & (p["v"] != ""),
    )


def _meta_value(pairs: Column, key: str) -> Column:
    """Value of ``key`` among the pairs; a repeated key keeps its last value."""
    hits = F.filter(pairs, lambda p: p["k"] == F.lit(key))
    return F.try_element_at(hits, F.lit(-1))["v"]


def wall_clock(created: Column) -> Column:
    """An ISO creation time as written, with no zone shift."""
    local = F.regexp_replace(created, _ZONE_SUFFIX, "")
    return F.when(created.rlike(_ISO_TIME), local.try_cast("timestamp_ntz"))


def wall_clock_month(created: Column) -> Column:
    """``yyyy-MM`` of an ISO creation time as written, with no zone shift."""
    return F.date_format(wall_clock(created), "yyyy-MM")


def file_metadata(files: DataFrame, fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """One row per export file with its parsed metadata (no line check).

    Columns: file_id, file_name, arrived_at, account_name, account_owner_id,
    billing_month, created_time, currency, currency_rate_text,
    exchange_rate_used, used_fallback, is_partial, has_currency, metadata.
    """
    pairs, columns = compiled(("file_metadata", fallback_rate), lambda: _metadata_columns(fallback_rate))
    with_pairs = files.select("file_id", "file_name", "arrived_at", "header", pairs.alias("_pairs"))
    return with_pairs.select(*columns)


def _metadata_columns(fallback_rate: float):
    pairs = _meta_pairs()
    p = F.col("_pairs")
    rate = parse_number(_meta_value(p, "Currency Rate"))
    created = F.coalesce(_meta_value(p, "Created Time"), _meta_value(p, "Creation Date"))
    month = _meta_value(p, "Billing Month")
    keys = F.array_distinct(F.transform(p, lambda x: x["k"]))
    columns = [
        "file_id",
        "file_name",
        "arrived_at",
        _meta_value(p, "Account Name").alias("account_name"),
        _meta_value(p, "Account Owner ID").alias("account_owner_id"),
        month.alias("billing_month"),
        created.alias("created_time"),
        _meta_value(p, "Currency").alias("currency"),
        _meta_value(p, "Currency Rate").alias("currency_rate_text"),
        F.when(rate != 0, rate).otherwise(F.lit(fallback_rate)).alias("exchange_rate_used"),
        F.coalesce(rate == 0, F.lit(True)).alias("used_fallback"),
        F.coalesce(wall_clock_month(created) == month, F.lit(False)).alias("is_partial"),
        F.coalesce(F.array_contains("header", "Currency"), F.lit(False)).alias("has_currency"),
        F.map_from_arrays(
            keys,
            F.transform(
                keys, lambda k: F.try_element_at(F.filter(p, lambda x: x["k"] == k), F.lit(-1))["v"]
            ),
        ).alias("metadata"),
    ]
    return pairs, columns


def files_with_lines(lines: DataFrame) -> DataFrame:
    """Distinct file ids that have at least one body line.

    The partial aggregation runs before the shuffle, so each task sends one
    row per file it saw rather than one per line.
    """
    return lines.select("file_id").distinct()


def export_metadata(files: DataFrame, lines: DataFrame,
                    fallback_rate: float = FALLBACK_RATE) -> DataFrame:
    """One metadata row per accepted file: matching name and at least one line."""
    meta = file_metadata(files.where(name_matches_exports(F.col("file_name"))), fallback_rate)
    return meta.join(files_with_lines(lines), "file_id", "left_semi")


def rejected_exports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Discovered files that a load skips, with the reason (``no_rows``)."""
    return (
        discover_exports(files)
        .join(files_with_lines(lines), "file_id", "left_anti")
        .withColumn("reason", F.lit("no_rows"))
    )


def line_tasks(lines: DataFrame) -> int:
    """Tasks in which copies are removed from a stored table of so many lines, so that a task's memory does not grow with it."""
    return max(1, -(-lines.count() // LINES_A_TASK))


def unique_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Body lines with replayed copies removed: one row per (file_id, line_no).

    Rows equal in ``(file_id, line_no)`` are exact copies, so any one of them
    stands for the line. De-duplicating on the key lets the optimizer drop
    every column a job does not read before the shuffle.

    Lines are shuffled before they are sorted by key, so a task sorts its share of the shuffle and
    never a whole input split. Neighbouring lines stay together, which compresses well, in blocks
    that keep a large file from landing in one task. Without ``tasks`` (see :func:`line_tasks`), the session's settings
    decide how many lines a task sorts.
    """
    number = [tasks] if tasks else []
    blocks = lines.withColumn("_block", F.shiftright("line_no", BLOCK_BITS)).repartition(*number, "file_id", "_block")
    return blocks.dropDuplicates(["file_id", "_block", "line_no"]).drop("_block")


def many_files(files: DataFrame) -> bool:
    """Whether there are too many files to send their metadata to every task."""
    return files.count() > FILES_TO_SEND


def _with_file_columns(lines: DataFrame, meta: DataFrame, many: bool, unique: bool, tasks: int | None) -> DataFrame:
    """Lines joined with the metadata of their files, replayed copies removed if ``unique``.

    The metadata of many files is dealt to the tasks in which copies are removed, so whole lines are shuffled once and
    the join sorts no more lines in a task than that does. A large file is dealt to several tasks.
    """
    if not many:
        return (unique_lines(lines, tasks) if unique else lines).join(F.broadcast(meta), "file_id")
    share = F.coalesce(F.pmod(F.shiftright("line_no", BLOCK_BITS), F.lit(SHARES)), F.lit(0)).cast("int")
    dealt = lines.withColumn("_share", share).repartition(*([tasks] if tasks else []), "file_id", "_share")
    if unique:
        dealt = dealt.dropDuplicates(["file_id", "_share", "line_no"])
    every_share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    return dealt.join(meta.withColumn("_share", every_share), ["file_id", "_share"]).drop("_share")


def unique_lines_by_month(loaded: DataFrame) -> DataFrame:
    """Loaded lines with replayed copies removed, a month's lines in as many tasks as their number asks for.

    One shuffle both brings copies together and sets a month's lines apart for writing. The lines of each month are
    counted first, which reads two columns; ranges would be drawn from a sample for which every line is loaded whole.
    """
    month = F.coalesce("billing_month", F.lit(""))
    parts = F.ceil(F.col("count") / LINES_A_TASK)
    # Only months that take several tasks are told apart, so the list stays short.
    sizes = (loaded.groupBy(month.alias("month")).count().groupBy(F.when(parts > 1, F.col("month")).alias("month"))
             .agg(F.ceil(F.sum("count") / LINES_A_TASK).alias("parts")).collect())
    tasks = sum(r["parts"] for r in sizes)
    number = [tasks] if tasks > int(loaded.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    large = [F.lit(x) for r in sizes if r["month"] is not None for x in (r["month"], r["parts"])]
    of_month = F.coalesce(F.try_element_at(F.create_map(*large), month), F.lit(1)) if large else F.lit(1)
    part = F.pmod(F.xxhash64("file_id", F.shiftright("line_no", BLOCK_BITS)), of_month)
    dealt = loaded.withColumn("_part", part).repartition(*number, "billing_month", "_part")
    return dealt.dropDuplicates(["billing_month", "_part", "file_id", "line_no"]).drop("_part")


def load_lines(files: DataFrame, lines: DataFrame, convert: bool = True,
               fallback_rate: float = FALLBACK_RATE, keep_native_cost: bool = False, unique: bool = True,
               tasks: int | None = None) -> DataFrame:
    """Typed line items of every accepted export file.

    One row per distinct ``(file_id, line_no)`` of a file whose name matches:
    equal-content lines and repeated exports of a month are all kept.
    Numeric cells that are not plain decimals count as 0. With ``convert``,
    ``cost``, ``original_cost`` and ``volume_cost`` are divided by the file's
    exchange rate and ``currency`` becomes ``USD`` where the file has a
    Currency column. ``keep_native_cost`` adds ``native_cost``, the cost in
    the file's currency, for auditing the conversion. Without ``unique``,
    replayed copies stay, for callers that filter before :func:`unique_lines`,
    which also explains ``tasks``.
    """
    files = files.where(name_matches_exports(F.col("file_name")))
    meta = file_metadata(files, fallback_rate).select(
        "file_id",
        "file_name",
        F.col("billing_month").alias("_meta_month"),
        "exchange_rate_used",
        F.col("is_partial").alias("is_partial_month"),
        "has_currency",
    )
    body = _with_file_columns(lines, meta, many_files(files), unique, tasks)
    cols = compiled(("load_lines", convert, keep_native_cost), lambda: _line_columns(convert, keep_native_cost))
    extra = ["native_cost"] if keep_native_cost else []
    return body.withColumns(cols).select(*LINE_COLUMNS, *extra)


def _line_columns(convert: bool, keep_native_cost: bool) -> dict[str, Column]:
    cols = {}
    for c in NUMERIC_CELLS:
        value = number_or_zero(F.col(c))
        if convert and c in CONVERTED_CELLS:
            value = value / F.col("exchange_rate_used")
        cols[c] = value
    cols["billing_month"] = F.coalesce(F.col("_meta_month"), F.col("billing_month"))
    if convert:
        cols["currency"] = F.when(F.col("has_currency"), F.lit("USD"))
    else:
        cols["exchange_rate_used"] = F.lit(None).cast("double")
    if keep_native_cost:
        cols["native_cost"] = number_or_zero(F.col("cost"))
    return cols


def invalid_numeric_cells(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Numeric cells of accepted files that are present but not numbers.

    Missing markers such as ``N/A`` or ``null`` are not reported; thousands
    separators, parentheses, units and inner spaces are.
    """
    accepted = files.where(name_matches_exports(F.col("file_name"))).select("file_id")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in NUMERIC_CELLS
    ])
    bad = F.filter(cells, lambda s: is_invalid_number(s["raw_value"]))
    return (
        unique_lines(lines.select("file_id", "line_no", *NUMERIC_CELLS))
        .join(accepted, "file_id", "left_semi")
        .select("file_id", "line_no", F.explode(bad).alias("cell"))
        .select("file_id", "line_no", "cell.column_name", "cell.raw_value")
    )


def reexported_months(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Account-months loaded from two or more export files.

    ``account`` is the file name before the first ``-instances-``. Lines are
    first reduced to one row per file and month, so the final grouping works
    on a table the size of the file list.
    """
    per_file = (
        loaded.where(F.col("billing_month").isNotNull())
        .groupBy("file_id", "file_name", "billing_month")
        .agg(F.sum("cost").alias("cost"))
    )
    arrivals = files.select("file_id", "arrived_at")
    return (
        per_file.join(arrivals, "file_id")
        .withColumn("account", F.substring_index("file_name", "-instances-", 1))
        .groupBy("account", "billing_month")
        .agg(
            F.countDistinct("file_id").alias("file_count"),
            F.sum("cost").alias("total_cost"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .where(F.col("file_count") >= 2)
    )


def partial_months(metadata: DataFrame) -> DataFrame:
    """Months with a partial export and the creation date shown to users.

    The date comes from the partial file of the month with the greatest name.
    """
    return (
        metadata.where(F.col("is_partial"))
        .groupBy("billing_month")
        .agg(F.max_by("created_time", "file_name").alias("_created"))
        .select("billing_month", F.col("_created").substr(1, 10).alias("created_date"))
    )


def account_rate_summary(metadata: DataFrame) -> DataFrame:
    """Account of the first loaded file by name and the spread of rates used."""
    return (
        metadata.agg(
            F.min_by("account_name", "file_name").alias("account_name"),
            F.min_by("account_owner_id", "file_name").alias("account_owner_id"),
            F.min("exchange_rate_used").alias("min_rate"),
            F.max("exchange_rate_used").alias("max_rate"),
            F.countDistinct("exchange_rate_used").alias("distinct_rates"),
            F.count(F.lit(1)).alias("_files"),
        )
        .where(F.col("_files") > 0)
        .drop("_files")
    )
