"""Line filters: wildcard criteria on columns combined with AND or OR.

A filter is a mapping from a column (export header spelling such as
``Instance Name`` or the snake_case name) to a list of patterns, plus a logic
(``and`` or ``or``) and an exclude flag. The whole filter becomes one boolean
``Column`` that never evaluates to NULL, so Spark applies it inside the scan
stage and an excluding filter is its plain negation.

Pattern rules:

* a pattern with ``*`` is searched anywhere in the value (``*`` is ``.*``);
  one without ``*`` must match the whole value; both are regular expressions
  matched case-insensitively, Unicode included;
* a NULL value never matches; a list matches when any item matches and an
  empty list matches nothing;
* on a numeric column, an item that reads as a number compares by numeric
  equality and any other item is matched against the number's text form;
* under AND every criterion must match and a criterion on an unknown column
  is skipped; under OR any criterion may match, while the month criterion is
  still required and compares months as literal text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.compiled import compiled
from ..functions.numbers import float_text, python_number
from ..functions.text import folded, matches_pattern, tags_where
from ..schema import LINE_COLUMNS, resolve_column

log = logging.getLogger(__name__)

MONTH_COLUMN = "billing_month"


@dataclass(frozen=True)
class LineFilter:
    """Criteria by column, their logic and whether matches are excluded."""

    criteria: Mapping[str, object] = field(default_factory=dict)
    logic: str | None = "and"
    exclude: bool = False

    @property
    def uses_or(self) -> bool:
        """True for OR logic: ``or`` in any case; anything else means AND."""
        return isinstance(self.logic, str) and self.logic.lower() == "or"

    @property
    def logic_name(self) -> str:
        return "or" if self.uses_or else "and"


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _item_predicate(c: Column, dtype: T.DataType, item, lowered: Column | None = None) -> Column:
    if isinstance(item, bool) or not isinstance(item, str):
        return c.isNotNull() & (c == F.lit(item))
    if _is_numeric(dtype):
        number = python_number(item)
        if number is not None:
            return c.isNotNull() & (c == F.lit(number))
        return matches_pattern(float_text(c.cast("double")), item)
    if not isinstance(dtype, T.StringType):
        return matches_pattern(c.cast("string"), item)
    return matches_pattern(c, item, lowered)


def column_predicate(c: Column, dtype: T.DataType, criterion, lowered: Column | None = None) -> Column:
    """Predicate of one criterion on one column; never NULL."""
    items = criterion if isinstance(criterion, (list, tuple)) else [criterion]
    pred = F.lit(False)
    for item in items:
        pred = pred | _item_predicate(c, dtype, item, lowered)
    return pred


LOWER_PREFIX = "_lower_"


def criteria_text_columns(schema: T.StructType, filters) -> list[str]:
    """String columns that the criteria of ``filters`` compare."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = set()
    for flt in filters:
        for name in flt.criteria:
            col = resolve_column(name, types)
            if col is not None and isinstance(types[col], T.StringType):
                cols.add(col)
    return sorted(cols)


def with_lowered(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` plus a lower-cased copy of each column, computed once per row.

    Many plain-text patterns test the same column; they all read the copy
    instead of lower-casing the value again. NULL becomes an empty text, which
    no such pattern matches, so the patterns need not test for it: the JVM only
    compiles the code of many rules while it is short.
    """
    return df.withColumns({LOWER_PREFIX + c: F.coalesce(folded(F.col(c)), F.lit("")) for c in columns})


def filter_predicate(schema: T.StructType, flt: LineFilter) -> Column:
    """The filter as one boolean column over rows of ``schema``, exclusion applied.

    Where ``schema`` carries the lower-cased copies made by
    :func:`with_lowered`, plain-text patterns read those.
    """
    types = {f.name: f.dataType for f in schema.fields}
    resolved: list[tuple[str, object]] = []
    unknown = 0
    for name, criterion in flt.criteria.items():
        col = resolve_column(name, types)
        if col is None:
            log.warning("filter column %r is not in the data; criterion skipped", name)
            unknown += 1
            continue
        resolved.append((col, criterion))

    def lowered(col: str) -> Column | None:
        return F.col(LOWER_PREFIX + col) if LOWER_PREFIX + col in types else None

    if not flt.uses_or:
        pred = F.lit(True)
        for col, criterion in resolved:
            pred = pred & column_predicate(F.col(col), types[col], criterion, lowered(col))
    else:
        months = [crit for col, crit in resolved if col == MONTH_COLUMN]
        others = [(col, crit) for col, crit in resolved if col != MONTH_COLUMN]
        if others:
            pred = F.lit(False)
            for col, criterion in others:
                pred = pred | column_predicate(F.col(col), types[col], criterion, lowered(col))
        elif unknown:
            pred = F.lit(False)
        else:
            pred = F.lit(True)
        for crit in months:
            values = crit if isinstance(crit, (list, tuple)) else [crit]
            month = F.col(MONTH_COLUMN)
            in_months = month.isNotNull() & month.isin(list(values)) if values else F.lit(False)
            pred = in_months & pred
    return ~pred if flt.exclude else pred


def filter_lines(lines: DataFrame, criteria: Mapping[str, object] | LineFilter,
                 logic: str | None = "and", exclude: bool = False) -> DataFrame:
    """Rows of ``lines`` that the filter keeps."""
    flt = criteria if isinstance(criteria, LineFilter) else LineFilter(dict(criteria), logic, exclude)
    return lines.where(filter_predicate(lines.schema, flt))


def filter_month_range(lines: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Lines whose month, compared as text, lies in ``[start, end]``."""
    month = F.col(MONTH_COLUMN)
    pred = month >= F.lit(start)
    if end is not None:
        pred = pred & (month <= F.lit(end))
    return lines.where(pred)


def requested_month_check(lines: DataFrame, requested: Iterable[str]) -> DataFrame:
    """Each requested month with whether some line has exactly that month.

    The requested list is small (typed by a user); the check reads only the
    distinct months of the bill.
    """
    spark = lines.sparkSession
    req = spark.createDataFrame([(m,) for m in requested], "requested_month string")
    present = (
        lines.select(F.col(MONTH_COLUMN).alias("requested_month"))
        .where(F.col("requested_month").isNotNull())
        .distinct()
        .withColumn("present", F.lit(True))
    )
    return req.join(present, "requested_month", "left").select(
        "requested_month", F.coalesce("present", F.lit(False)).alias("present")
    )


def filter_from_row(row, column_field: str = "pattern_column") -> LineFilter:
    """A filter from a saved-filter or plan-rule row.

    ``instances``, ``services``, ``regions`` and ``months`` apply to instance,
    service, region and month; ``patterns`` to ``pattern_column``, or to the
    instance name when that is NULL, replacing a list on the same column. A
    NULL list is no criterion.
    """
    criteria: dict[str, object] = {}
    for list_field, column in (("instances", "instance_name"), ("services", "service_name"),
                               ("regions", "region"), ("months", MONTH_COLUMN)):
        value = row[list_field]
        if value is not None:
            criteria[column] = list(value)
    if row["patterns"] is not None:
        target = row[column_field] if row[column_field] is not None else "instance_name"
        target = resolve_column(target, LINE_COLUMNS) or target
        criteria[target] = list(row["patterns"])
    return LineFilter(criteria, row["logic"], bool(row["exclude"]))



def tag_filters(lines: DataFrame, filters: list[tuple[int, LineFilter]], *cols: str) -> DataFrame:
    """One row per filter id and line the filter keeps, in a single scan.

    Each filter is compiled to its own predicate and a line carries the ids of
    the filters keeping it; the filter list is plan-sized, so the fan-out per
    line is bounded by it.
    """
    keep = list(cols) if cols else lines.columns
    ids, prepared = _filter_ids(lines, filters)
    tagged = prepared.select(F.explode_outer(ids).alias("filter_id"), *keep)
    return tagged.where(F.col("filter_id").isNotNull())


def with_filter_ids(lines: DataFrame, filters: list[tuple[int, LineFilter]]) -> DataFrame:
    """Every line once, with the array ``filter_ids`` of the filters that keep it."""
    ids, prepared = _filter_ids(lines, filters)
    return prepared.select(*lines.columns, ids.alias("filter_ids"))


def _filter_ids(lines: DataFrame, filters: list[tuple[int, LineFilter]]) -> tuple[Column, DataFrame]:
    """The ids of the filters that keep a line, and the lines with what that expression reads."""
    prepared = with_lowered(lines, criteria_text_columns(lines.schema, [f for _, f in filters]))
    schema = prepared.schema
    ids = compiled(
        ("filters", repr(filters), schema.simpleString()),
        lambda: tags_where([(filter_predicate(schema, flt), int(fid)) for fid, flt in filters]),
    )
    return ids, prepared


def normalized_logic(logic: Column) -> Column:
    """``or`` for OR logic in any case, ``and`` for anything else, NULL included."""
    return F.when(F.lower(logic) == "or", F.lit("or")).otherwise(F.lit("and"))
