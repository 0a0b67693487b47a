"""Billing months (``yyyy-MM``), their plan labels (``Jan-25``) and budget periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

VALID_MONTH = r"^([0-9]{4})-(0[1-9]|1[0-2])$"


def month_label(month: Column) -> Column:
    """``2025-01`` becomes ``Jan-25``; text that is not a valid month passes through."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    num = F.regexp_extract(month, VALID_MONTH, 2).try_cast("int")
    label = F.concat(
        F.element_at(names, num), F.lit("-"), F.regexp_extract(month, VALID_MONTH, 1).substr(3, 2)
    )
    return F.when(month.rlike(VALID_MONTH), label).otherwise(month)


def period_span(period: Column) -> Column:
    """First month and month count of a budget period, or NULL when unreadable.

    Readable periods, in any case: ``Mon-YY`` (English three-letter month),
    ``yyyy-MM``, ``Q1-YY`` to ``Q4-YY``, ``H1-YY``, ``H2-YY``, ``Annual-YY`` and
    ``Year-YY``; ``YY`` means ``20YY``. Returns
    ``struct(start date, months int)``.
    """
    p = F.upper(period)
    yy = F.concat(F.lit("20"), F.regexp_extract(p, r"-([0-9]{2})$", 1))
    names = F.array(*[F.lit(m.upper()) for m in MONTH_ABBREVIATIONS])
    mon_idx = F.array_position(names, F.regexp_extract(p, r"^([A-Z]{3})-[0-9]{2}$", 1))
    q = F.regexp_extract(p, r"^Q([1-4])-[0-9]{2}$", 1).try_cast("int")
    h = F.regexp_extract(p, r"^H([12])-[0-9]{2}$", 1).try_cast("int")

    def span(year: Column, first_month: Column, months: int) -> Column:
        start = F.make_date(year.try_cast("int"), first_month.cast("int"), F.lit(1))
        return F.struct(start.alias("start"), F.lit(months).alias("months"))

    return (
        F.when(p.rlike(r"^[A-Z]{3}-[0-9]{2}$") & (mon_idx > 0), span(yy, mon_idx, 1))
        .when(p.rlike(VALID_MONTH), span(p.substr(1, 4), p.substr(6, 2), 1))
        .when(q.isNotNull(), span(yy, q * 3 - 2, 3))
        .when(h.isNotNull(), span(yy, h * 6 - 5, 6))
        .when(p.rlike(r"^(ANNUAL|YEAR)-[0-9]{2}$"), span(yy, F.lit(1), 12))
    )


def covered_months(start: Column, months: Column) -> Column:
    """Array of the ``yyyy-MM`` months from ``start`` for ``months`` months."""
    seq = F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH"))
    return F.transform(seq, lambda d: F.date_format(d, "yyyy-MM"))
