"""Parsing and formatting of numbers held as text in billing exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, nothing else.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Cell texts that mean "no value" rather than a malformed number.
MISSING_MARKERS = ["N/A", "NA", "n/a", "null", "NULL", "nan", "NaN", "None"]


def parse_number(c: Column) -> Column:
    """Value of a plain decimal text as double; NULL for anything else."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def number_or_zero(c: Column) -> Column:
    """Value of a plain decimal text; 0.0 for anything else, NULL included."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def is_invalid_number(c: Column) -> Column:
    """True for a present cell that is neither a missing marker nor a number."""
    return c.isNotNull() & ~c.isin(MISSING_MARKERS) & ~c.rlike(PLAIN_DECIMAL)


# Scale at which line amounts are summed exactly: 12 decimal places keep every
# digit of a 4-decimal usage figure and far more than a cent of any amount.
EXACT_SUM_TYPE = "decimal(38,12)"
EXACT_SUM_LIMIT = 1e15  # sizes from which a value is summed as a double instead


def rounded_sum(c: str | Column, places: int = 2) -> Column:
    """Sum rounded half to even, computed exactly in decimal.

    Each value enters the sum as a 12-place decimal, so the total does not
    depend on the order in which partitions are added, and an exact half-cent
    total (frequent for 4-decimal usage figures) rounds to even as it should.
    Values too large for that are summed apart and added.
    """
    col = F.col(c) if isinstance(c, str) else c
    small = F.abs(col) < EXACT_SUM_LIMIT
    exact = F.bround(F.sum(F.when(small, col.try_cast(EXACT_SUM_TYPE))), places).cast("double")
    large = F.sum(F.when(~small, col.cast("double")))
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def python_number(text: str):
    """Read a filter value as a number the way a user means it, else None.

    Accepts plain decimals such as ``0``, ``-0``, ``12.5`` or ``1e3``; names
    like ``nan`` or ``inf`` are not numbers here.
    """
    import re

    t = text.strip()
    if re.fullmatch(PLAIN_DECIMAL, t):
        return float(t)
    return None


def float_text(x: Column) -> Column:
    """Shortest round-trip text of a double in the ``repr`` layout.

    Spark prints doubles the Java way (``4.2E-5``, ``1.2345678E7``). Pattern
    filters on numeric columns match the common layout instead (``4.2e-05``,
    ``12345678.0``): fixed notation for decimal exponents -4 to 15, else a
    mantissa without a trailing ``.0`` and a signed exponent of at least two
    digits. Java already prints 1e-3 <= |x| < 1e7 in fixed notation. The
    digits are Java's, which are the shortest round-trip digits except for
    some subnormal numbers on older JVMs.
    """
    s = x.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", "")
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)

    # exponent 7..15: integer digits padded with zeros, then the fraction.
    int_digits = F.when(n <= exp + 1, F.rpad(digits, exp + 1, "0")).otherwise(
        digits.substr(F.lit(1), exp + 1)
    )
    rest = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    big_fixed = F.concat(sign, int_digits, F.lit("."), rest)

    # exponent -4: a leading "0." and zeros before the digits.
    small_fixed = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)

    mantissa = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
        .otherwise(F.abs(exp).cast("string")),
    )
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)

    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~s.contains("E"), s)
        .when((exp >= 0) & (exp < 16), big_fixed)
        .when((exp < 0) & (exp >= -4), small_fixed)
        .otherwise(scientific)
    )
