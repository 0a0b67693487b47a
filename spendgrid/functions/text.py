"""Text helpers: CSV fields of a single line, wildcard patterns, categories."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma that is followed by an even number of double quotes up to the end
# of the line, that is, a comma outside any quoted field.
_CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, honouring double-quote quoting.

    ``uid-1,"Acme, Inc",x`` gives ``[uid-1, Acme, Inc, x]``; a doubled quote
    inside a quoted field stands for one quote. Empty fields stay empty.
    """
    raw = F.split(line, _CSV_SEPARATOR, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


# Stands for a comma between cells; Unicode reserves it for such internal use.
_CELL_END = "\ufdd0"


def csv_cells(record: Column) -> Column:
    """The cells of one CSV record, which may hold line breaks and any number of quotes.

    What a quote opens or closes follows from counting, so the time grows with the length only.
    """
    parts = F.split(record, '"', -1)  # every second part lies inside quotes
    marked = F.transform(parts, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_CELL_END))).otherwise(p))
    cells = F.split(F.when(record.contains('"'), F.array_join(marked, '"')).otherwise(F.replace(record, F.lit(","), F.lit(_CELL_END))), _CELL_END, -1)
    quoted = F.lit('"')
    return F.transform(cells, lambda c: F.when(c.startswith(quoted) & c.endswith(quoted) & (F.length(c) >= 2), F.replace(
        c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), quoted)).otherwise(c))


def trimmed(c: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def folded(c: Column) -> Column:
    """Lower case, with the four other letters that match an ASCII letter when case is ignored.

    Text of ASCII letters only, by far the most common, has none of these four and is not searched for them.
    """
    is_ascii = F.octet_length(c) == F.length(c)
    return F.lower(F.when(is_ascii, c).otherwise(F.translate(c, "\u0130\u0131\u017f\u212a", "iisk")))


def without_edge_stars(pattern: str) -> str:
    """The pattern without wildcards at its ends; an escaped star is not one."""
    return re.sub(r"(?<![\\*])\*+$", "", pattern.lstrip("*"))


def wildcard_regex(pattern: str) -> str:
    """Java regex for one filter pattern, matched case-insensitively.

    A pattern with ``*`` is searched anywhere in the value after each ``*``
    becomes ``.*``; a pattern without ``*`` must match the whole value. Other
    regular-expression characters keep their meaning. ``(?iu)`` makes case
    folding cover non-ASCII letters. Leading and trailing ``*`` are dropped
    from a searched pattern: they cannot change whether it is found, and
    left in they make every search backtrack over the whole value.
    """
    if "*" in pattern:
        return "(?iu)" + without_edge_stars(pattern).replace("*", ".*")
    return "(?iu)^(?:" + pattern + ")\\z"


# Characters with a meaning in a regular expression; a pattern without them
# is plain text apart from its wildcards.
_REGEX_SYNTAX = set("\\.^$|?+()[]{}")


def _plain_ascii(text: str) -> bool:
    return text.isascii() and not (set(text) & _REGEX_SYNTAX)


def matches_pattern(c: Column, pattern: str, lowered: Column | None = None) -> Column:
    """False for NULL, else whether the value matches the pattern.

    Plain ASCII patterns take cheaper equivalent forms: ``*text*``, ``text*``
    and ``*text`` (an unanchored search) become a substring test on the
    folded value and a pattern without ``*`` an equality of folded values.
    Anything else runs as a case-insensitive regular expression. ``lowered``
    may name an already folded copy of the value, empty for NULL, shared by many
    patterns on the same column.
    """
    core = pattern.strip("*")
    if pattern and not core:
        return c.isNotNull()
    if core and "*" not in core and _plain_ascii(core):
        text = folded(c) if lowered is None else lowered
        found = text.contains(core.lower()) if "*" in pattern else text == F.lit(core.lower())
        return c.isNotNull() & found if lowered is None else found
    return c.isNotNull() & c.rlike(wildcard_regex(pattern))


def service_category(service: Column) -> Column:
    """Coarse category of a service by case-sensitive substring, first match."""
    return (
        F.when(service.contains("Power Virtual Server"), F.lit("Power Virtual Server"))
        .when(service.contains("Bare Metal"), F.lit("Bare Metal"))
        .when(service.contains("Storage") | service.contains("Object"), F.lit("Storage"))
        .when(service.contains("Direct Link"), F.lit("Networking"))
        .otherwise(F.lit("Other"))
    )


def tags_where(tags) -> Column:
    """Array of the tags whose condition holds, in order.

    ``tags`` is a list of ``(condition, value)`` pairs. The array is a
    concatenation of one- or zero-element arrays, which stays inside
    whole-stage code generation (a lambda filter over an array would not,
    and would drag every rule predicate of the projection out with it).
    """
    parts = [F.when(cond, F.array(F.lit(value))).otherwise(F.array().cast(
        f"array<{'bigint' if isinstance(value, int) else 'string'}>")) for cond, value in tags]
    if not parts:
        return F.array().cast("array<string>")
    return F.concat(*parts) if len(parts) > 1 else parts[0]
