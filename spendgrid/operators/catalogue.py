"""Allocates a bill by a catalogue of thousands of name patterns.

A plan's few rules are evaluated on every line in one projection. That does not work for
thousands of patterns. Here the patterns are indexed by a fragment of their literal text, the rarest
one among all names. Each distinct name looks up its own fragments and is compared only
with the patterns found there. Lines are summed per name and month first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = "billing_month"
FRAGMENTS = (12, 6, 3, 2, 1)  # lengths of indexed fragments


def pieces(pattern: Column) -> Column:
    """The literal text between the asterisks of a pattern."""
    return F.filter(F.split(pattern, r"\*"), lambda piece: piece != "")


def fragments(text: Column, lengths: tuple[int, ...] = FRAGMENTS) -> Column:
    """All distinct fragments of ``text`` that have one of the lengths."""
    def of_length(size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))

    return F.array_distinct(F.concat(*map(of_length, lengths)))


def longest_fragments(text: Column) -> Column:
    """The fragments of the greatest indexed length that ``text`` has."""
    found = F.lit(None)
    for size in sorted(FRAGMENTS):
        found = F.when(F.length(text) >= size, fragments(text, (size,))).otherwise(found)
    return found


def holds(name: Column, parts: Column) -> Column:
    """Whether all parts stand in the name, one after the other and without overlap."""
    def after(at: Column, part: Column) -> Column:
        found = F.call_function("locate", part, name, at)
        return F.when((at > 0) & (found > 0), found + F.length(part)).otherwise(0)

    return F.aggregate(parts, F.lit(1), after) > 0


def matching_patterns(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """``name`` and ``pattern`` of every match between distinct names and distinct patterns, both in lower case.

    Everything may stand before, between and after the literal parts of a pattern. One without such parts matches nothing.
    """
    found = names.select("name", F.explode(fragments(F.col("name"))).alias("fragment"))
    frequency = found.groupBy("fragment").agg(F.count("*").alias("n"))
    parts = patterns.select("pattern", pieces(F.col("pattern")).alias("parts"))
    keys = parts.select("pattern", "parts", F.explode(F.flatten(F.transform("parts", longest_fragments))).alias("fragment"))
    # A fragment that no name has makes a pattern match nothing; the inner join may drop it, as the others are tested in full.
    index = keys.join(frequency, "fragment").groupBy("pattern").agg(F.min(F.struct("n", "fragment", "parts")).alias("key"))
    return (found.join(index.select("pattern", "key.fragment", "key.parts"), "fragment")
            .where(holds(F.col("name"), F.col("parts"))).select("name", "pattern"))


def name_patterns(lines: DataFrame) -> DataFrame:
    """A catalogue of patterns from the names on the bill: each without its last character, separators as wildcards."""
    name = F.regexp_replace(F.lower("instance_name"), r"(?U)^\s+|\s+$", "")
    pattern = F.translate(name.substr(F.lit(1), F.length(name) - 1), "-._", "***")
    return lines.select("instance_name").distinct().select(pattern.alias("pattern")).where(F.size(pieces(F.col("pattern"))) > 0).distinct()


def catalogue_costs(name_months: DataFrame, matches: DataFrame) -> DataFrame:
    """Per pattern and month: matching lines, their cost, and the cost of lines that match no other pattern.

    ``name_months`` has ``line_count`` and ``cost`` per ``name`` and month, ``matches`` the patterns of each name.
    """
    alone = matches.groupBy("name").agg(F.count("*").alias("patterns"))
    totals = name_months.join(alone, "name")
    sole = F.when(F.col("patterns") == 1, F.col("cost")).otherwise(0.0)
    return (totals.join(matches, "name").groupBy("pattern", MONTH)
            .agg(F.sum("line_count").alias("line_count"), F.sum("cost").alias("total_cost"), F.sum(sole).alias("sole_cost")))


def by_name_and_month(lines: DataFrame) -> DataFrame:
    """``line_count`` and ``cost`` per lower-case instance ``name`` and month, of lines or of sums with these columns."""
    count = F.sum("line_count") if "line_count" in lines.columns else F.count("*")
    return (lines.where(F.col("instance_name").isNotNull() & F.col(MONTH).isNotNull()).groupBy(F.lower("instance_name").alias("name"), MONTH)
            .agg(count.alias("line_count"), F.sum("cost").alias("cost")))
