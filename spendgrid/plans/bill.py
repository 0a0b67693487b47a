"""A billing folder opened for analysis: raw tables, loaded lines and the plan.

``Bill`` reads the tables of one folder lazily and derives, once per object,
the loaded lines, the compiled cost plan and the lines tagged with their
groups. Everything stays a lazy DataFrame except the plan-sized rule, filter
and budget lists.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import allocation as AL
from ..operators import budget as BU
from ..operators.filters import LineFilter, filter_from_row
from ..schema import FALLBACK_RATE, LINE_COLUMNS, LINE_SCHEMA_DDL
from ..sources import exports as EX
from ..sources.tables import read_table


class Bill:
    """The billing tables under ``base_dir`` and what the jobs derive from them.

    Without ``convert``, amounts stay in each file's currency. ``fallback_rate``
    converts files that state no valid rate.
    """

    def __init__(self, spark: SparkSession, base_dir: str, convert: bool = True, fallback_rate: float = FALLBACK_RATE):
        self.spark = spark
        self.base_dir = base_dir
        self.convert = convert
        self.fallback_rate = fallback_rate
        self._ingested: DataFrame | None = None

    @classmethod
    def of_ingest(cls, spark: SparkSession, ingest_dir: str, plan_dir: str | None = None) -> Bill:
        """Opens the tables that an ingest wrote, so that nothing is loaded again and month filters prune folders.

        ``plan_dir`` holds the plan tables and saved filters, where they are needed.
        """
        bill = cls(spark, plan_dir or ingest_dir)
        folder = ingest_dir.rstrip("/")
        bill._ingested = spark.read.schema(LINE_SCHEMA_DDL).parquet(f"{folder}/lines").select(*LINE_COLUMNS)
        bill.metadata = spark.read.parquet(f"{folder}/export_metadata")
        return bill

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("export_files")

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.table("export_lines")

    @cached_property
    def line_tasks(self) -> int:
        return EX.line_tasks(self.raw_lines)

    @cached_property
    def lines(self) -> DataFrame:
        """Typed, converted line items of every accepted export."""
        if self._ingested is not None:
            return self._ingested
        return EX.load_lines(self.files, self.raw_lines, self.convert, self.fallback_rate, tasks=self.line_tasks)

    def lines_by_month(self) -> DataFrame:
        """The loaded lines, those of a month in few tasks, to be written by month."""
        return EX.unique_lines_by_month(self.loaded_lines())

    def loaded_lines(self) -> DataFrame:
        """The loaded lines with their replayed copies, for jobs that remove these in a shuffle of their own."""
        if self._ingested is not None:
            return self._ingested
        return EX.load_lines(self.files, self.raw_lines, self.convert, self.fallback_rate, unique=False, tasks=self.line_tasks)

    def kept_lines(self, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The loaded lines that ``keep`` selects.

        Copies of a line are equal, so the filter comes first and only lines it
        keeps are shuffled to remove copies. With so many files that the lines are
        shuffled to load them, that shuffle removes the copies too.
        """
        if self._ingested is not None or EX.many_files(self.files):
            return keep(self.lines)
        return EX.unique_lines(keep(self.loaded_lines()), self.line_tasks)

    @cached_property
    def metadata(self) -> DataFrame:
        """One metadata row per accepted export file."""
        return EX.export_metadata(self.files, self.raw_lines, self.fallback_rate)

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("plan_rules")

    @cached_property
    def budget_entries(self) -> DataFrame:
        return self.table("budget_entries")

    @cached_property
    def plan(self) -> list[AL.GroupRules]:
        return AL.read_plan(self.rules, self.budget_entries)

    @cached_property
    def groups(self) -> DataFrame:
        return AL.plan_group_names(self.rules, self.budget_entries)

    @cached_property
    def tagged(self) -> DataFrame:
        """Loaded lines with the array of groups each belongs to."""
        return AL.with_groups(self.lines, self.plan)

    @cached_property
    def members(self) -> DataFrame:
        return AL.group_line_membership(self.tagged)

    @cached_property
    def actuals(self) -> DataFrame:
        return AL.group_monthly_costs(self.members)

    @cached_property
    def validated_budgets(self) -> DataFrame:
        return BU.budget_entry_validation(self.budget_entries)

    @cached_property
    def budgets(self) -> DataFrame:
        return BU.monthly_budgets(self.validated_budgets)

    @cached_property
    def axis(self) -> DataFrame:
        return BU.plan_month_axis(self.budgets)

    @cached_property
    def axis_months(self) -> list[str]:
        return BU.axis_months(self.axis)

    @cached_property
    def group_month(self) -> DataFrame:
        return BU.group_month_table(self.actuals, self.budgets, self.axis)

    @cached_property
    def grid(self) -> DataFrame:
        return BU.planning_grid(self.group_month, self.groups, self.axis_months)

    @cached_property
    def planning_totals(self) -> DataFrame:
        return BU.planning_totals(self.grid)

    @cached_property
    def uncategorized(self) -> DataFrame:
        return AL.uncategorized_lines(self.tagged)

    @cached_property
    def uncategorized_breakdown(self) -> DataFrame:
        return AL.uncategorized_breakdown(self.uncategorized)

    def billed_monthly(self) -> DataFrame:
        """Billed cost per month over all loaded lines."""
        return (
            self.lines.where(F.col("billing_month").isNotNull())
            .groupBy("billing_month").agg(F.sum("cost").alias("billed_total"))
        )

    @cached_property
    def saved_filters(self) -> list[tuple[int, LineFilter]]:
        """Saved filters by id; the table is plan-sized."""
        rows = self.table("saved_filters").orderBy("filter_id").collect()
        return [(r["filter_id"], filter_from_row(r)) for r in rows]
