"""spendgrid: cloud billing analytics as Spark DataFrame jobs.

The library loads monthly billing exports, converts them to USD, flags
incomplete months, filters line items by wildcard criteria, breaks costs
down by month, service, region and instance, allocates spend to cost groups
by name patterns and compares each group with its budgets.

Every public function takes and returns DataFrames; nothing is collected to
the Spark driver except plan-sized rule, budget and pivot-value lists.
"""

__version__ = "0.1.0"
