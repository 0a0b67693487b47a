"""Column names, export header spellings and constants shared by all jobs."""

from __future__ import annotations

# Exchange rate used when an export carries no usable Currency Rate:
# file-currency units per USD.
FALLBACK_RATE = 5.55

# Case-sensitive file-name glob that selects instance exports.
EXPORT_NAME_GLOB = "*instances-*.csv"

# Body columns of a loaded line, in snake_case, with the export header
# spelling of each one.
HEADER_NAMES = {
    "service_name": "Service Name",
    "instance_name": "Instance Name",
    "plan_name": "Plan Name",
    "region": "Region",
    "resource": "Resource",
    "consumer_id": "Consumer ID",
    "account_id": "Account ID",
    "resource_group": "Resource Group",
    "billing_month": "Billing Month",
    "usage_quantity": "Usage Quantity",
    "usage": "Usage",
    "original_cost": "Original Cost",
    "volume_cost": "Volume Cost",
    "cost": "Cost",
    "currency_rate": "Currency Rate",
    "currency": "Currency",
    "exchange_rate_used": "Exchange Rate Used",
    "is_partial_month": "Is Partial Month",
}

# Raw numeric cells of export_lines that loading turns into numbers.
NUMERIC_CELLS = [
    "usage_quantity",
    "usage",
    "original_cost",
    "volume_cost",
    "cost",
    "currency_rate",
]

# Amounts that are divided by the file's exchange rate.
CONVERTED_CELLS = ["original_cost", "volume_cost", "cost"]

# Column order of the loaded-lines table.
LINE_COLUMNS = [
    "file_id",
    "line_no",
    "file_name",
    "billing_month",
    "service_name",
    "instance_name",
    "plan_name",
    "region",
    "resource",
    "consumer_id",
    "account_id",
    "resource_group",
    "usage_quantity",
    "usage",
    "original_cost",
    "volume_cost",
    "cost",
    "currency_rate",
    "currency",
    "exchange_rate_used",
    "is_partial_month",
]

LINE_SCHEMA_DDL = (
    "file_id bigint, line_no bigint, file_name string, billing_month string, "
    "service_name string, instance_name string, plan_name string, region string, "
    "resource string, consumer_id string, account_id string, resource_group string, "
    "usage_quantity double, usage double, original_cost double, volume_cost double, "
    "cost double, currency_rate double, currency string, exchange_rate_used double, "
    "is_partial_month boolean"
)


def resolve_column(name: str | None, columns) -> str | None:
    """Map a header spelling (``Plan Name``) or snake_case name to a column.

    Returns None when ``name`` names no column of ``columns``; the match is
    exact, so ``plan name`` is unknown.
    """
    if name is None:
        return None
    cols = set(columns)
    if name in cols:
        return name
    for snake, header in HEADER_NAMES.items():
        if header == name and snake in cols:
            return snake
    return None
