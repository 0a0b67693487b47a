"""Small builders of billing rows for the tests."""

from __future__ import annotations

import math

from spendgrid.schema import LINE_COLUMNS, LINE_SCHEMA_DDL

FILES_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, meta_keys_line string, "
    "meta_values_line string, header array<string>"
)
RAW_LINE_SCHEMA = (
    "file_id bigint, line_no bigint, service_name string, instance_name string, plan_name string, "
    "region string, resource string, consumer_id string, account_id string, billing_month string, "
    "usage_quantity string, usage string, original_cost string, volume_cost string, cost string, "
    "currency_rate string, currency string, resource_group string"
)
HEADER = ["Instance Name", "Service Name", "Usage Quantity", "Original Cost", "Volume Cost", "Cost",
          "Currency Rate", "Region", "Plan Name", "Billing Month", "Currency"]


def line(**values):
    """A loaded line with defaults for every column not given."""
    row = {c: None for c in LINE_COLUMNS}
    row.update(file_id=1, line_no=1, file_name="acct-instances-2025-01.csv", billing_month="2025-01",
               usage_quantity=0.0, usage=0.0, original_cost=0.0, volume_cost=0.0, cost=0.0,
               currency_rate=0.0, exchange_rate_used=1.0, is_partial_month=False)
    row.update(values)
    if "original_cost" not in values:
        row["original_cost"] = row["cost"]
    return tuple(row[c] for c in LINE_COLUMNS)


def lines_df(spark, rows):
    """Loaded lines from keyword dicts, numbered as lines of one file."""
    built = []
    for i, r in enumerate(rows, start=1):
        r = dict(r)
        r.setdefault("line_no", i)
        built.append(line(**r))
    return spark.createDataFrame(built, LINE_SCHEMA_DDL)


def raw_line(file_id, line_no, **cells):
    keys = [c.strip().split(" ")[0] for c in RAW_LINE_SCHEMA.split(",")]
    row = {k: None for k in keys}
    row.update(file_id=file_id, line_no=line_no)
    row.update(cells)
    return tuple(row[k] for k in keys)


def rows_of(df, *cols):
    """Sorted plain tuples of a DataFrame, floats rounded to 6 places."""
    sel = df.select(*cols) if cols else df
    out = []
    for r in sel.collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
