"""Results that must not depend on how the work is partitioned."""

import os

from spendgrid.operators import analysis as AN
from spendgrid.plans.bill import Bill


def test_rounded_totals_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, spread in ((3, 1), (13, 7)):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            lines = Bill(spark, folder).lines.repartition(spread)
            results.append((sorted(AN.monthly_totals(lines).collect()),
                            sorted(AN.cost_summary(lines).collect()),
                            sorted(AN.top_cost_instances(lines).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
