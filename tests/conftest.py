import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from spendgrid.plans.bill import Bill


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spendgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="spendgrid-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spendgrid-run-")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def loaded(request, spark, data_root):
    """A billing folder and all its loaded lines."""
    folder = f"{data_root}/{request.param}"
    return folder, Bill(spark, folder).lines.collect()
