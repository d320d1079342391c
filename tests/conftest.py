import os
import tempfile
from functools import cache

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cellmix-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellmix-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def cohorts(spark, data_root, tmp_path_factory):
    """For a scale, the views of its cohorts that the SQL texts name."""
    from row_checks import cohort_views

    return cache(lambda scale: cohort_views(spark, f"{data_root}/{scale}", str(tmp_path_factory.mktemp("cohorts"))))
