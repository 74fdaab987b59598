"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest

from matinee.session import build_session
from tests.awkward_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.helpers")

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    # The remaining settings only reduce the overhead of running thousands of tiny jobs.
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-Xmn400m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[*]", SETTINGS | {"spark.sql.warehouse.dir": warehouse_dir}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
