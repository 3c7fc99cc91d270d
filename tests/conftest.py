import os
from pathlib import Path

import pytest

from feedmill.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import as_if_large, write_warehouse

# On tiny inputs, code generation, task startup and file creation dominate the runtime.
LOW_OVERHEAD_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=1g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "feedmill-tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            **LOW_OVERHEAD_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_tables(), ())
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Run a test against the sample, edge-case and empty warehouses."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test with default settings, then with the code paths for large, skewed data forced."""
    if request.param == "small":
        yield
    else:
        with as_if_large(spark):
            yield
