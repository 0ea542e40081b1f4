import os
from pathlib import Path

import pytest

from pricelake.session import build_session
from pricelake.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run thousands of tiny jobs; these settings reduce per-job overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Use a large, fractional UTC offset to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
