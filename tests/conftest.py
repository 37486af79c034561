import os
from collections.abc import Callable
from functools import cache

import duckdb
import pytest
from pyspark.sql import SparkSession

from tapewick.session import build_session
from tests import awkward_data
from tests.comparing import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with DST that is neither UTC nor the market's.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Most plans run on several datasets, so cache the generated code to compile it only once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Allow extra stage retries, since a test may deliberately drop shuffle output many times.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("tapewick tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory) -> Callable[[str], str]:
    """Return a dataset path lookup. "awkward" and "empty" are generated; other names refer to sample data."""

    @cache
    def get_dataset_path(name: str) -> str:
        if name in ("awkward", "empty"):
            return awkward_data.write(
                tmp_path_factory.mktemp(name), empty=name == "empty"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_path


@pytest.fixture(scope="session")
def duck(data_folder) -> Callable[[str], duckdb.DuckDBPyConnection]:
    """Return a factory that provides one cached DuckDB connection per dataset."""
    return cache(lambda name: connect_duckdb(data_folder(name)))
