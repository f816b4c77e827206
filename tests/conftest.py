import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import generate_messy_tables
from tests.support import write_tables
from vitrine.session import build_session, setting
from vitrine.sources.store import Store

# Use ASCII as the default charset, as under the POSIX locale, to expose charset-dependent behavior.
JVM_OPTIONS = "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -Xms4g -Xmn1g -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scratch_stores(monkeypatch) -> list[Store]:
    """Record the scratch stores that queries open during the test, in creation order."""
    stores, original_scratch = [], Store.scratch

    def scratch_spy(spark: SparkSession) -> Store:
        stores.append(original_scratch(spark))
        return stores[-1]

    monkeypatch.setattr(Store, "scratch", scratch_spy)
    return stores


@pytest.fixture
def distributed(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large datasets."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
