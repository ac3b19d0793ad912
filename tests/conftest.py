import os
from pathlib import Path

import pytest

from corkboard.session import local_session
from corkboard.sources.dataset import Dataset
from corkboard.streaming.job import LOCAL_DISK_SETTINGS
from corkboard.streaming.sinks import CatalogTables
from tests.odd_data import generate_edge_case_tables, write_dataset

# The tests run many short queries, which do not benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone far from UTC and with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = local_session(3, settings | LOCAL_DISK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "odd"])
def data_dir(request):
    """Parametrize a test over the typical and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def tables(spark, tmp_path):
    with CatalogTables.private(spark, str(tmp_path)) as isolated_tables:
        yield isolated_tables
