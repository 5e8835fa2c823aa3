import os

import pytest

from tillhouse.operators import ranges, skew
from tillhouse.session import create_session_builder
from tillhouse.sources.tables import Warehouse


@pytest.fixture(scope="session")
def application(tmp_path_factory):
    session = (
        create_session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(application):
    """Yield the shared SparkSession and restore its configuration after the test."""
    original_conf = application.conf.getAll
    yield application
    for key, value in application.conf.getAll.items():
        if key not in original_conf:
            application.conf.unset(key)
        elif value != original_conf[key]:
            application.conf.set(key, original_conf[key])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small inputs: no broadcast joins, salted hot keys and many range partitions."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_BOUND", 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
