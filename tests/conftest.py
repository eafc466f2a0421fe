import pytest

from larder.session import build_session
from larder.sources.lake import Lake
from tests.spoiling import copy_exports, spoil
from tests.support import data_dir

# Thousands of tiny jobs gain nothing from the optimising JIT compiler or a concurrent garbage collector.
_SMALL_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_SMALL_JOB_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxPlanStringLength": "20000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def exports():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def spoiled_exports(tmp_path_factory):
    return copy_exports(data_dir("sf0.01"), tmp_path_factory.mktemp("spoiled"), spoil)


@pytest.fixture(scope="session")
def empty_exports(exports, tmp_path_factory):
    return copy_exports(
        exports, tmp_path_factory.mktemp("empty"), lambda _, table: table.slice(0, 0)
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
