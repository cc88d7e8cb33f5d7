import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from ringup.plans.reconciliation import Reconciliation
from ringup.session import TuningLimit, build_session
from tests.support.messy import RetailDataset, generate_messy_dataset
from tests.support.plans import watched_writer


@pytest.fixture(scope="session", autouse=True)
def watch_writes() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(watched_writer))
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a sample dataset with about 1,800 orders and 8,500 transactions."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy() -> RetailDataset:
    return generate_messy_dataset(seed=1)


@pytest.fixture(scope="session")
def messy_dir(
    spark: SparkSession, messy: RetailDataset, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return messy.write(spark, str(tmp_path_factory.mktemp("messy")))


@pytest.fixture(scope="session")
def sample_run(spark: SparkSession, sample_dir: str) -> Reconciliation:
    return Reconciliation.from_folder(spark, sample_dir)


@pytest.fixture(scope="session")
def messy_run(spark: SparkSession, messy_dir: str) -> Reconciliation:
    return Reconciliation.from_folder(spark, messy_dir)


@pytest.fixture
def configure(
    spark: SparkSession,
) -> Iterator[Callable[[TuningLimit | str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(setting: TuningLimit | str, value: object) -> None:
        key = setting.key if isinstance(setting, TuningLimit) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
