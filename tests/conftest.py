from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskloom.queries.models import train_and_save_payment_model
from riskloom.runtime import build_session
from tests import odd_tables
from tests.support import LARGE_TABLE_CONF, QUICK_TRAINING, configured

JVM_OPTIONS = "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "riskloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            # Wall-clock times must not shift in a time zone with daylight saving.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    policies = {"risk_policies": odd_tables.build()["risk_policies"]}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), policies)


@pytest.fixture(scope="session")
def tiny_model(spark, tiny_data, tmp_path_factory) -> str:
    model_folder = str(tmp_path_factory.mktemp("model"))
    train_and_save_payment_model(spark, tiny_data, model_folder, QUICK_TRAINING)
    return model_folder


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield
