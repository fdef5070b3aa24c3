import os
import sys
import time
from pathlib import Path

import pytest

from tests.builders import FileStreamFeeder
from tickloom import schemas
from tickloom.session import get_session
from tickloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, and the tests specify timestamps in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # The tests run hundreds of tiny jobs, whose runtime is dominated by codegen and spawning a process per file.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
        * (sys.platform == "linux"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    session = get_session("tickloom tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamFeeder:
    return FileStreamFeeder(spark, tmp_path / "topic", schemas.RECORD_SCHEMA)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")
