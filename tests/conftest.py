from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smeltery.session import BROADCAST_LIMIT, ROWS_PER_TASK, build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog"),
        "spark.sql.shuffle.partitions": 2,
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, for which the JVM's optimizing compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session with broadcasts disabled and tiny tasks, so small inputs exercise the large-table code paths.

    It uses a time zone far from UTC to check that results do not depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, -1)
    session.conf.set(ROWS_PER_TASK, 10)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data in its sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
