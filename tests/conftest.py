from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from prodrome.operators.joins import ROWS_PER_SLICE_CONF
from prodrome.session import build_session, setting
from tests.studies import write_edge_case_study, write_study


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("prodrome tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins for lookups and lower the skew threshold so that test data has hot keys."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), setting(
        spark, ROWS_PER_SLICE_CONF, 50
    ):
        yield


def _get_sample_study_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_study() -> str:
    return _get_sample_study_path("sf0.001")


@pytest.fixture(scope="session")
def medium_study() -> str:
    return _get_sample_study_path("sf0.01")


@pytest.fixture(scope="session")
def large_study() -> str:
    return _get_sample_study_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_study(tmp_path_factory.mktemp("empty"))
