"""Shared fixtures for the Spark session and forum datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from askmart.plans.build import warehouse_build
from askmart.sources.files import CHECKPOINT_SETTING
from askmart.warehouse import Warehouse
from tests.rough_forum import generate_edge_case_forum
from tests.small_forum import QUESTIONS, TAGS
from tests.support import LARGE_DATA_SETTINGS, session_settings, write_forum


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must be in UTC in any session time zone, so test one with a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_forum(tmp_path_factory.mktemp("rough"), **generate_edge_case_forum())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_forum(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_forum(
        tmp_path_factory.mktemp("small"), posts_questions=QUESTIONS, forum_tags=TAGS
    )


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def any_forum(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def built(spark, rough_dir, tmp_path_factory) -> Warehouse:
    """Build a warehouse from the edge-case forum and open it without its sources."""
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_build(spark, rough_dir, output_dir)
    return Warehouse.open(spark, output_dir)


@pytest.fixture
def tiny_pieces(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
