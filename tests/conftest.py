"""Shared fixtures: the Spark session and test data directories."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from tests.support import shops
from tests.support.tables import write_input_tables
from tillwise import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help=f"compare all queries with their SQL on this folder under TEST_DATA_DIR, or on one of {list(shops.SHOP_SCENARIOS)}",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Return a function that resolves a name to a sample under ``TEST_DATA_DIR`` or a synthetic shop dataset."""

    @cache
    def resolve_path(name: str) -> str:
        if name in shops.SHOP_SCENARIOS:
            return write_input_tables(
                tmp_path_factory.mktemp(name), **shops.SHOP_SCENARIOS[name]()
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return resolve_path


@pytest.fixture(scope="session")
def sample_dir(data_folder):
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_folder):
    return data_folder("awkward")
