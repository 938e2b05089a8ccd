from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from emberline.plans.slicing import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from emberline.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a non-UTC session that splits even tiny hot keys and batches across tasks."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        MIN_SLICE_ROWS_SETTING: "6",
        TASK_ROWS_SETTING: "0",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("emberline-tests", "local[*]", settings)
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with ties, boundary values and dirty data, four files each."""
    data_dir = tmp_path_factory.mktemp("odd")
    for feed, rows in samples.edge_case_feeds().items():
        samples.write_feed(feed, rows, feed.path_in(str(data_dir)), files=4)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for feed in samples.edge_case_feeds():
        samples.write_feed(feed, [], feed.path_in(str(data_dir)))
    return str(data_dir)
