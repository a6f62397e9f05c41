"""Session-scoped fixtures: one Spark session and three data directories."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.building import write_tables
from tests.comparing import get_data_dir
from triptych.session import create_local_session
from triptych.sources.storage import CHECKPOINT_SETTING
from triptych.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g -Xmn700m",
        # Rendering and retaining thousands of plans for the Spark UI would slow the tests considerably.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "3",
        # A zone far from UTC, with a half-hour offset and DST, exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_local_session(8, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Shared test tables at the smallest scale factor with players on both sides of the five-match threshold."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with nulls, duplicates and malformed text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """An empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
