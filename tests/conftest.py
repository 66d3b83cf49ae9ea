"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelhouse.operators import skew
from reelhouse.sinks import storage
from tests.awkward_data import EdgeCaseDataset
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        # A large, fractional-hour UTC offset exposes results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets a Spark config value, which is unset after the test."""
    overridden_keys = []
    yield lambda key, value: overridden_keys.append(key) or spark.conf.set(key, value)
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_above(configure, monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a setter for the hot-key threshold, and stop AQE from coalescing small partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return lambda n_rows: monkeypatch.setattr(skew, "HOT_ROWS", n_rows)


@pytest.fixture
def restart(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that simulates a restart by clearing the set of created directories."""
    return lambda: monkeypatch.setattr(storage, "_own_folders", set())


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, ties and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataset(seed=1).tables()
    )
