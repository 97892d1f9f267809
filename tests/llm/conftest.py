import os

import pytest
from pyspark.sql import SparkSession

from tallygrid import settings
from tallygrid.llm import settings as text_settings
from tests.llm.corpora import write_tables

pytest.register_assert_rewrite("tests.llm.expectations")


@pytest.fixture(scope="session")
def roomy(spark: SparkSession) -> SparkSession:
    """A session with default thresholds and two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


@pytest.fixture(scope="session")
def tight(spark: SparkSession) -> SparkSession:
    """A session with thresholds low enough to trigger large-scale query plans on small corpora."""
    session = spark.newSession()
    limits = {
        settings.BROADCAST_BYTES: 0,
        settings.HOT_KEY_ROWS: 10,
        settings.WINDOW_ROWS: 5,
        text_settings.BLOCK_BYTES: 8_000,
        text_settings.PACKING_TASK_BYTES: 150_000,
        text_settings.TOKEN_FILE_BYTES: 150_000,
        text_settings.ANCHOR_BYTES: 1_500,
        text_settings.FAN_OUT_BITS: 2,
        text_settings.TILE_FINGERPRINTS: 16,
    }
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd corpus"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty corpus"), empty=True)


@pytest.fixture(scope="session")
def sample_folder(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")
