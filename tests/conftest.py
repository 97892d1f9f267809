import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import SparkSession

from tallygrid import settings
from tests.feeding import Inbox
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison", "tests.guarantees")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with thresholds low enough to trigger large-scale query plans on small tables."""
    session = spark.newSession()
    limits = {
        settings.BROADCAST_BYTES: 0,
        settings.HOT_KEY_ROWS: 25,
        settings.TASK_ROWS: 150,
        settings.WINDOW_ROWS: 10,
        settings.BIN_LOCATIONS: 40,
    }
    for setting, value in limits.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def compacting(spark: SparkSession) -> SparkSession:
    """A session that compacts persisted tables on every write."""
    session = spark.newSession()
    session.conf.set(settings.OPEN_PARTS.key, 1)
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Paths to the edge-case (``odd``) and ``empty`` versions of the standard tables."""
    return {
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="session")
def data_root() -> str:
    """The root directory of the sample tables, which come in several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def inbox(tmp_path: Path) -> Inbox:
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """A path for a job's state or output."""
    return str(tmp_path / "job")


@pytest.fixture(scope="session")
def _started() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, _started: tuple
) -> Callable[[Callable], Any]:
    """Run ``func(**params)`` concurrently for a test's selected cases and await the current one.

    Spark jobs on tiny tables spend most of their time waiting, so concurrency speeds up the suite.
    """
    pool, futures = _started

    def submit_and_wait(func: Callable) -> Any:
        if request.node.nodeid not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case.nodeid] = pool.submit(func, **case.callspec.params)
        return futures[request.node.nodeid].result()

    return submit_and_wait
