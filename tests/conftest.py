import os
from pathlib import Path

import pytest

from rampwise.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import run_named_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("rampwise tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_scores(odd_dir):
    """Return DuckDB's reference scores for the edge-case flights as a pandas DataFrame."""
    return run_named_sql(odd_dir, "scored_table").df().sort_values("row_id")


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_value(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_value
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request, set_conf):
    """Run a test with default settings, then with limits low enough to force group splitting."""
    if request.param == "split groups":
        set_conf(TASK_ROWS_SETTING, 25)
        set_conf(BROADCAST_BYTES_SETTING, 0)
