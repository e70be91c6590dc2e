import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.awkward import make_edge_case_tables, write_warehouse
from tillroll.session import build_session
from tillroll.sources import folders

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=12,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the warehouses sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-input code paths on small data: no broadcast joins and no single-task group ranking."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("tillroll.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("tillroll.operators.joins.HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr("tillroll.operators.ranking.SHORT_LIST", 0)
    monkeypatch.setattr("tillroll.operators.ranking.SHORT_LIST_PER_GROUP", 0)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: once with the default settings and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> Path:
    return write_warehouse(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> Path:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that injects and expects a failure just before a job publishes a matching path."""

    @contextmanager
    def inject_failure(path_substring: str):
        original_move = folders.move

        def move_or_fail(spark, source, target):
            if path_substring in target:
                raise OSError("stopped by the test")
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(folders, "move", move_or_fail)
            yield

    return inject_failure
