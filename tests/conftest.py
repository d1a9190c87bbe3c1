import os
from pathlib import Path

import pytest

from profilelens.models.training import TrainingSet
from profilelens.session import build_session
from tests import made_up
from tests.support import write_tables

# Tests run many small query plans, for which the optimising JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="compare the queries with plain Python on this folder of small tables instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or [
            "sample",
            "awkward",
            "empty",
        ]
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def fits(monkeypatch):
    """Record the learners passed to `TrainingSet.fit` during one test, in call order."""
    original_fit, learners = TrainingSet.fit, []

    def spy_fit(training_set, learner):
        learners.append(learner)
        return original_fit(training_set, learner)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return learners


@pytest.fixture
def tables(request):
    """Return the directory of each dataset: by default sample, edge-case and empty tables."""
    return (
        request.param
        if os.sep in request.param
        else request.getfixturevalue(request.param)
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
