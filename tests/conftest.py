import os
from pathlib import Path

import pytest

from tests.support.brute_force import Samples
from tests.support.made_up import write_tables
from tests.support.results import QueryResults
from winnowfit.session import CHECKPOINT_DIR_KEY, build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR, not on made-up tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the supplied tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("made-up"))


@pytest.fixture(scope="session")
def data_dir(request):
    subdir = request.config.getoption("--tables", None)
    return (
        request.getfixturevalue("supplied_tables") / subdir
        if subdir
        else request.getfixturevalue("made_up_dir")
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield query results for ``data_dir``, precomputing the test module's ``QUERIES`` concurrently."""
    with QueryResults(
        spark, data_dir, getattr(request.module, "QUERIES", ())
    ) as query_results:
        yield query_results


@pytest.fixture(scope="session")
def narrow(data_dir):
    return Samples.read(data_dir, "train_samples")


@pytest.fixture(scope="session")
def narrow_pair(data_dir):
    return Samples.read_pair(data_dir, "train_samples", "test_samples")


@pytest.fixture(scope="session")
def wide(data_dir):
    return Samples.read(data_dir, "wide_train")


@pytest.fixture(scope="session")
def wide_pair(data_dir):
    return Samples.read_pair(data_dir, "wide_train", "wide_test")


@pytest.fixture
def pair_paths(made_up_dir):
    return str(made_up_dir / "train_samples.parquet"), str(
        made_up_dir / "test_samples.parquet"
    )
