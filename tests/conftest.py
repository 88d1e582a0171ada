import os

import pytest

from castline.schemas import TABLES
from castline.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables
from tests.brute_force.common import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="What whole queries are tested on: 'awkward', 'empty', or a folder of TEST_DATA_DIR such as sf0.01.",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=1,
        help="The seed from which the awkward tables are made.",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return Tables(f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def awkward(request, small, tmp_path_factory):
    rows_by_table = generate_edge_case_tables(request.config.getoption("--seed"))
    return Tables(
        write_tables(
            rows_by_table, tmp_path_factory.mktemp("awkward"), like=small.folder
        )
    )


@pytest.fixture(scope="session")
def tables(request, data_root, small, awkward, tmp_path_factory):
    """Return the test dataset selected by the --tables option."""
    dataset_name = request.config.getoption("--tables")
    if dataset_name == "empty":
        return Tables(
            write_tables(
                dict.fromkeys(TABLES, []),
                tmp_path_factory.mktemp("empty"),
                like=small.folder,
            )
        )
    return (
        awkward
        if dataset_name == "awkward"
        else Tables(os.path.join(data_root, dataset_name))
    )
