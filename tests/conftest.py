import os
import uuid

import pytest

from postlake.session import build_session
from tests.tangled_tables import write_fuzzed_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,tangled",
        help="data folders under TEST_DATA_DIR, or 'tangled'",
    )
    parser.addoption(
        "--tangle-seed",
        type=int,
        default=7,
        help="the seed of the random 'tangled' tables",
    )


def pytest_generate_tests(metafunc):
    if "any_data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "any_data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{tmp_path_factory.getbasetemp()}/shared",
        "spark.sql.warehouse.dir": f"{tmp_path_factory.getbasetemp()}/warehouse",
        # A time zone far from UTC, with daylight saving, exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def any_data_dir(request, data_root, tmp_path_factory):
    """Return each data directory selected by ``--tables``; ``tangled`` generates fuzzed tables."""
    if request.param != "tangled":
        return f"{data_root}/{request.param}"
    fuzzed_dir = tmp_path_factory.mktemp("tangled")
    write_fuzzed_tables(fuzzed_dir, request.config.getoption("tangle_seed"))
    return str(fuzzed_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def remote(spark, tmp_path):
    """Return ``folder`` as a ViewFS URI that only Hadoop can open, to simulate cloud storage."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture(params=["folder", "remote"])
def any_store(request):
    return request.getfixturevalue(request.param)
