import os
import tempfile

import pytest

from dealscope.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="dealscope-test-")
    session = build_session("local[8]", "dealscope-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")
