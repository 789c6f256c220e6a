import os
from pathlib import Path

import pytest

from needlemill.plans.limits import SETTING_PREFIX
from needlemill.session import session_builder
from tests.brute_force.basics import Warehouse
from tests.odd_warehouse import write_warehouse
from tests.support import TINY_LIMITS


@pytest.fixture(scope="session")
def spark():
    builder = session_builder("needlemill-tests").master("local[*]")
    options = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": 3,
        "spark.sql.shuffle.partitions": 8,
        "spark.ui.showConsoleProgress": False,
    }
    session = builder.config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with a DST time zone and limits low enough to split even small inputs."""
    session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        session.conf.set(SETTING_PREFIX + name, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("odd")
    write_warehouse(warehouse_dir)
    return Warehouse(warehouse_dir)


@pytest.fixture(scope="session")
def data_folder():
    """Return the sample warehouse directory, or skip if unset. Tests on generated data still run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample warehouses")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder):
    return Warehouse(data_folder / "sf0.001")
