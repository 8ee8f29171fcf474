from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tests.messy import write_messy_tables
from tests.tables import ShopDataset
from washline.catalog import jobs
from washline.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so avoid UTC and the business zone and use different DST rules.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Create small tables with nulls, duplicates, ties and boundary values."""
    return write_messy_tables(ShopDataset(tmp_path_factory.mktemp("messy")), seed=7)


@pytest.fixture
def shop(tmp_path):
    """Create empty input tables for a test to populate."""
    return ShopDataset(tmp_path / "data")


@pytest.fixture
def run(spark, shop):
    """Return a function that runs a job by name on the test's input tables."""
    return lambda job_name: jobs()[job_name](spark, shop)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a ``with`` block."""
    return partial(changed_settings, spark)
