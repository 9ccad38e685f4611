import os
from itertools import count

import pytest

from pitlens.operators import skew
from pitlens.session import build_session
from pitlens.sources.catalog import Catalog
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of queries too short to benefit from the optimizing JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("pitlens-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return data_dir


@pytest.fixture(scope="session")
def small_night(sample_data):
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def large_night(sample_data):
    return f"{sample_data}/sf0.1"


@pytest.fixture(scope="session")
def empty_night(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def catalog_of(spark, tmp_path):
    """Return a factory that builds a catalog from rows by table name. Omitted tables are empty."""
    counter = count()
    return lambda **tables: Catalog(
        spark, write_tables(tmp_path / f"data{next(counter)}", **tables)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths on small inputs: split hot keys, disable auto-broadcast."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
