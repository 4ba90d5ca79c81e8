"""Shared fixtures for the Spark session, test data folders and stores."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from formleaf.schemas import ERRORS, LEAVES, RECORDS
from formleaf.session import build_session
from formleaf.sources.stores import CatalogStore, FolderStore
from tests.support import samples

# The tests run thousands of tiny jobs, for which the optimising JIT compiler is not worth its cost.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "formleaf-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            # Task startup overhead dominates on these tiny inputs, so use few partitions.
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("messy"), samples.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["given_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    """Return each dataset in turn: generated tables, handwritten edge cases and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["folder", "plain files", "catalog"])
def store(request, spark, tmp_path):
    """Return an empty store of each type. The "plain files" tables are not partitioned by run."""
    if request.param == "catalog":
        return CatalogStore(spark, f"core_{uuid.uuid4().hex}")
    for table in (RECORDS, LEAVES, ERRORS) if request.param == "plain files" else ():
        (tmp_path / "core" / table).mkdir(parents=True)
        pq.write_table(
            samples.make_arrow_table(table, []), tmp_path / "core" / table / "0.parquet"
        )
    return FolderStore(spark, tmp_path / "core")
