import os
from pathlib import Path

import pytest

from edpulse.session import build_session
from edpulse.sources.lake import Lake
from tests.awkward_exports import generate_edge_case_exports
from tests.support import write_exports

# The tests run thousands of tiny stages, none long enough to benefit from the optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "edpulse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            # Use a zone with different DST transitions to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_exports()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
