import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfgrade.session import build_session
from tests.support import odd_archive
from tests.support.tables import LARGE_SCALE, SCALES, settings, write_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        default=[],
        help="check the jobs on this folder of TEST_DATA_DIR, or on 'handmade' or 'empty', "
        "with the plans for data of every size",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        archive_names = metafunc.config.getoption("archive", [])
        cases = [(name, scale) for name in archive_names for scale in SCALES]
        cases = cases or [
            ("sf0.001", "small"),
            ("handmade", "small"),
            ("handmade", "large"),
        ]
        metafunc.parametrize("archive", cases, indirect=True, ids="-".join)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            # With tables this small, recompiling the same generated code takes much of the runtime.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("handmade"), **odd_archive.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_archive.TABLES, ())
    )


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    """Force large-scale query plans on small inputs."""
    with settings(spark, LARGE_SCALE):
        yield


@pytest.fixture
def archive(request, spark) -> Iterator[str]:
    """Yield the root path of a test archive, with the requested scale settings applied."""
    name, scale = request.param
    with settings(spark, SCALES[scale]):
        is_generated = name in ("handmade", "empty")
        yield (
            request.getfixturevalue(name)
            if is_generated
            else str(request.getfixturevalue("data_root") / name)
        )
