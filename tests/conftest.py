"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from atalaya.runtime import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Fail on codegen compilation errors instead of falling back to a slower plan.
        "spark.sql.codegen.fallback": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Python workers inherit this working directory and must run without importing the package.
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def new_intermediates(spark):
    """Return a function listing checkpoint subdirectories populated since the test started."""

    def list_dirs_with_files() -> set[str]:
        entries = os.walk(spark.conf.get("spark.checkpoint.dir"))
        return {dirpath for dirpath, _, files in entries if files}

    initial_dirs = list_dirs_with_files()
    return lambda: list_dirs_with_files() - initial_dirs


def _sample_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the small sample dataset and the dirty dataset."""
    return request.getfixturevalue(request.param)
