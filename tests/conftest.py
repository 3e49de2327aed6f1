import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carrylens.alerts.push import APP_TOKEN_ENV_VAR, USER_KEY_ENV_VAR
from carrylens.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.borderline_tables import build_boundary_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with a half-hour offset and DST to expose local-time bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def borderline_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("borderline"), build_boundary_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(autouse=True)
def no_real_phone(monkeypatch) -> None:
    """Unset the developer's credentials so test alerts never send real push notifications."""
    for name in (USER_KEY_ENV_VAR, APP_TOKEN_ENV_VAR):
        monkeypatch.delenv(name, raising=False)
