import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from stresspanel.session import build_session
    session = build_session("local[*]", shuffle_partitions=8, app_name="stresspanel-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)


def write_table(spark, rows, schema, folder, name):
    """Write ``rows`` as the Parquet table ``name`` under ``folder`` and return the folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
