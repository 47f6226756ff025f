import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ.setdefault("PYSPARK_PYTHON", sys.executable)


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from freightlens.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    s = build_session(
        "local[4]",
        app_name="freightlens-tests",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
