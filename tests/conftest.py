import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Pinned upper bound of accepted sale dates for tests with hand-built lines.
AS_OF = dt.datetime(2020, 1, 1)


def data_dir(scale: str) -> str:
    """A folder of test tables under TEST_DATA_DIR: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    # Intermediate tables go to the session's checkpoint folder; tests set one only where unset.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
