import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventide-test-"))
    yield session


def load_records(folder: str, name: str) -> list[dict]:
    """Rows of a topic table as dicts, with timestamp_ms added."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        ts = r["timestamp"]
        r["timestamp_ms"] = None if ts is None else int(round(ts.timestamp() * 1000))
    return rows


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)
