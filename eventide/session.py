"""Session settings the library relies on, and where jobs keep durable files."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# JSON payloads may repeat a key; the decoder must keep the last value, as
# common JSON readers do, instead of rejecting the whole document.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Sessions are merged where they are read first, so a busy device is not one task's work.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every query of the library needs and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def durable_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state and written tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh folder of its own; a cluster without it is an
    error, because a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job state and outputs"
            )
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the durable root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{durable_root(spark)}/eventide/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table of a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_staged: list[str] = []


def stage(df, job: str):
    """Write ``df`` as a table in a fresh folder of the durable root and read it back.

    Used where several parts of one plan need the same expensive rows: they
    read the compact written table instead of recomputing it, and lineage is
    cut at a point that survives executor loss. :func:`drop_staged` removes the
    tables once results have been used.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    mark_staged(path)
    return spark.read.parquet(path)


def mark_staged(path: str) -> None:
    """Let :func:`drop_staged` and :func:`temporary_tables` remove a table that this process has just written."""
    _staged.append(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside the block when it ends; results must have been written by then."""
    before = len(_staged)
    try:
        yield
    finally:
        while len(_staged) > before:
            remove_folder(spark, _staged.pop())


def drop_staged(spark: SparkSession) -> None:
    """Remove every table this process staged; frames that still read one stop working."""
    while _staged:
        remove_folder(spark, _staged.pop())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
