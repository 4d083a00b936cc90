"""What the steps of a stream leave behind: state for the next step, and outputs.

Every attempt of a step writes into folders of its own and is recorded as
finished once all of them are written. Readers take finished attempts only, so
a step that died half-way and was run again shows once, and nothing that was
written is ever replaced. A step already finished is not run again when Spark
replays it after a restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import remove_folder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MERGE_STEPS = 32
FINISHED_SCHEMA = "attempt string, step bigint"


class StepLog:
    """Steps of one run of a stream whose files live under ``run_dir``.

    State can be kept whole, or as what each step added: every ``MERGE_STEPS``
    steps it is written whole again, so what other steps write does not
    depend on its size. State that a later step made useless is removed, if this run
    wrote it.
    """

    def __init__(self, run_dir: str):
        self.run_dir = run_dir.rstrip("/")
        self._attempts: dict[int, str] = {}
        self._own_state: dict[int, list[tuple[str, bool]]] = {}

    def finished(self, spark: SparkSession, step: int) -> str | None:
        """The attempt that finished ``step``; null if none did."""
        try:
            row = spark.read.schema("attempt string").parquet(f"{self.run_dir}/finished/step={int(step)}").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row and row.attempt

    def _attempt(self, step: int) -> str:
        return self._attempts.setdefault(step, f"a-{uuid.uuid4().hex}")

    def state(self, spark: SparkSession, name: str, step: int, schema: str) -> DataFrame:
        """State ``name`` as ``step`` left it; empty before the first step."""
        if step < 0:
            return spark.createDataFrame([], schema)
        attempt = self._attempts.get(step) or self.finished(spark, step)
        return spark.read.schema(schema).parquet(f"{self.run_dir}/state/{name}/step={int(step)}/{attempt}")

    def merges(self, step: int) -> bool:
        """Whether ``step`` writes growing state whole."""
        return step % MERGE_STEPS == 0

    def added_state(self, spark: SparkSession, name: str, step: int, schema: str) -> DataFrame:
        """State ``name`` up to ``step`` as it was last written whole, with what steps have added since."""
        if step < 0:
            return spark.createDataFrame([], schema)
        first = step - step % MERGE_STEPS
        attempts = [(s, self._attempts.get(s) or self.finished(spark, s)) for s in range(first, step + 1)]
        self._attempts.update(attempts)
        return spark.read.schema(schema).parquet(
            *[f"{self.run_dir}/state/{name}/step={s}/{attempt}" for s, attempt in attempts])

    def save_state(self, df: DataFrame, name: str, step: int, added: bool = False) -> None:
        """Write state ``name``: whole, or with ``added`` what ``added_state`` is to read until the next merge."""
        path = f"{self.run_dir}/state/{name}/step={int(step)}/{self._attempt(step)}"
        df.write.parquet(path)
        self._own_state.setdefault(step, []).append((path, added))

    def add(self, df: DataFrame, name: str, step: int) -> None:
        """Write rows of ``step`` to the output table ``name``."""
        df.write.parquet(f"{self.run_dir}/{name}/step={int(step)}/attempt={self._attempt(step)}")

    def add_folders(self, df: DataFrame, name: str, step: int, folders: list[str]) -> None:
        """Write rows of ``step`` to ``name`` in folders named by the columns ``folders``, then by attempt."""
        df.withColumn("attempt", F.lit(self._attempt(step))).hint("rebalance", *folders).write.mode(
            "append").partitionBy(*folders, "attempt").parquet(f"{self.run_dir}/{name}")

    def add_lines(self, df: DataFrame, folder: str, step: int) -> None:
        """Write the text lines of ``step`` into ``folder``, in a folder of its own."""
        df.write.text(f"{self.run_dir}/{folder}/{self._attempt(step)}")

    def finish(self, spark: SparkSession, step: int) -> None:
        """Record that ``step`` wrote everything, and drop the state it replaces."""
        spark.range(1).select(F.lit(self._attempt(step)).alias("attempt")).write.mode("append").parquet(
            f"{self.run_dir}/finished/step={int(step)}")
        merged = step - step % MERGE_STEPS
        for old in [s for s in self._own_state if s < step]:
            paths = self._own_state.pop(old)
            needed = [(path, added) for path, added in paths if added and old >= merged]
            if needed:
                self._own_state[old] = needed
            for path, added in paths:
                if (path, added) not in needed:
                    remove_folder(spark, path)


def log_changes(run_dir: str, name: str):
    """A ``foreachBatch`` function that adds what each step changed to the output table ``name``."""
    log = StepLog(run_dir)

    def step(changed: DataFrame, number: int) -> None:
        # Always read the changes: doing so updates Spark's own state, also in a replay.
        log.add(changed, name, number)
        if not log.finished(changed.sparkSession, number):
            log.finish(changed.sparkSession, number)
    return step


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside keep Spark's own state on local disk with a durable copy, so it may outgrow memory."""
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, store)


def finished_steps(spark: SparkSession, run_dir: str) -> DataFrame:
    """(attempt, step) of every finished step, over all runs."""
    return spark.read.schema(FINISHED_SCHEMA).parquet(f"{run_dir}/finished")


def read_output(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """Rows that finished steps added to the output table ``name``, with their ``step``."""
    rows = spark.read.parquet(f"{run_dir}/{name}")
    return rows.join(finished_steps(spark, run_dir).select("attempt"), "attempt", "left_semi").drop("attempt")
