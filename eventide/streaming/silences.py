"""Devices that stop sending: a stream that reports every silence while it lasts, and its end.

Spark keeps each device's state and a timer for it. A device is known by the
spans in which it sent without a longer pause; a silence lies between two spans, or
after the last one. A record that turns up late can join spans, so it
corrects silences that were reported before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators import decode
from eventide.streaming.state import disk_backed_state, log_changes, read_output

# Times are epoch microseconds. A withdrawn silence turned out to be none.
CHANGES = "deviceId long, last_seen long, back_at long, withdrawn boolean"
SPANS = "starts array<long>, ends array<long>, silent boolean"


def spans(times: np.ndarray, starts: np.ndarray, ends: np.ndarray, timeout: int) -> tuple[np.ndarray, np.ndarray]:
    """Add single times to spans; spans at most ``timeout`` apart become one."""
    starts, ends = np.concatenate([starts, times]), np.concatenate([ends, times])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.nonzero(starts[1:] - ends[:-1] > timeout)[0]
    return starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]


class Silences(StatefulProcessor):
    """Gives the silences that changed, for each device that sent something or whose timer ran out."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("spans", SPANS)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = np.unique(np.concatenate([part["seen"].unique() for part in rows]))
        starts, ends, silent = self.state.get() or ([], [], False)
        before = dict(zip(ends, starts[1:]))
        if silent:
            before[ends[-1]] = None
        new_starts, new_ends = (x.tolist() for x in spans(
            times, np.array(starts, "i8"), np.array(ends, "i8"), self.timeout_ms * 1000))
        after = dict(zip(new_ends, new_starts[1:]))
        silent = silent and new_ends[-1] == ends[-1]
        if silent:
            after[new_ends[-1]] = None
        self.state.update((new_starts, new_ends, silent))
        if not silent:
            self.handle.registerTimer(self.due(new_ends[-1]))
        changed = [(at, after[at], False) for at in after if at not in before or before[at] != after[at]]
        yield self.changes(key, chain(changed, ((at, None, True) for at in before if at not in after)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        starts, ends, silent = self.state.get()
        # A timer that was set before the device sent again means nothing.
        if not silent and self.due(ends[-1]) <= expiredTimerInfo.getExpiryTimeInMs():
            self.state.update((starts, ends, True))
            yield self.changes(key, [(ends[-1], None, False)])

    def due(self, last_seen: int) -> int:
        """The first millisecond at which a device last seen then is silent."""
        return last_seen // 1000 + self.timeout_ms + 1

    def changes(self, key, rows) -> pd.DataFrame:
        frame = pd.DataFrame([(key[0], *row) for row in rows], columns=["deviceId", "last_seen", "back_at", "withdrawn"])
        return frame.astype({"deviceId": "Int64", "last_seen": "Int64", "back_at": "Int64", "withdrawn": "boolean"})

    def close(self) -> None:
        pass


def start(stream: DataFrame, run_dir: str, timeout_ms: int, available_now: bool = True):
    """Watch a stream of sensor records; state, checkpoint and changes live under ``run_dir``.

    The stream's clock is the latest record time, which rejected records advance too.
    """
    records = stream.withWatermark("timestamp", "0 seconds")
    # As plain numbers, late times are not dropped.
    seen = decode.timestamped_readings(records).select("deviceId", F.unix_micros("record_time").alias("seen"))
    changes = seen.groupBy("deviceId").transformWithStateInPandas(
        Silences(timeout_ms), CHANGES, outputMode="Update", timeMode="EventTime")
    writer = changes.writeStream.outputMode("update").foreachBatch(log_changes(run_dir, "changes")).option(
        "checkpointLocation", f"{run_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with disk_backed_state(stream.sparkSession):
        return writer.start()


def read_silences(spark: SparkSession, run_dir: str) -> DataFrame:
    """The report as of the last finished step: ``back_at`` is null while a silence lasts."""
    latest = read_output(spark, run_dir, "changes").groupBy("deviceId", "last_seen").agg(
        F.max_by(F.struct("back_at", "withdrawn"), "step").alias("now"))
    return latest.where(~F.col("now.withdrawn")).select(
        "deviceId", F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros("now.back_at").alias("back_at"))
