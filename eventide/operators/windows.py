"""Keyed tumbling event-time windows and their summaries.

Windows are epoch-aligned ``[start, start + size)``; a reading exactly on a
boundary opens the next window, and empty windows give no row. Arrival order
is (partition, offset); summary lists hold the last arrival first, index
aligned, so element i of every list comes from the same record.

The summary is one hash aggregate on (device, window): partial aggregation
before the exchange, one exchange, no Python. A busy device is spread over
its many windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import window_start_millis

WINDOW_KEY = ("deviceId", "window_start", "window_end")


def assign_windows(df: DataFrame, time_ms: str | Column, size_ms: int) -> DataFrame:
    """Add window_start and window_end (TIMESTAMP) of the window holding ``time_ms``."""
    ms = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    start = window_start_millis(ms, size_ms)
    return df.withColumn("_ws", start).withColumns(
        {
            "window_start": F.timestamp_millis(F.col("_ws")),
            "window_end": F.timestamp_millis(F.col("_ws") + F.lit(int(size_ms))),
        }
    ).drop("_ws")


def _ordered_rows(fields: list[str]) -> Column:
    """Rows of a group as structs led by (partition, offset), last arrival first."""
    row = F.struct(F.col("partition"), F.col("offset"), *[F.col(f) for f in fields])
    return F.sort_array(F.collect_list(row), asc=False)


def fold_mean(values: Column, count: Column) -> Column:
    """Sum of a list taken from its first element, divided by ``count``."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return total / count


def summarize(
    readings: DataFrame,
    with_means: bool = True,
    key: str = "deviceId",
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Per key and window: count, temperatureList, humidityList and optionally the means.

    ``readings`` needs partition, offset, the key, temperature, humidity,
    window_start and window_end. Means are the lists' sums from the head over
    the count, unrounded. ``also`` names further aggregates to add.
    """
    also = also or {}
    grouped = readings.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"),
        _ordered_rows(["temperature", "humidity"]).alias("_rows"),
        *[aggregate.alias(name) for name, aggregate in also.items()],
    )
    cols = [
        key,
        "window_start",
        "window_end",
        "count",
        F.transform("_rows", lambda r: r["temperature"]).alias("temperatureList"),
        F.transform("_rows", lambda r: r["humidity"]).alias("humidityList"),
        *also,
    ]
    out = grouped.select(*cols)
    if with_means:
        out = out.withColumns(
            {
                "avgTemperatures": fold_mean(F.col("temperatureList"), F.col("count")),
                "avgHumidity": fold_mean(F.col("humidityList"), F.col("count")),
            }
        )
    return out


def window_counts(readings: DataFrame, key: str = "deviceId") -> DataFrame:
    """Rows per key and window; copies and equal readings all count."""
    return readings.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def window_means(readings: DataFrame, key: str = "deviceId") -> DataFrame:
    """Count and unrounded means per key and window, in constant state per group.

    Sums are combined partially before the exchange, so a group never holds
    its rows; summation order is free, which moves results only in the last
    bits.
    """
    return readings.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum("temperature") / F.count(F.lit(1))).alias("avgTemperatures"),
        (F.sum("humidity") / F.count(F.lit(1))).alias("avgHumidity"),
    )


def window_rows(readings: DataFrame, key: str = "deviceId") -> DataFrame:
    """All rows of each window as ``readings``, an array of structs, last arrival first.

    Each struct holds partition, offset, event_time, temperature and humidity.
    """
    return readings.groupBy(key, "window_start", "window_end").agg(
        _ordered_rows(["event_time", "temperature", "humidity"]).alias("readings")
    )


WindowFunction = Callable[[Column], Column]


def apply_window_function(
    readings: DataFrame,
    functions: dict[str, WindowFunction],
    key: str = "deviceId",
) -> DataFrame:
    """Apply caller-supplied functions to each window's ordered rows.

    Every function receives the ``readings`` array of :func:`window_rows`
    (last arrival first) and returns a column; the result has one row per key
    and window with one column per function. The functions are Spark
    expressions, so the whole job stays in the JVM. A sensor stream applies them
    to its closed windows when its job names them as ``functions``.
    """
    rows = window_rows(readings, key)
    return rows.select(
        key,
        "window_start",
        "window_end",
        *[fn(F.col("readings")).alias(name) for name, fn in functions.items()],
    )


RowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def apply_to_window_rows(
    readings: DataFrame,
    function: RowFunction,
    schema: str | StructType,
    key: str = "deviceId",
    order: Sequence[str] = ("event_time", "partition", "offset"),
) -> DataFrame:
    """Apply a caller-supplied Python function to each window's rows; it may return any number of rows.

    ``function`` gets one window after the other, each as Arrow batches of the
    columns of ``readings`` in the given ``order``, and yields batches with the
    columns of ``schema``. Only one batch is in memory at a time, so a window may hold
    more rows than a task could. Use :func:`apply_window_function` for what Spark
    expressions can say.
    """
    return apply_in_order(readings, [key, "window_start", "window_end"], order, function, schema)


def apply_in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str], function: RowFunction,
                   schema: str | StructType) -> DataFrame:
    """Apply ``function`` to the rows of each group of ``keys``, which it gets as Arrow batches in the given order."""
    def one_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(in_utc, function(batches))

    # Grouping keeps the order inside a group when the rows already come sorted by its key.
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.groupBy(*keys).applyInArrow(one_group, schema)


def in_utc(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The same instants named in UTC, as Spark takes them back, and not in the session's time zone."""
    for place, field in enumerate(batch.schema):
        if pa.types.is_timestamp(field.type) and field.type.tz:
            batch = batch.set_column(place, field.name, batch.column(place).cast(pa.timestamp("us", "UTC")))
    return batch


def sliding_means(readings: DataFrame, size_ms: int, step_ms: int, key: str = "deviceId") -> DataFrame:
    """Count and means per key over windows of ``size_ms`` that start at every multiple of ``step_ms``.

    ``readings`` needs event_ms, the key, temperature and humidity. Rows are first
    summed in panes, the longest stretches that no window cuts. Each window is made
    once, by the last of its panes, which sees the panes shortly before it.
    """
    pane_ms = gcd(size_ms, step_ms)
    panes = readings.groupBy(key, window_start_millis("event_ms", pane_ms).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("t"), F.sum("humidity").alias("h"))
    by_time = Window.partitionBy(key).orderBy("pane")
    recent = by_time.rangeBetween(pane_ms - size_ms, Window.currentRow)
    seen = panes.select(key, "pane", F.lead("pane").over(by_time).alias("next"),
                        F.collect_list(F.struct("pane", "n", "t", "h")).over(recent).alias("panes"))
    # The first window still ends at or after the pane's end; the last one ends before the next pane does.
    first = -window_start_millis(F.lit(size_ms - pane_ms) - F.col("pane"), step_ms)
    last = window_start_millis(F.least("pane", F.col("next") - size_ms), step_ms)
    starts = F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step_ms)))).alias("start")
    inside = F.filter("panes", lambda p: p["pane"] >= F.col("start")).alias("inside")

    def total(name: str, zero: Column) -> Column:
        return F.aggregate("inside", zero, lambda sum_, p: sum_ + p[name]).alias(name)

    sums = seen.select(key, starts, "panes").select(key, "start", inside).select(
        key, "start", total("n", F.lit(0).cast("long")), total("t", F.lit(0.0)), total("h", F.lit(0.0)))
    return sums.select(
        key, F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + size_ms).alias("window_end"), F.col("n").alias("count"),
        (F.col("t") / F.col("n")).alias("avgTemperatures"), (F.col("h") / F.col("n")).alias("avgHumidity"))


def sessions(readings: DataFrame, gap_ms: int, key: str = "deviceId") -> DataFrame:
    """Count and means per key and session: readings that follow one another by less than ``gap_ms``.

    ``session_start`` and ``session_end`` are the times of the first and the last reading (``event_time``).
    """
    # Spark joins readings that are exactly the length of a session apart.
    session = F.session_window("event_time", f"{gap_ms * 1000 - 1} microseconds")
    return readings.groupBy(key, session).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("count"), (F.sum("temperature") / F.count(F.lit(1))).alias("avgTemperatures"),
        (F.sum("humidity") / F.count(F.lit(1))).alias("avgHumidity")).drop("session_window")
