"""One watermark for all topic partitions that leaves out the ones that fell silent.

Records are taken in the order of their arrival. A record arrives at the
latest record time up to its offset, and a partition is idle when its previous
record arrived more than a given time ago. The low watermark is the smallest
progress (largest event time so far) of the partitions that are not idle; it
never falls, and stays where it is while all are idle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.watermark import preceding_max
from eventide.operators.windows import apply_in_order

# Arrivals of one stretch of time are gone through by one task.
DEFAULT_STRETCH_MS = 10_000
# Progress of one partition: largest event time, last arrival.
PROGRESS = "partition int, reached bigint, arrived bigint"
NOTHING = -(1 << 63)


@dataclass(frozen=True)
class Progress:
    """Where every known partition stands, and the low watermark: null before there is one."""

    partitions: dict[int, tuple[int | None, int]]
    low: int | None = None

    def at_end(self, idle_ms: int) -> Progress:
        """The same with the low watermark taken at the last arrival of all partitions."""
        now = max(arrived for _, arrived in self.partitions.values())
        heard = [reached for reached, arrived in self.partitions.values() if now - arrived <= idle_ms]
        lows = [self.low, None if None in heard else min(heard)]
        return Progress(self.partitions, max((x for x in lows if x is not None), default=None))


def known_partitions(readings: DataFrame, named: frozenset[int], before: Progress | None) -> Progress | None:
    """``before`` with the partitions that are new; those start at the first arrival of all. Null without any record."""
    first = {r.partition: r.first for r in readings.groupBy("partition").agg(F.min("record_ms").alias("first")).collect()}
    if not first:
        return before
    old = before.partitions if before else {}
    began = min(arrived for _, arrived in old.values()) if old else min(first.values())
    return Progress({p: old.get(p, (None, began)) for p in sorted({*old, *first, *named})}, before and before.low)


def progress_before(known: Progress, spark: SparkSession) -> DataFrame:
    """The known partitions as rows."""
    return spark.createDataFrame([(p, *at) for p, at in known.partitions.items()], PROGRESS)


def with_arrivals(readings: DataFrame, known: Progress) -> DataFrame:
    """Add ``arrival_ms`` to every reading; ``readings`` needs partition, offset and record_ms."""
    heard = progress_before(known, readings.sparkSession).where("reached is not null").select(
        "partition", F.col("arrived").alias("base_max"))
    return preceding_max(readings, "record_ms", "_seen", base=heard).withColumn(
        "arrival_ms", F.greatest("_seen", "record_ms")).drop("_seen", "record_ms")


def with_low_watermark(arrived: DataFrame, known: Progress, idle_ms: int,
                       stretch_ms: int = DEFAULT_STRETCH_MS) -> DataFrame:
    """Add ``stretch`` and ``low_ms``, the low watermark a record meets as far as its stretch of arrival time tells.

    ``arrived`` needs partition, offset, event_ms and arrival_ms, and is read several times. Every stretch starts
    with the progress of the partitions that matter in it, so stretches are independent of each other;
    :func:`never_falling` brings them together.
    """
    start = progress_before(known, arrived.sparkSession)
    timed = arrived.withColumn("stretch", F.floor(F.col("arrival_ms") / stretch_ms))
    carried = progress_by_stretch(timed, start, idle_ms, stretch_ms)
    columns = timed.columns
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in timed.schema]).add("low_ms", "long")

    def lows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return running_low(batches, idle_ms, columns)

    merged = timed.withColumn("_record", F.lit(True)).unionByName(
        carried.withColumn("_record", F.lit(False)), allowMissingColumns=True)
    return apply_in_order(merged, ["stretch"], ["_record", "arrival_ms", "partition", "offset"], lows, schema)


def never_falling(found: DataFrame, known: Progress) -> DataFrame:
    """Readings of :func:`with_low_watermark`, ``low_ms`` raised to the largest one of earlier stretches."""
    # One row for each stretch of time.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    reached = found.groupBy("stretch").agg(F.max("low_ms").alias("_low")).select(
        "stretch", F.max("_low").over(earlier).alias("_low"))
    low = F.greatest("low_ms", "_low", F.lit(known.low).cast("long"))
    return found.join(F.broadcast(reached), "stretch").withColumn("low_ms", low).drop("stretch", "_low")


def progress_by_stretch(timed: DataFrame, start: DataFrame, idle_ms: int, stretch_ms: int) -> DataFrame:
    """Progress of a partition at the start of each stretch until it is idle, and of the next one it has records in."""
    first = timed.agg(F.min("stretch")).scalar()
    reached = timed.groupBy("partition", "stretch").agg(
        F.max("event_ms").alias("event_ms"), F.max("arrival_ms").alias("arrival_ms")).unionByName(
        start.select("partition", (first - 1).alias("stretch"), F.col("reached").alias("event_ms"),
                     F.col("arrived").alias("arrival_ms")))
    by_time = Window.partitionBy("partition").orderBy("stretch")
    upto = by_time.rowsBetween(Window.unboundedPreceding, 0)
    so_far = reached.select("partition", "stretch", F.max("event_ms").over(upto).alias("event_ms"),
                            F.max("arrival_ms").over(upto).alias("arrival_ms"), F.lead("stretch").over(by_time).alias("next"))

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))

    heard_until = F.floor((F.col("arrival_ms") + idle_ms) / stretch_ms)
    between = numbers(F.col("stretch") + 1, F.least(heard_until, F.col("next") - 1))
    following = F.when(F.col("next").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("next"))
    return so_far.select("partition", "event_ms", "arrival_ms", F.explode(F.concat(between, following)).alias("stretch"))


def running_low(batches: Iterator[pa.RecordBatch], idle_ms: int, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Go through a stretch in order of arrival and add the low watermark each record meets; null before there is one."""
    reached, seen = {}, {}
    low, holder, valid_until = NOTHING, None, NOTHING
    for batch in batches:
        found = []
        for record, partition, arrival, event in zip(*(batch.column(name).to_pylist() for name in (
                "_record", "partition", "arrival_ms", "event_ms"))):
            if record:
                if arrival > valid_until:
                    heard = [p for p, at in seen.items() if arrival - at <= idle_ms]
                    holder = min(heard, key=reached.get, default=None)
                    low = max(low, reached.get(holder, NOTHING))
                    valid_until = min((seen[p] for p in heard), default=NOTHING) + idle_ms
                found.append(None if low == NOTHING else low)
                # Only the slowest partition, or one that was idle, can change the watermark.
                if partition == holder or arrival - seen[partition] > idle_ms:
                    valid_until = NOTHING
                event = max(event, reached[partition])
            reached[partition], seen[partition] = NOTHING if event is None else event, arrival
        if found:
            rows = batch.filter(batch.column("_record")).select(columns)
            yield rows.append_column("low_ms", pa.array(found, pa.int64()))
