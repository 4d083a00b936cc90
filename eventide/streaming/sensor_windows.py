"""Streaming sensor jobs with per-partition watermarks.

Each micro-batch step applies the batch rules to its new records, carrying
over what earlier steps left behind: the largest event time seen per topic
partition, and the open windows. A record is late when its window end is at
or below its partition's watermark; a window is emitted once its end is at or
below the minimum of the partitions' watermarks, exactly as the batch job
decides at the end of input. Spark's own ``withWatermark`` keeps a single
global maximum, which would close windows before slow partitions reach them,
so the steps keep that state themselves, as tables in the query's run folder.

Tables and files hold every summary exactly once (see
:mod:`eventide.streaming.state`); a topic on a broker gets it at least once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.format import summary_json_message, summary_text_line
from eventide.operators import decode, idle, lateness, windows
from eventide.operators.watermark import preceding_max
from eventide.plans.common import (
    FILE_JOB_DELAY_MS,
    FILE_JOB_WINDOW_MS,
    TOPIC_JOB_DELAY_MS,
    TOPIC_JOB_WINDOW_MS,
)
from eventide.session import configure
from eventide.sinks.console import print_lines
from eventide.sinks.files import hour_bucket, read_hourly_text
from eventide.sinks.topic import DEFAULT_OUTPUT_TOPIC, topic_records, write_kafka
from eventide.streaming.state import StepLog, finished_steps, read_output

PARTITIONS_SCHEMA = "partition int, base_max bigint"
ARRIVALS_SCHEMA = f"{idle.PROGRESS}, low bigint"
ROWS_SCHEMA = (
    "deviceId bigint, window_start timestamp, window_end timestamp, partition int, offset bigint, "
    "event_time timestamp, temperature double, humidity double"
)
ROW_COLUMNS = [field.split()[0] for field in ROWS_SCHEMA.split(", ")]
SUMS_SCHEMA = (
    "deviceId bigint, window_start timestamp, window_end timestamp, count bigint, "
    "sum_temperature double, sum_humidity double"
)


@dataclass(frozen=True)
class WindowJob:
    """Rules of one sensor stream.

    ``payload_time``: event time from the payload timestamp, watermark after
    decoding; otherwise event time from the record, watermark over every
    record. ``keep_lists``: keep each open window's rows (summaries with
    lists) or only counts and sums (constant state per window). ``partitions``:
    topic partitions that must have set a watermark before any window closes, so
    that one which starts late cannot add rows to a window already emitted.
    ``functions``: named window functions (see
    :func:`eventide.operators.windows.apply_window_function`) to apply to every
    closed window; needs ``keep_lists``. ``idle_ms``: partitions without a record
    for longer than this hold no window back (see :mod:`eventide.operators.idle`).
    """

    window_ms: int
    delay_ms: int
    payload_time: bool
    keep_lists: bool = True
    output_topic: str | None = DEFAULT_OUTPUT_TOPIC
    bootstrap_servers: str | None = None
    console: bool = False
    hourly_lines: bool = False
    partitions: frozenset[int] = frozenset()
    functions: Mapping[str, windows.WindowFunction] | None = None
    idle_ms: int | None = None


TOPIC_JOB = WindowJob(TOPIC_JOB_WINDOW_MS, TOPIC_JOB_DELAY_MS, payload_time=True)
TOPIC_JOB_SKIPPING_IDLE = WindowJob(TOPIC_JOB_WINDOW_MS, TOPIC_JOB_DELAY_MS, payload_time=True, console=True, idle_ms=60_000)
TOPIC_JOB_CONSTANT_STATE = WindowJob(TOPIC_JOB_WINDOW_MS, TOPIC_JOB_DELAY_MS, payload_time=True, keep_lists=False)
FILE_JOB = WindowJob(FILE_JOB_WINDOW_MS, FILE_JOB_DELAY_MS, payload_time=False, output_topic=None, hourly_lines=True)


def _with_windows(readings: DataFrame, job: WindowJob) -> DataFrame:
    return windows.assign_windows(readings, "event_ms", job.window_ms).withColumn("event_time", F.timestamp_millis("event_ms"))


def _timed(classified: DataFrame, base: DataFrame, job: WindowJob) -> DataFrame:
    """Accepted readings of this step with their windows, and whether they are late in their partition."""
    marked = preceding_max(classified, "event_ms", "_ahead", base=base).where(F.col("reason").isNull())
    return _with_windows(marked, job).withColumn(
        "late", lateness.is_late(watermark_ms=F.col("_ahead") - F.lit(job.delay_ms)))


def _without_idle(classified: DataFrame, timed: DataFrame, step: int, log: StepLog,
                  job: WindowJob) -> tuple[DataFrame, int | None, list[DataFrame]]:
    """Readings that are also late where idle partitions don't count, the watermark after this step, and what is cached."""
    spark = timed.sparkSession
    # One row per topic partition.
    rows = log.state(spark, "arrivals", step - 1, ARRIVALS_SCHEMA).collect()
    before = idle.Progress({r.partition: (r.reached, r.arrived) for r in rows}, rows[0].low) if rows else None
    record_ms = F.unix_millis("record_time").alias("record_ms")
    known = idle.known_partitions(
        classified.where(F.col("reason").isNull()).select("partition", record_ms), job.partitions, before)
    cached = []
    if known:
        # Only what can't be worked out again moves between tasks.
        arrived = idle.with_arrivals(timed.select(
            "partition", "offset", "deviceId", "temperature", "humidity", "event_ms", record_ms, "late"), known).persist()
        found = idle.with_low_watermark(arrived, known, job.idle_ms).persist()
        cached = [arrived, found]
        timed = _with_windows(idle.never_falling(found, known), job)
        timed = timed.withColumn("late", F.col("late") | lateness.is_late(watermark_ms="low_ms"))
        moved = {r.partition: (r.reached, r.arrived) for r in arrived.groupBy("partition").agg(
            F.max("event_ms").alias("reached"), F.max("arrival_ms").alias("arrived")).collect()}
        lows = [known.low, found.agg(F.max("low_ms")).first()[0]]
        reached = {p: (max((x for x in (moved.get(p, at)[0], at[0]) if x is not None), default=None),
                       moved.get(p, at)[1]) for p, at in known.partitions.items()}
        known = idle.Progress(reached, max((x for x in lows if x is not None), default=None)).at_end(job.idle_ms)
    after = [(p, *at, known.low) for p, at in known.partitions.items()] if known else []
    log.save_state(spark.createDataFrame(after, ARRIVALS_SCHEMA), "arrivals", step)
    return timed, known and known.low, cached


def watermark_partitions(records: DataFrame, job: WindowJob, first: int = 1000) -> frozenset[int]:
    """Partitions of captured records that set a watermark under the job's rules; one number for each.

    Most show it in their ``first`` offsets; the records of the others are all decoded.
    """
    starts = records.groupBy("partition").agg(F.min("offset").alias("_start"))
    unknown = {r.partition for r in starts.collect()}
    if not job.payload_time:
        return frozenset(unknown)

    def decoding(rows: DataFrame) -> set[int]:
        return {r.partition for r in decode.timestamped_readings(rows).select("partition").distinct().collect()}

    found = decoding(records.join(F.broadcast(starts), "partition").where(F.col("offset") < F.col("_start") + first))
    unknown -= found
    return frozenset(found | decoding(records.where(F.col("partition").isin(unknown))) if unknown else found)


def _low_watermark(reached: DataFrame, job: WindowJob) -> int | None:
    """The smallest progress of all partitions, minus the delay; null until each has some."""
    by_partition = {r.partition: r.base_max for r in reached.collect()}  # one row per topic partition
    return min(by_partition.values()) - job.delay_ms if by_partition and job.partitions <= by_partition.keys() else None


def window_step(batch: DataFrame, step: int, log: StepLog, job: WindowJob) -> None:
    """One micro-batch of a sensor stream: update state, emit closed windows, report rejects."""
    spark = batch.sparkSession
    configure(spark)
    if log.finished(spark, step):
        return
    classified = decode.classify_sensor_records(batch, require_timestamp=job.payload_time)
    # Rejected records have no payload time, so they move only the record-time watermark.
    event_ms = F.col("timestamp") if job.payload_time else F.unix_millis("record_time")
    classified = classified.withColumn("event_ms", event_ms).persist()
    before = log.state(spark, "partitions", step - 1, PARTITIONS_SCHEMA)
    timed, cached = _timed(classified, before, job), []
    if job.idle_ms is not None:
        timed, low, cached = _without_idle(classified, timed, step, log, job)
    kept = timed.where(~F.col("late")).select(*ROW_COLUMNS).persist()
    try:
        maxima = classified.where(F.col("event_ms").isNotNull()).groupBy("partition").agg(
            F.max("event_ms").alias("base_max"))
        reached = before.unionByName(maxima).groupBy("partition").agg(F.max("base_max").alias("base_max"))
        log.save_state(reached, "partitions", step)
        watermark = _low_watermark(log.state(spark, "partitions", step, PARTITIONS_SCHEMA), job)
        emitted = _low_watermark(before, job)
        if job.idle_ms is not None:
            rows = log.state(spark, "arrivals", step - 1, ARRIVALS_SCHEMA).take(1)
            watermark, emitted = low, rows[0].low if rows else None

        added, schema = kept, ROWS_SCHEMA
        if not job.keep_lists:
            schema = SUMS_SCHEMA
            added = kept.groupBy(*windows.WINDOW_KEY).agg(
                F.count(F.lit(1)).alias("count"),
                F.sum("temperature").alias("sum_temperature"),
                F.sum("humidity").alias("sum_humidity"),
            )
        # Windows that an earlier step emitted are still in what it had added before.
        earlier = log.added_state(spark, "windows", step - 1, schema)
        if emitted is not None:
            earlier = earlier.where(F.col("window_end") > F.timestamp_millis(F.lit(emitted)))
        open_rows = earlier.unionByName(added)
        closes = F.lit(False) if watermark is None else F.col("window_end") <= F.timestamp_millis(F.lit(watermark))
        log.save_state((open_rows if log.merges(step) else added).where(~closes), "windows", step, added=True)
        log.add(decode.rejections(classified), "rejects", step)
        closed = open_rows.where(closes)
        if not job.keep_lists:
            closed = closed.groupBy(*windows.WINDOW_KEY).agg(
                *[F.sum(c).alias(c) for c in ("count", "sum_temperature", "sum_humidity")])
        _emit(closed, step, log, job)
        log.finish(spark, step)
    finally:
        for frame in (kept, *cached, classified):
            frame.unpersist()


def _emit(closed: DataFrame, step: int, log: StepLog, job: WindowJob) -> None:
    """Summarize closed windows once and hand the summaries to every sink of the job."""
    if job.keep_lists:
        summaries = windows.summarize(closed, with_means=job.payload_time).withColumn("line", summary_text_line())
        if job.payload_time:
            summaries = summaries.withColumn("message", summary_json_message())
    else:
        summaries = closed.select(
            *windows.WINDOW_KEY, "count",
            (F.col("sum_temperature") / F.col("count")).alias("avgTemperatures"),
            (F.col("sum_humidity") / F.col("count")).alias("avgHumidity"),
        )
    summaries = summaries.persist()
    try:
        log.add(summaries, "summaries", step)
        if job.functions:
            log.add(windows.apply_window_function(closed, dict(job.functions)), "functions", step)
        if job.output_topic and job.keep_lists and job.payload_time:
            records = topic_records(summaries, job.output_topic)
            if job.bootstrap_servers:
                write_kafka(records, job.bootstrap_servers)
            else:
                log.add(records, "topic", step)
        if job.console and job.keep_lists:
            print_lines(summaries, "line")
        if job.hourly_lines:
            log.add_lines(summaries.select("line"), f"lines/{hour_bucket()}", step)
    finally:
        summaries.unpersist()


def start(
    stream: DataFrame,
    run_dir: str,
    job: WindowJob,
    step: Callable[[DataFrame, int, StepLog, WindowJob], None] = window_step,
    available_now: bool = True,
    processing_time: str = "10 seconds",
):
    """Start a sensor stream whose checkpoint, state and outputs live under ``run_dir``.

    With ``available_now`` the query processes what is available and stops;
    otherwise it runs with a ``processing_time`` trigger, which also sets how
    often state is committed.
    """
    log = StepLog(run_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, number: step(df, number, log, job))
        .option("checkpointLocation", f"{run_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summaries(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every summary the stream emitted, over all its steps and restarts."""
    return read_output(spark, run_dir, "summaries")


def read_lines(spark: SparkSession, run_dir: str) -> DataFrame:
    """Lines that finished steps of a file stream wrote, with their hour folder."""
    attempt = F.regexp_extract("folder", "([^/]+)$", 1)
    lines = read_hourly_text(spark, f"{run_dir}/lines", with_folder=True).withColumn("attempt", attempt)
    return lines.join(finished_steps(spark, run_dir).select("attempt"), "attempt", "left_semi").select("line", "bucket")
