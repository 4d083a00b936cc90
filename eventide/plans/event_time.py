"""Event time, watermarks, windows and late data of the two sensor jobs.

The topic job takes event time from the payload timestamp and advances its
zero-delay watermark with decoded readings only. The file job takes event
time from the record timestamp and advances a 5 s watermark with every
record, rejected ones included, because it assigns the watermark before
decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import millis_to_timestamp
from eventide.operators import decode, lateness, windows
from eventide.operators.watermark import DEFAULT_CHUNK_OFFSETS
from eventide.plans.common import (
    FILE_JOB_DELAY_MS,
    FILE_JOB_WINDOW_MS,
    GATEWAY_TOPIC,
    SENSOR_TOPIC,
    TOPIC_JOB_DELAY_MS,
    TOPIC_JOB_WINDOW_MS,
    ms_to_ts,
    records,
)
from eventide.session import new_run_dir, stage
from eventide.sinks.files import write_table

# ---------------------------------------------------------------------------
# Job rules as DataFrame functions


def payload_time_readings(source: DataFrame, window_ms: int = TOPIC_JOB_WINDOW_MS) -> DataFrame:
    """Timestamped readings with event_ms, event_time and their window."""
    return with_payload_windows(decode.timestamped_readings(source), window_ms)


def with_payload_windows(readings: DataFrame, window_ms: int) -> DataFrame:
    """Add event_ms and event_time from the payload timestamp, and their window."""
    r = readings.withColumn("event_ms", F.col("timestamp"))
    r = r.withColumn("event_time", F.timestamp_millis("event_ms"))
    return windows.assign_windows(r, "event_ms", window_ms)


def record_time_readings(source: DataFrame, window_ms: int = FILE_JOB_WINDOW_MS) -> DataFrame:
    """Untimestamped readings with event time from the record, and their window."""
    r = decode.untimestamped_readings(source).withColumns(
        {"event_ms": F.unix_millis("record_time"), "event_time": F.col("record_time")}
    )
    return windows.assign_windows(r, "event_ms", window_ms)


def staged_records(source: DataFrame, require_timestamp: bool) -> DataFrame:
    """Every record decoded once, accepted or rejected, in a written table that a job's parts share."""
    return stage(decode.classify_sensor_records(source, require_timestamp), "decoded_records")


def topic_job_frames(source: DataFrame, **rules) -> tuple[DataFrame, Column]:
    """(accepted readings with watermark_ms and late, final watermark) of the topic job."""
    return topic_job_progress(staged_records(source, True), **rules)


def topic_job_progress(
    classified: DataFrame,
    window_ms: int = TOPIC_JOB_WINDOW_MS,
    delay_ms: int = TOPIC_JOB_DELAY_MS,
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> tuple[DataFrame, Column]:
    """As :func:`topic_job_frames`, from decoded records.

    The watermark is taken over accepted readings only, so rejects never move it.
    """
    r = with_payload_windows(decode.readings(classified), window_ms)
    final = lateness.final_watermark_ms(r, "event_ms", delay_ms)
    marked = lateness.with_watermark_ms(r, "event_ms", delay_ms, chunk_offsets=chunk_offsets)
    return marked.withColumn("late", lateness.is_late()), final


def topic_job_marked(source: DataFrame, **kwargs) -> DataFrame:
    """Accepted readings with watermark_ms and late, under the topic job's rules."""
    return topic_job_frames(source, **kwargs)[0]


def file_job_frames(source: DataFrame, **rules) -> tuple[DataFrame, Column]:
    """(accepted readings with watermark_ms and late, final watermark) of the file job."""
    return file_job_progress(staged_records(source, False), **rules)


def file_job_progress(
    classified: DataFrame,
    window_ms: int = FILE_JOB_WINDOW_MS,
    delay_ms: int = FILE_JOB_DELAY_MS,
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> tuple[DataFrame, Column]:
    """As :func:`file_job_frames`, from decoded records.

    The watermark is taken over every record before decoding, so tombstones,
    invalid and rejected payloads move it too.
    """
    timed = classified.drop("payload").withColumn("event_ms", F.unix_millis("record_time"))
    final = lateness.final_watermark_ms(timed, "event_ms", delay_ms)
    marked = lateness.with_watermark_ms(timed, "event_ms", delay_ms, chunk_offsets=chunk_offsets)
    r = marked.where(F.col("reason").isNull()).drop("reason")
    r = r.withColumn("event_time", F.col("record_time"))
    r = windows.assign_windows(r, "event_ms", window_ms)
    return r.withColumn("late", lateness.is_late()), final


def file_job_marked(source: DataFrame, **kwargs) -> DataFrame:
    """Accepted readings with watermark_ms and late, under the file job's rules."""
    return file_job_frames(source, **kwargs)[0]


def topic_job_final_watermark(source: DataFrame, delay_ms: int = TOPIC_JOB_DELAY_MS) -> Column:
    """Scalar final watermark of the topic job: over partitions with accepted readings."""
    return lateness.final_watermark_ms(payload_time_readings(source), "event_ms", delay_ms)


def file_job_final_watermark(source: DataFrame, delay_ms: int = FILE_JOB_DELAY_MS) -> Column:
    """Scalar final watermark of the file job: over all records of every partition."""
    with_ms = source.select("partition", F.unix_millis("timestamp").alias("event_ms"))
    return lateness.final_watermark_ms(with_ms, "event_ms", delay_ms)


# ---------------------------------------------------------------------------
# Queries


def event_time_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gateway record's own timestamp as its event time."""
    return records(spark, tables_dir, GATEWAY_TOPIC).select(
        "partition", "offset", F.col("timestamp").alias("event_time"),
        F.unix_millis("timestamp").alias("event_ms"),
    )


def event_time_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time from the payload timestamp, falling back to the record time."""
    c = decode.classify_sensor_records(
        records(spark, tables_dir, GATEWAY_TOPIC), require_timestamp=False, keep_payload_timestamp=True
    ).where(F.col("reason").isNull())
    payload_ts = millis_to_timestamp("payload_ms")
    return c.select(
        "partition",
        "offset",
        "deviceId",
        "payload_ms",
        F.coalesce(payload_ts, F.col("record_time")).alias("event_time"),
        F.when(payload_ts.isNotNull(), F.lit("payload")).otherwise(F.lit("record")).alias("source"),
    )


def watermark_bounded(spark: SparkSession, tables_dir: str, delay_ms: int = FILE_JOB_DELAY_MS) -> DataFrame:
    """Record-time watermark of every gateway record, advanced by all records."""
    src = records(spark, tables_dir, GATEWAY_TOPIC).select(
        "partition", "offset", F.col("timestamp").alias("event_time"),
        F.unix_millis("timestamp").alias("event_ms"),
    )
    marked = lateness.with_watermark_ms(src, "event_ms", delay_ms)
    return marked.select("partition", "offset", "event_time", ms_to_ts("watermark_ms").alias("watermark"))


def watermark_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-delay payload-time watermark of every accepted sensor reading."""
    marked = topic_job_marked(records(spark, tables_dir, SENSOR_TOPIC))
    return marked.select("partition", "offset", "deviceId", "event_time", ms_to_ts("watermark_ms").alias("watermark"))


def window_assignment(spark: SparkSession, tables_dir: str, size_ms: int = TOPIC_JOB_WINDOW_MS) -> DataFrame:
    """Each accepted sensor reading with its epoch-aligned tumbling window."""
    r = payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC), size_ms)
    return r.select("partition", "offset", "deviceId", "event_time", "window_start", "window_end")


def out_of_order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings behind the largest event time their partition already showed."""
    marked = topic_job_marked(records(spark, tables_dir, SENSOR_TOPIC))
    return marked.where(F.col("event_ms") < F.col("watermark_ms")).select(
        "partition", "offset", "deviceId", "event_time",
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
    )


def _late_rows(marked: DataFrame) -> DataFrame:
    return marked.where("late").select(
        "partition", "offset", "deviceId", "event_time", "window_start", ms_to_ts("watermark_ms").alias("watermark")
    )


def late_readings_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the topic job drops as late, written to their own table."""
    late = _late_rows(topic_job_marked(records(spark, tables_dir, SENSOR_TOPIC)))
    path = new_run_dir(spark, "late_readings_topic")
    write_table(late, path)
    return spark.read.parquet(path)


def late_readings_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the file job drops as late, written to their own table."""
    late = _late_rows(file_job_marked(records(spark, tables_dir, GATEWAY_TOPIC)))
    path = new_run_dir(spark, "late_readings_files")
    write_table(late, path)
    return spark.read.parquet(path)


def closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-job windows with kept rows, closed or pending at the end of input."""
    marked, final = topic_job_frames(records(spark, tables_dir, SENSOR_TOPIC))
    return lateness.window_status(marked.where(~F.col("late")), final)


def closed_windows_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-job windows with kept rows, closed or pending at the end of input."""
    marked, final = file_job_frames(records(spark, tables_dir, GATEWAY_TOPIC))
    return lateness.window_status(marked.where(~F.col("late")), final)


def lateness_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: accepted, out-of-order, late and kept readings of the topic job."""
    return lateness.lateness_per_key(topic_job_marked(records(spark, tables_dir, SENSOR_TOPIC)))


def window_counts(spark: SparkSession, tables_dir: str, size_ms: int = TOPIC_JOB_WINDOW_MS) -> DataFrame:
    """Readings per device and 10 s payload-time window, no lateness."""
    return windows.window_counts(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC), size_ms))


def window_value_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and humidity lists per device and 10 s window, last arrival first."""
    s = windows.summarize(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)), with_means=False)
    return s.select("deviceId", "window_start", "window_end", "temperatureList", "humidityList")


def window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and unrounded means per device and 10 s window, no lateness."""
    return windows.window_means(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)))


def window_summary_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full 10 s payload-time summary per device: count, lists, means; every window."""
    return windows.summarize(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)))


def window_summary_20s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 s record-time summary per device of untimestamped readings: count and lists."""
    return windows.summarize(record_time_readings(records(spark, tables_dir, GATEWAY_TOPIC)), with_means=False)


def device_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of each 10 s device window, last arrival first."""
    return windows.window_rows(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)))


def temperature_spread(rows: Column) -> Column:
    """Largest minus smallest temperature of a window's rows."""
    temps = F.transform(rows, lambda r: r["temperature"])
    return F.array_max(temps) - F.array_min(temps)


def latest_reading(rows: Column) -> Column:
    """The window's last-arriving row (first element of the ordered rows)."""
    return F.element_at(rows, 1)


def humidity_trend(rows: Column) -> Column:
    """Last-arriving humidity minus first-arriving humidity."""
    return F.element_at(rows, 1)["humidity"] - F.element_at(rows, -1)["humidity"]


SAMPLE_FUNCTIONS = {
    "temperature_spread": temperature_spread,
    "humidity_trend": humidity_trend,
    "latest_reading": latest_reading,
}


def window_function_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-style window functions over each device window's ordered rows.

    Shows the extension point with three functions: the temperature spread,
    the humidity trend from first to last arrival, and the latest reading.
    """
    return windows.apply_window_function(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)), SAMPLE_FUNCTIONS)
