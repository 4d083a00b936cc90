"""The topic-to-topic sensor job, in batch form.

Decode timestamped readings, take event time from the payload, watermark
each partition with zero delay after decoding, summarize every device over
10 s windows and emit the windows that have closed, as JSON messages for the
output topic and as text lines for the console.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.format import summary_json_message, summary_legacy_message as legacy_form
from eventide.functions.format import summary_text_line
from eventide.operators import decode, lateness, windows
from eventide.operators.records import deduplicate
from eventide.operators.watermark import DEFAULT_CHUNK_OFFSETS
from eventide.plans.common import SENSOR_TOPIC, TOPIC_JOB_WINDOW_MS, records
from eventide.plans.event_time import payload_time_readings, staged_records, topic_job_progress
from eventide.session import new_run_dir
from eventide.sinks.console import print_lines
from eventide.sinks.files import write_table
from eventide.sinks.topic import DEFAULT_OUTPUT_TOPIC, topic_records, write_kafka

SUMMARY_COLUMNS = [
    "deviceId", "window_start", "window_end", "count", "temperatureList", "humidityList",
    "avgTemperatures", "avgHumidity",
]


def emitted_summaries(source: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Summaries the topic job emits: closed windows of kept readings, with their message."""
    return closed_summaries(staged_records(source, True), chunk_offsets)


def closed_summaries(classified: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """As :func:`emitted_summaries`, from decoded records."""
    marked, final = topic_job_progress(classified, chunk_offsets=chunk_offsets)
    kept = lateness.closed_only(marked.where(~F.col("late")), final)
    return windows.summarize(kept).select(*SUMMARY_COLUMNS, summary_json_message().alias("message"))


def all_window_summaries(source: DataFrame) -> DataFrame:
    """Every 10 s window summary, with no watermark applied."""
    return windows.summarize(payload_time_readings(source, TOPIC_JOB_WINDOW_MS))


def run_topic_job(
    source: DataFrame,
    out_dir: str,
    output_topic: str = DEFAULT_OUTPUT_TOPIC,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Run the whole job over captured records and return the emitted summaries with message and line.

    Summaries are computed once, into ``out_dir/summaries``, and feed both
    sinks: messages go to the output topic, or to ``out_dir/topic`` where no
    broker is named, and lines are printed. Rejected records and their
    reasons are written to ``out_dir/rejects``.
    """
    spark = source.sparkSession
    classified = staged_records(source, True)
    write_table(decode.rejections(classified), f"{out_dir}/rejects")
    write_table(closed_summaries(classified).withColumn("line", summary_text_line()), f"{out_dir}/summaries")
    summaries = spark.read.parquet(f"{out_dir}/summaries")
    messages = topic_records(summaries, output_topic)
    if bootstrap_servers:
        write_kafka(messages, bootstrap_servers)
    else:
        write_table(messages, f"{out_dir}/topic")
    print_lines(summaries, "line")
    return summaries


def sensor_windows_topic_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic job over the sensor topic: its emitted summaries."""
    return run_topic_job(records(spark, tables_dir, SENSOR_TOPIC), new_run_dir(spark, "topic_job")).drop("line")


def sensor_windows_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic job with repeated deliveries dropped before windowing."""
    once = deduplicate(records(spark, tables_dir, SENSOR_TOPIC))
    return run_topic_job(once, new_run_dir(spark, "topic_job")).drop("line")


def summary_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10 s window summary encoded as one JSON message."""
    s = all_window_summaries(records(spark, tables_dir, SENSOR_TOPIC))
    return s.select("deviceId", "window_start", summary_json_message().alias("message"))


def summary_legacy_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10 s window summary in the original message form with List(...) values."""
    s = all_window_summaries(records(spark, tables_dir, SENSOR_TOPIC))
    return s.select("deviceId", "window_start", legacy_form().alias("message"))


def summary_console_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the topic job prints, without means."""
    summaries = run_topic_job(records(spark, tables_dir, SENSOR_TOPIC), new_run_dir(spark, "topic_job"))
    return summaries.select("deviceId", "window_start", "line")


def summary_topic_records(
    spark: SparkSession, tables_dir: str, output_topic: str = DEFAULT_OUTPUT_TOPIC
) -> DataFrame:
    """The records the topic job wrote to its output topic: key null, value the message bytes, topic."""
    out_dir = new_run_dir(spark, "topic_job")
    run_topic_job(records(spark, tables_dir, SENSOR_TOPIC), out_dir, output_topic)
    return spark.read.parquet(f"{out_dir}/topic")


def summary_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the two sinks of the topic job received for each emitted summary."""
    summaries = run_topic_job(records(spark, tables_dir, SENSOR_TOPIC), new_run_dir(spark, "topic_job"))
    return summaries.select("deviceId", "window_start", "message", "line")
