"""Streaming jobs over captured topic records, run until the available input is done.

Each function reads ``source`` (a folder that receives record files, or one
Parquet file) as a stream, runs the job with its checkpoint and outputs under
a fresh folder of the durable root, and returns what the job wrote.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.common import GATEWAY_TOPIC, SENSOR_TOPIC, TEXT_TOPIC
from eventide.plans.event_time import SAMPLE_FUNCTIONS
from eventide.session import configure, new_run_dir, table_path
from eventide.sources.topic import kafka_options, read_kafka_stream, read_records, read_records_stream
from eventide.streaming import archive, pairs, sensor_windows, silences, words
from eventide.streaming.state import read_output

SUMMARY_COLUMNS = [
    "deviceId", "window_start", "window_end", "count", "temperatureList", "humidityList",
    "avgTemperatures", "avgHumidity", "message",
]


def run_sensor_stream(
    spark: SparkSession, source: str, job: sensor_windows.WindowJob, run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run a sensor stream over ``source`` to the end of its input; returns the run folder."""
    configure(spark)
    run_dir = run_dir or new_run_dir(spark, "sensor_stream")
    if not job.partitions:
        job = replace(job, partitions=sensor_windows.watermark_partitions(read_records(spark, source), job))
    query = sensor_windows.start(read_records_stream(spark, source, max_files_per_trigger), run_dir, job)
    query.awaitTermination()
    return run_dir


def start_topic_to_topic(
    spark: SparkSession, bootstrap_servers: str, group_id: str, input_topic: str, output_topic: str,
    run_dir: str, partitions: Iterable[int],
):
    """Start the topic job on a live topic: messages to ``output_topic``, lines printed, state saved every 10 s.

    ``partitions`` are those of the input topic; no window closes before each has delivered a reading.
    """
    job = replace(sensor_windows.TOPIC_JOB, output_topic=output_topic, bootstrap_servers=bootstrap_servers,
                  console=True, partitions=frozenset(partitions))
    source = read_kafka_stream(spark, kafka_options(bootstrap_servers, input_topic, group_id))
    return sensor_windows.start(source, run_dir, job, available_now=False)


def start_topic_to_files(
    spark: SparkSession, bootstrap_servers: str, input_topic: str, run_dir: str, partitions: Iterable[int],
    consumer_settings: Mapping[str, str] | None = None,
):
    """Start the file job on a live topic; other settings go to its consumer."""
    job = replace(sensor_windows.FILE_JOB, partitions=frozenset(partitions))
    options = kafka_options(bootstrap_servers, input_topic, consumer_settings=consumer_settings)
    return sensor_windows.start(read_kafka_stream(spark, options), run_dir, job, available_now=False)


def topic_stream_summaries(spark: SparkSession, run_dir: str) -> DataFrame:
    """Summary rows a topic stream emitted over all its runs, each once."""
    return sensor_windows.read_summaries(spark, run_dir).select(*SUMMARY_COLUMNS)


def constant_state_means(spark: SparkSession, run_dir: str) -> DataFrame:
    return sensor_windows.read_summaries(spark, run_dir).select(
        "deviceId", "window_start", "window_end", "count", "avgTemperatures", "avgHumidity"
    )


def window_means_constant_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic stream keeping only counts and sums per open window; count and means per emitted window."""
    run_dir = run_sensor_stream(
        spark, table_path(tables_dir, SENSOR_TOPIC), sensor_windows.TOPIC_JOB_CONSTANT_STATE
    )
    return constant_state_means(spark, run_dir)


def sensor_windows_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic job as a stream: emitted summaries with their messages."""
    run_dir = run_sensor_stream(spark, table_path(tables_dir, SENSOR_TOPIC), sensor_windows.TOPIC_JOB)
    return topic_stream_summaries(spark, run_dir)


def sensor_windows_idle_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic job as a stream in which partitions silent for over a minute hold no window back."""
    run_dir = run_sensor_stream(spark, table_path(tables_dir, SENSOR_TOPIC), sensor_windows.TOPIC_JOB_SKIPPING_IDLE)
    return topic_stream_summaries(spark, run_dir).drop("message")


def window_function_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three sample window functions applied to every window the topic stream closes."""
    job = replace(sensor_windows.TOPIC_JOB, functions=SAMPLE_FUNCTIONS)
    run_dir = run_sensor_stream(spark, table_path(tables_dir, SENSOR_TOPIC), job)
    return read_output(spark, run_dir, "functions").drop("step")


def sensor_windows_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file job as a stream: lines in the committed hourly files."""
    run_dir = run_sensor_stream(spark, table_path(tables_dir, GATEWAY_TOPIC), sensor_windows.FILE_JOB)
    return sensor_windows.read_lines(spark, run_dir)


def run_silence_stream(spark: SparkSession, source: str, run_dir: str | None = None, timeout_ms: int = 300_000,
                       max_files_per_trigger: int | None = None) -> str:
    """Watch ``source`` for silent devices to the end of its input; returns the run folder."""
    configure(spark)
    run_dir = run_dir or new_run_dir(spark, "silent_devices")
    silences.start(read_records_stream(spark, source, max_files_per_trigger), run_dir, timeout_ms).awaitTermination()
    return run_dir


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of more than five minutes of a sensor device, as reported at the end of the stream."""
    return silences.read_silences(spark, run_silence_stream(spark, table_path(tables_dir, SENSOR_TOPIC)))


def run_archive_stream(spark: SparkSession, sources: Iterable[str], run_dir: str | None = None) -> str:
    """Archive the records of all ``sources`` to the end of their input; returns the run folder."""
    configure(spark)
    run_dir = run_dir or new_run_dir(spark, "topic_archive")
    stream = reduce(DataFrame.unionByName, [read_records_stream(spark, source) for source in sources])
    archive.start(stream, run_dir).awaitTermination()
    return run_dir


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of all three topics: every record once, as stored, with its hour."""
    sources = [table_path(tables_dir, name) for name in (SENSOR_TOPIC, GATEWAY_TOPIC, TEXT_TOPIC)]
    return archive.read_archive(spark, run_archive_stream(spark, sources))


def run_pair_stream(spark: SparkSession, sensor: str, gateway: str, partitions: Mapping[str, Iterable[int]],
                    run_dir: str | None = None, distance_ms: int = 1000, delay_ms: int = 1_800_000) -> str:
    """Match the records of both folders to the end of their input; returns the run folder."""
    configure(spark)
    run_dir = run_dir or new_run_dir(spark, "sensor_gateway_pairs")
    pairs.start(read_records_stream(spark, sensor), read_records_stream(spark, gateway), run_dir, distance_ms, delay_ms,
                partitions).awaitTermination()
    return run_dir


def sensor_gateway_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor and gateway readings of one device measured within a second of each other, matched as streams."""
    sources = {pairs.SENSOR: table_path(tables_dir, SENSOR_TOPIC), pairs.GATEWAY: table_path(tables_dir, GATEWAY_TOPIC)}
    partitions = {side: [r.partition for r in read_records(spark, source).select("partition").distinct().collect()]
                  for side, source in sources.items()}
    return pairs.read_pairs(spark, run_pair_stream(spark, *sources.values(), partitions))


def run_word_stream(
    spark: SparkSession, source: str, kind: str, run_dir: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Run a word stream ('running', 'totals' or 'upsert') to the end of its input."""
    configure(spark)
    run_dir = run_dir or new_run_dir(spark, f"word_{kind}")
    stream = read_records_stream(spark, source, max_files_per_trigger)
    if kind == "running":
        query = words.start_running_counts(stream, run_dir)
    else:
        query = words.start_totals(stream, run_dir, upsert=(kind == "upsert"))
    query.awaitTermination()
    return run_dir


def running_word_count_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-token running totals of the text topic read as a stream."""
    run_dir = run_word_stream(spark, table_path(tables_dir, TEXT_TOPIC), "running")
    return words.read_running(spark, run_dir).drop("line")


def word_count_streaming_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest streamed total of every word."""
    return words.read_latest_totals(spark, run_word_stream(spark, table_path(tables_dir, TEXT_TOPIC), "totals"))


def word_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals table after merging every step's changed totals by word."""
    return words.read_merged_totals(spark, run_word_stream(spark, table_path(tables_dir, TEXT_TOPIC), "upsert"))
