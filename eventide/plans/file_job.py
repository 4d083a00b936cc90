"""The sensor job that writes summary lines into hourly folders, in batch form.

Decode untimestamped gateway readings, take event time from the record,
watermark each partition with a 5 s delay before decoding (so every record
advances it), summarize every device over 20 s windows and write the text
line of each closed window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.format import summary_text_line
from eventide.operators import decode, lateness, windows
from eventide.plans.common import GATEWAY_TOPIC, records
from eventide.plans.event_time import file_job_progress, record_time_readings, staged_records
from eventide.session import new_run_dir
from eventide.sinks.files import read_hourly_text, write_hourly_text, write_table

FILE_SUMMARY_COLUMNS = ["deviceId", "window_start", "window_end", "count", "temperatureList", "humidityList"]


def closed_summaries(classified: DataFrame) -> DataFrame:
    """Closed 20 s windows of kept readings with their text line, from decoded records."""
    marked, final = file_job_progress(classified)
    kept = lateness.closed_only(marked.where(~F.col("late")), final)
    return windows.summarize(kept, with_means=False).select(*FILE_SUMMARY_COLUMNS, summary_text_line().alias("line"))


def all_text_lines(source: DataFrame) -> DataFrame:
    """Text line of every 20 s record-time window summary, no watermark."""
    s = windows.summarize(record_time_readings(source), with_means=False)
    return s.select("deviceId", "window_start", summary_text_line().alias("line"))


def run_file_job(source: DataFrame, out_dir: str) -> DataFrame:
    """Run the whole job over captured records and return the closed summaries.

    They are computed once, into ``out_dir/summaries``; their lines go to hourly
    folders in ``out_dir/lines``, rejected records and their reasons to ``out_dir/rejects``.
    """
    classified = staged_records(source, False)
    write_table(decode.rejections(classified), f"{out_dir}/rejects")
    write_table(closed_summaries(classified), f"{out_dir}/summaries")
    summaries = source.sparkSession.read.parquet(f"{out_dir}/summaries")
    write_hourly_text(summaries.select("line"), f"{out_dir}/lines")
    return summaries


def sensor_windows_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file job over the gateway topic: its closed summaries."""
    return run_file_job(records(spark, tables_dir, GATEWAY_TOPIC), new_run_dir(spark, "sensor_files"))


def summary_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text line of every 20 s window summary of the gateway topic."""
    return all_text_lines(records(spark, tables_dir, GATEWAY_TOPIC))


def file_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every summary line into hourly folders and read back what was committed."""
    out_dir = new_run_dir(spark, "file_sink_roundtrip")
    write_hourly_text(all_text_lines(records(spark, tables_dir, GATEWAY_TOPIC)), out_dir)
    return read_hourly_text(spark, out_dir)
