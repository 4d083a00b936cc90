"""Shared readers and job presets of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure, table_path
from eventide.sources.topic import read_records

SENSOR_TOPIC = "sensor_records"
GATEWAY_TOPIC = "gateway_records"
TEXT_TOPIC = "text_records"
COMMITS = "consumer_offsets"

# Presets of the two sensor jobs.
TOPIC_JOB_WINDOW_MS = 10_000
TOPIC_JOB_DELAY_MS = 0
FILE_JOB_WINDOW_MS = 20_000
FILE_JOB_DELAY_MS = 5_000


def records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_records(spark, table_path(tables_dir, name))


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, COMMITS))


def ms_to_ts(col: str) -> F.Column:
    return F.timestamp_millis(F.col(col))
