"""What single devices did over time: sessions, smoothed values, silences, and both sensor topics side by side."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import quantiles, windows
from eventide.operators.asof import latest_at
from eventide.operators.outliers import outliers
from eventide.plans.common import GATEWAY_TOPIC, SENSOR_TOPIC, records
from eventide.plans.event_time import payload_time_readings, record_time_readings
from eventide.session import stage


def moved_readings(temperature: float = 1.0, humidity: float = 5.0) -> windows.RowFunction:
    """Window function that keeps the first reading, and each that moved by more than this from the one kept last."""
    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            places = []
            values = zip(batch.column("temperature").to_pylist(), batch.column("humidity").to_pylist())
            for place, (t, h) in enumerate(values):
                if kept is None or abs(t - kept[0]) > temperature or abs(h - kept[1]) > humidity:
                    kept = t, h
                    places.append(place)
            yield batch.take(pa.array(places, pa.int32()))
    return moved


def readings_thinned(spark: SparkSession, tables_dir: str, temperature: float = 1.0, humidity: float = 5.0) -> DataFrame:
    """Sensor readings for long-term storage: per device and hour, only those that moved noticeably."""
    readings = payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC), quantiles.HOUR_MS).select(
        "partition", "offset", "deviceId", "event_time", "temperature", "humidity", "window_start", "window_end")
    thin = moved_readings(temperature, humidity)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select(range(6)) for batch in thin(batches))

    return windows.apply_to_window_rows(
        readings, columns,
        "partition int, offset long, deviceId long, event_time timestamp, temperature double, humidity double")


def device_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Stretches in which a device sent without a pause of a minute, each summarized as a whole."""
    return windows.sessions(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)), gap_ms)


def sliding_means(spark: SparkSession, tables_dir: str, size_ms: int = 300_000, step_ms: int = 10_000) -> DataFrame:
    """Smoothed values per device: means over the last five minutes, renewed every ten seconds."""
    return windows.sliding_means(payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)), size_ms, step_ms)


def gateway_reading_at_sensor_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor reading with what the gateway had last measured for the same device at that moment."""
    sensor = payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)).select(
        "partition", "offset", "deviceId", "event_ms", "event_time", "temperature", "humidity")
    gateway = record_time_readings(records(spark, tables_dir, GATEWAY_TOPIC))
    found = latest_at(sensor, gateway, "deviceId", "event_ms", ["partition", "offset"],
                      ["event_time", "temperature", "humidity"])
    return found.select(
        "partition", "offset", "deviceId", "event_time", "temperature", "humidity",
        F.col("latest.event_time").alias("gateway_time"), F.col("latest.temperature").alias("gateway_temperature"),
        F.col("latest.humidity").alias("gateway_humidity"))


def temperature_day_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature quantiles per device from the start of each day to every hour, from stored hourly summaries."""
    readings = payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC))
    summaries = stage(quantiles.hourly_summaries(readings), "temperature_summaries")
    return quantiles.day_to_date(summaries, 0.05, 0.5, 0.95)


def temperature_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Readings with a temperature far outside what their device usually reports: faults that would spoil means."""
    readings = payload_time_readings(records(spark, tables_dir, SENSOR_TOPIC)).select(
        "partition", "offset", "deviceId", "event_time", "temperature")
    found = outliers(stage(readings, "temperatures"), "deviceId", "temperature", factor, bucket=0.01)
    return found.select("partition", "offset", "deviceId", "event_time", "temperature", "median", "spread")
