"""Reading, validating and decoding topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import decode, records as rec
from eventide.operators.fields import field_inventory
from eventide.plans.common import GATEWAY_TOPIC, SENSOR_TOPIC, TEXT_TOPIC, records
from eventide.session import new_run_dir, stage
from eventide.sinks.files import write_table
from eventide.sources.topic import json_messages as classify_json
from eventide.sources.topic import text_lines


def text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic as lines: partition, offset, record_time, line."""
    return text_lines(records(spark, tables_dir, TEXT_TOPIC))


def json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every sensor record classified as JSON."""
    return classify_json(records(spark, tables_dir, SENSOR_TOPIC))


def readings_timestamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the sensor topic; the payload must carry a timestamp."""
    return decode.timestamped_readings(records(spark, tables_dir, SENSOR_TOPIC)).drop("record_time")


def readings_untimestamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the gateway topic; the reading's timestamp is always null."""
    return decode.untimestamped_readings(records(spark, tables_dir, GATEWAY_TOPIC))


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def readings_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor records the timestamped decoder rejects, written to their own table."""
    classified = decode.classify_sensor_records(records(spark, tables_dir, SENSOR_TOPIC), True)
    return _write_and_read(spark, decode.rejections(classified), "readings_rejected")


def readings_rejected_untimestamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway records the untimestamped decoder rejects, written to their own table."""
    classified = decode.classify_sensor_records(records(spark, tables_dir, GATEWAY_TOPIC), False)
    return _write_and_read(spark, decode.rejections(classified), "readings_rejected_untimestamped")


def readings_coerced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient field extraction from every JSON-object sensor payload."""
    return decode.coerced_fields(records(spark, tables_dir, SENSOR_TOPIC))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct records per decoding outcome of the sensor topic."""
    classified = decode.classify_sensor_records(records(spark, tables_dir, SENSOR_TOPIC), True)
    return decode.outcome_counts(classified)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor records read more than once, with their number of copies."""
    return rec.redelivered(records(spark, tables_dir, SENSOR_TOPIC))


def dedup_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor topic with one row per record, written as a table."""
    return _write_and_read(spark, rec.deduplicate(records(spark, tables_dir, SENSOR_TOPIC)), "dedup_records")


def text_records_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records without a usable line, written to their own table."""
    return _write_and_read(spark, rec.invalid_text_records(records(spark, tables_dir, TEXT_TOPIC)), "text_invalid")


def ingest_sensor_topic(spark: SparkSession, source: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write accepted readings (with event_time) and quarantined rejects under ``out_dir``.

    Every record is decoded once, into a staged table; the two written tables
    split it by whether a record was rejected. Returns their paths after checking
    that together they hold as many rows as the input.
    """
    classified = stage(decode.classify_sensor_records(source, True), "decoded_records")
    readings_path, quarantine_path = f"{out_dir}/readings", f"{out_dir}/quarantine"
    write_table(decode.with_payload_event_time(decode.readings(classified)).drop("record_time"), readings_path)
    write_table(decode.rejections(classified), quarantine_path)
    # Counts of stored tables come from file footers.
    accepted, rejected = (spark.read.parquet(path).count() for path in (readings_path, quarantine_path))
    total = source.count()
    if accepted + rejected != total:
        raise RuntimeError(f"ingest lost records: {accepted} readings + {rejected} rejects != {total} input rows")
    return readings_path, quarantine_path


def sensor_readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the sensor topic into a readings table and a quarantine table; return the readings."""
    readings_path, _ = ingest_sensor_topic(
        spark, records(spark, tables_dir, SENSOR_TOPIC), new_run_dir(spark, "sensor_ingest")
    )
    return spark.read.parquet(readings_path)


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON fields devices really send on both sensor topics, with type and time of use, to notice new firmware."""
    return field_inventory(records(spark, tables_dir, SENSOR_TOPIC).unionByName(records(spark, tables_dir, GATEWAY_TOPIC)))
