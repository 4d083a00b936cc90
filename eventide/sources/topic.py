"""Topic records: the schema every source yields, and readers for it.

A topic is read as records of ``key, value, topic, partition, offset,
timestamp, timestampType``, the schema of Spark's Kafka source. Tables holding
that schema stand in for a topic, in batch or as a stream, so the same
transforms run on a live topic and on captured records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.json import parse_json_bytes, top_level_type
from eventide.functions.text import utf8_text
from eventide.session import configure

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def as_records(df: DataFrame) -> DataFrame:
    """Project any frame with the record columns onto the record schema, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read captured topic records (Parquet) in batch."""
    return as_records(spark.read.schema(RECORD_SCHEMA).parquet(path))


def read_records_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read captured topic records as a stream.

    ``path`` is a folder that receives record files, or one Parquet file; files
    are taken in modification order, ``max_files_per_trigger`` per step.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet"):
        # A single file is read through a glob that matches only its own name.
        folder = path.rstrip("/").rsplit("/", 1)[0]
        reader = reader.option("basePath", folder)
        path = path.rstrip("/")[:-1] + "[t]"
    return as_records(reader.parquet(path))


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    consumer_settings: Mapping[str, str] | None = None,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Consumer settings are passed through with the ``kafka.`` prefix. The group
    id names the consumer group; Spark tracks its own offsets in the query
    checkpoint and starts from ``starting_offsets`` on a first run. A query stops
    when the broker has lost records it has not read, unless told otherwise.
    """
    if not topic:
        raise ValueError("an input topic is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    for k, v in (consumer_settings or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    return opts


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a live topic as a stream of records (needs the Kafka connector on the classpath)."""
    return as_records(spark.readStream.format("kafka").options(**options).load())


def text_lines(records: DataFrame) -> DataFrame:
    """One decoded line per record, repeated copies kept; a tombstone gives a null line.

    Columns: partition, offset, record_time, line. Invalid UTF-8 becomes U+FFFD;
    nothing else changes.
    """
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        utf8_text("value").alias("line"),
    )


def json_messages(records: DataFrame) -> DataFrame:
    """Classify key and value of every record as JSON; parsing never fails.

    Columns: partition, offset, record_time, value_text, value_type, key_type.
    The type is null for a null or invalid payload.
    """
    configure(records.sparkSession)
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        utf8_text("value").alias("value_text"),
        top_level_type(parse_json_bytes("value"), F.col("value").cast("string")).alias("value_type"),
        top_level_type(parse_json_bytes("key"), F.col("key").cast("string")).alias("key_type"),
    )
