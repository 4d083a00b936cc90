"""Output topic records: keyless UTF-8 string messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_OUTPUT_TOPIC = "sensor-summaries"


def topic_records(messages: DataFrame, topic: str = DEFAULT_OUTPUT_TOPIC, column: str = "message") -> DataFrame:
    """One output record per message: key null, value the UTF-8 bytes, topic."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(column), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to Kafka in batch (needs the Kafka connector); delivery is at least once."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
