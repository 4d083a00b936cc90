"""Record identity under at-least-once delivery, and validation of text records.

A record is identified by (topic, partition, offset); copies of one record
are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import is_valid_utf8

RECORD_ID = ("topic", "partition", "offset")


def redelivered(records: DataFrame) -> DataFrame:
    """Records that occur in more than one row, with their number of copies."""
    return (
        records.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Exactly one row per (topic, partition, offset), all columns as stored."""
    return records.dropDuplicates(list(RECORD_ID))


def invalid_text_records(records: DataFrame) -> DataFrame:
    """Records with no usable line: a null value ('tombstone') or invalid UTF-8 ('invalid_utf8')."""
    reason = F.when(F.col("value").isNull(), F.lit("tombstone")).when(
        ~is_valid_utf8("value"), F.lit("invalid_utf8")
    )
    return (
        records.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("record_time"),
            "reason",
            F.octet_length("value").cast("int").alias("raw_length"),
        )
    )
