"""A long-running archive that holds every record once, however often and however late it was delivered again.

Which records are there already is known from ranges of offsets, one for each
unbroken stretch of a topic partition, so what the stream remembers does
not grow with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.records import RECORD_ID, deduplicate
from eventide.session import configure
from eventide.streaming.state import StepLog, finished_steps

RANGES = "topic string, partition int, low bigint, high bigint"
# Offsets are joined to ranges in chunks first, so that a partition is not one task's work.
CHUNK_OFFSETS = 1 << 20
ARCHIVE = ("topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
           "timestampType int, hour string, attempt string")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of offsets (``low`` to ``high``, both included) that overlap or touch."""
    return _joined(_joined(ranges, [F.floor(F.col("low") / CHUNK_OFFSETS)]), [])


def _joined(ranges: DataFrame, chunk: list) -> DataFrame:
    by_start = Window.partitionBy("topic", "partition", *chunk).orderBy("low", "high")
    before = F.max("high").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("low") > before + 1), 1).otherwise(0)
    numbered = ranges.select(*ranges.columns, starts.alias("starts"), *[c.alias("chunk") for c in chunk])
    by_number = Window.partitionBy("topic", "partition", *["chunk" for _ in chunk]).orderBy("low", "high").rowsBetween(
        Window.unboundedPreceding, 0)
    return numbered.withColumn("number", F.sum("starts").over(by_number)).groupBy(
        "topic", "partition", *["chunk" for _ in chunk], "number").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).select("topic", "partition", "low", "high")


def archive_step(log: StepLog):
    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        if log.finished(spark, number):
            return
        known = log.state(spark, "ranges", number - 1, RANGES)
        same = [F.col(f"new.{c}") == F.col(f"old.{c}") for c in ("topic", "partition")]
        new = batch.alias("new").join(
            known.alias("old"), [*same, F.col("new.offset").between(F.col("old.low"), F.col("old.high"))], "left_anti")
        hour = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast(
            "timestamp_ntz")), "yyyy-MM-dd--HH")
        log.add_folders(deduplicate(new).withColumn("hour", hour), "archive", number, ["topic", "hour"])
        offsets = batch.select("topic", "partition", F.col("offset").alias("low"), F.col("offset").alias("high"))
        log.save_state(merged_ranges(known.unionByName(offsets.distinct())), "ranges", number)
        log.finish(spark, number)
    return step


def start(stream: DataFrame, run_dir: str, available_now: bool = True):
    """Archive a stream of topic records under ``run_dir/archive``, in folders by topic and UTC hour."""
    writer = stream.writeStream.foreachBatch(archive_step(StepLog(run_dir))).option(
        "checkpointLocation", f"{run_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_archive(spark: SparkSession, run_dir: str) -> DataFrame:
    """The archived records with their ``hour``; what a step left behind when it was cut off does not show."""
    rows = spark.read.schema(ARCHIVE).parquet(f"{run_dir}/archive")
    return rows.join(finished_steps(spark, run_dir).select("attempt"), "attempt", "left_semi").select(
        *RECORD_ID, "key", "value", "timestamp", "timestampType", "hour")
