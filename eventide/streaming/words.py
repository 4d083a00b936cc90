"""Streaming word count: running totals per token, and current totals per word.

Per-token running totals need each word's count so far. Each step counts its
own tokens as the batch job does, in chunks of offsets so that a frequent word
spreads over many tasks, and adds the word's total from earlier steps.

Current totals are Spark's own streaming aggregation in update mode; a sink
writes each step's changed totals, either as an append log or merged into a
totals table by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.format import word_count_line
from eventide.operators.words import running_counts, tokens, totals
from eventide.streaming.state import StepLog, disk_backed_state, finished_steps, log_changes, read_output

TOTALS_SCHEMA = "word string, count bigint"


def _continue_running(run_dir: str):
    log = StepLog(run_dir)

    def step(records: DataFrame, number: int) -> None:
        spark = records.sparkSession
        if log.finished(spark, number):
            return
        before = log.added_state(spark, "words", number - 1, TOTALS_SCHEMA)
        so_far = before.groupBy("word").agg(F.sum("count").alias("so_far"))
        counted = running_counts(records).join(so_far, "word", "left").withColumn(
            "count", F.col("count") + F.coalesce("so_far", F.lit(0)))
        log.add(counted.select("partition", "offset", "position", "word", "count",
                               word_count_line("word", "count").alias("line")), "running", number)
        added = totals(records)
        if log.merges(number):
            added = before.unionByName(added).groupBy("word").agg(F.sum("count").alias("count"))
        log.save_state(added, "words", number, added=True)
        log.finish(spark, number)
    return step


def start_running_counts(stream: DataFrame, run_dir: str, available_now: bool = True):
    """Run the per-token stream, writing each step's rows (with their text line) under ``run_dir``."""
    writer = stream.writeStream.foreachBatch(_continue_running(run_dir)).option(
        "checkpointLocation", f"{run_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def totals_stream(records_stream: DataFrame) -> DataFrame:
    """Current total per word, updated by Spark's streaming aggregation."""
    return tokens(records_stream).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def merged_totals(rows: DataFrame) -> DataFrame:
    """The latest total of each word, which is its largest as totals only grow."""
    return rows.groupBy("word").agg(F.max("count").alias("count"))


def _merge_totals(run_dir: str):
    log = StepLog(run_dir)

    def step(changed: DataFrame, number: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        try:
            changed.count()  # updates Spark's own state, also when the step is a replay
            if log.finished(spark, number):
                return
            if log.merges(number):
                changed = merged_totals(log.added_state(spark, "totals", number - 1, TOTALS_SCHEMA).unionByName(changed))
            log.save_state(changed, "totals", number, added=True)
            log.finish(spark, number)
        finally:
            changed.unpersist()
    return step


def start_totals(stream: DataFrame, run_dir: str, upsert: bool = False, available_now: bool = True):
    """Run the totals stream; each step logs its changed totals, or merges them into a table.

    Word totals are kept in Spark's disk-backed state store, so they may outgrow memory.
    """
    writer = (
        totals_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_merge_totals(run_dir) if upsert else log_changes(run_dir, "updates"))
        .option("checkpointLocation", f"{run_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with disk_backed_state(stream.sparkSession):
        return writer.start()  # the query keeps the settings it starts with


def read_running(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_output(spark, run_dir, "running").drop("step")


def read_latest_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest emitted total of every word over all logged steps."""
    return read_output(spark, run_dir, "updates").groupBy("word").agg(F.max_by("count", "step").alias("count"))


def read_merged_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """The totals table as the last finished step left it."""
    latest = finished_steps(spark, run_dir).agg(F.max("step")).first()[0]
    return merged_totals(StepLog(run_dir).added_state(spark, "totals", latest, TOTALS_SCHEMA))
