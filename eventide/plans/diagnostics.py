"""What held the topic job back and what it missed: clocks, slow partitions, late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import decode, lateness, windows
from eventide.operators.median import exact_median
from eventide.operators.watermark import partition_max
from eventide.plans.common import SENSOR_TOPIC, ms_to_ts, records
from eventide.plans.event_time import topic_job_frames


def clock_skew(readings: DataFrame) -> DataFrame:
    """Per device: payload time minus record time, and readings that look sent in seconds.

    ``readings`` needs deviceId, timestamp (payload, epoch milliseconds) and record_time.
    """
    arrival = F.unix_millis("record_time")
    in_seconds = F.abs(F.col("timestamp") * 1000 - arrival) < F.abs(F.col("timestamp") - arrival)
    # Equal skews of a device are counted together, so a busy device shrinks before any shuffle.
    counts = readings.select("deviceId", (F.col("timestamp") - arrival).alias("skew"), in_seconds.alias("s")).groupBy(
        "deviceId", "skew").agg(F.count(F.lit(1)).alias("n"), F.count_if("s").alias("seconds"))
    summary = counts.groupBy("deviceId").agg(
        F.sum("n").alias("readings"), F.min("skew").alias("min_skew_ms"), F.max("skew").alias("max_skew_ms"),
        F.sum("seconds").alias("seconds_readings"))
    return summary.join(exact_median(counts, "deviceId", "skew", "n"), "deviceId", "left").select(
        "deviceId", "readings", "min_skew_ms", F.col("median").alias("median_skew_ms"), "max_skew_ms", "seconds_readings")


def device_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor device, how far its clock runs behind or ahead of the records' time."""
    return clock_skew(decode.timestamped_readings(records(spark, tables_dir, SENSOR_TOPIC)))


def corrections(source: DataFrame) -> DataFrame:
    """Complete summaries of closed windows that lost readings as late, with the count emitted for them."""
    marked, final = topic_job_frames(source)
    complete = windows.summarize(lateness.closed_only(marked, final), also={"_late": F.count_if("late")})
    return complete.where(F.col("_late") > 0).select(
        *windows.WINDOW_KEY, (F.col("count") - F.col("_late")).alias("emitted_count"), "count",
        "temperatureList", "humidityList", "avgTemperatures", "avgHumidity")


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the topic job: the windows whose emitted summary is missing or incomplete."""
    return corrections(records(spark, tables_dir, SENSOR_TOPIC))


def partition_progress(source: DataFrame) -> DataFrame:
    """Per topic partition: its watermark, its lead over the slowest one, and the windows it keeps open."""
    marked, final = topic_job_frames(source)
    # One row per topic partition: small enough for a window over all of them.
    by_progress = Window.orderBy("max_value", "partition")
    progress = partition_max(marked, "event_ms").select(
        "partition", F.col("max_value").alias("at"),
        F.first("max_value").over(by_progress).alias("low"),
        F.lead("max_value").over(by_progress).alias("next"),
        F.row_number().over(by_progress).alias("rank"))
    # Open windows are counted per end time; a partition holds those that end after its watermark.
    pending = marked.where(~F.col("late") & (F.unix_millis("window_end") > final)).select(
        "deviceId", "window_end").distinct().groupBy(F.unix_millis("window_end").alias("at")).agg(
        F.count(F.lit(1)).alias("ending"))
    later = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    timeline = progress.unionByName(pending, allowMissingColumns=True).withColumn(
        "held_windows", F.coalesce(F.sum("ending").over(later), F.lit(0)))
    alone = (F.col("rank") == 1) & F.col("next").isNull()
    return timeline.where(F.col("rank").isNotNull()).select(
        "partition", ms_to_ts("at").alias("watermark"), ms_to_ts("low").alias("low_watermark"),
        (F.col("at") - F.col("low")).alias("ahead_ms"),
        F.when(~alone, F.when(F.col("rank") == 1, F.col("next") - F.col("at")).otherwise(F.lit(0))).alias("held_back_ms"),
        "held_windows")


def window_summary_by_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sensor topic partition holds the job's low watermark back at the end of input."""
    return partition_progress(records(spark, tables_dir, SENSOR_TOPIC))
