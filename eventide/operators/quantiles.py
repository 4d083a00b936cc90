"""Temperature quantiles for any span of hours, from one small stored summary for each device and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import window_start_millis

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Sketch size for a rank error well below 1 %; a summary takes some 16 KB however many readings it covers.
ACCURACY = 800


def hourly_summaries(readings: DataFrame, value: str = "temperature", key: str = "deviceId") -> DataFrame:
    """One row for each key and UTC hour of ``event_ms``: hour_start, the number of readings and a mergeable sketch."""
    return readings.groupBy(key, F.timestamp_millis(window_start_millis("event_ms", HOUR_MS)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(value, F.lit(ACCURACY)).alias("sketch"))


def quantiles(sketch: Column, *ranks: float) -> list[Column]:
    """Value at each of the ``ranks`` (0 to 1) as columns p05, p50 and so on; each is a value that occurs."""
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)).alias(f"p{round(rank * 100):02d}") for rank in ranks]


def span_quantiles(summaries: DataFrame, *ranks: float, key: str = "deviceId") -> DataFrame:
    """Readings and quantiles per key over all the given hourly summaries, whatever hours they are of."""
    merged = summaries.groupBy(key).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(key, "readings", *quantiles(F.col("sketch"), *ranks))


def day_to_date(summaries: DataFrame, *ranks: float, key: str = "deviceId") -> DataFrame:
    """For each hourly summary, readings and quantiles from the start of its UTC day to the end of its hour."""
    day = window_start_millis(F.unix_millis("hour_start"), DAY_MS)
    so_far = Window.partitionBy(key, day).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(key, "hour_start", F.sum("readings").over(so_far).alias("readings"),
                              F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    return merged.select(key, "hour_start", "readings", *quantiles(F.col("sketch"), *ranks))
