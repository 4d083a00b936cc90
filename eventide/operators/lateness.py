"""Late data under per-partition watermarks, as deterministic batch rules.

The watermark of a record is the largest event time among earlier records of
its topic partition (by offset), minus the delay. A record is late when its
window has already closed under that watermark: window_end <= watermark.
Lateness belongs to the window, not the row, so a record behind the
watermark whose window is still open is kept.

At the end of input the job's watermark is the minimum over partitions of
their largest event time (minus the delay): every partition holds it back.
A window with kept rows is closed (emitted) when its end is at or below that
final watermark, else it is still pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.watermark import DEFAULT_CHUNK_OFFSETS, low_watermark, preceding_max

CLOSED = "closed"
PENDING = "pending"


def with_watermark_ms(
    df: DataFrame,
    event_ms: str,
    delay_ms: int = 0,
    out: str = "watermark_ms",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Add ``out``: the partition's largest earlier ``event_ms`` minus ``delay_ms`` (null first)."""
    marked = preceding_max(df, event_ms, "_ahead_ms", chunk_offsets=chunk_offsets)
    return marked.withColumn(out, F.col("_ahead_ms") - F.lit(int(delay_ms))).drop("_ahead_ms")


def is_late(window_end: Column | str = "window_end", watermark_ms: Column | str = "watermark_ms") -> Column:
    """window_end <= watermark; false when there is no watermark yet."""
    end = F.col(window_end) if isinstance(window_end, str) else window_end
    wm = F.col(watermark_ms) if isinstance(watermark_ms, str) else watermark_ms
    return F.coalesce(F.unix_millis(end) <= wm, F.lit(False))


def final_watermark_ms(df: DataFrame, event_ms: str, delay_ms: int = 0) -> Column:
    """Scalar: minimum over partitions of their largest ``event_ms``, minus ``delay_ms``."""
    return low_watermark(df, event_ms) - F.lit(int(delay_ms))


def window_status(kept: DataFrame, final_wm_ms: Column, key: str = "deviceId") -> DataFrame:
    """Per key and window with kept rows: kept count and 'closed' or 'pending'."""
    return (
        kept.groupBy(key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("kept"))
        .withColumn(
            "status",
            F.when(F.unix_millis("window_end") <= final_wm_ms, F.lit(CLOSED)).otherwise(F.lit(PENDING)),
        )
    )


def closed_only(df: DataFrame, final_wm_ms: Column) -> DataFrame:
    """Rows whose window_end is at or below the final watermark."""
    return df.where(F.unix_millis("window_end") <= final_wm_ms)


def lateness_per_key(marked: DataFrame, key: str = "deviceId") -> DataFrame:
    """accepted, out_of_order, late and kept rows per key.

    ``marked`` needs event_ms, watermark_ms and late; out_of_order counts rows
    whose event time is below their watermark.
    """
    behind = F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))
    return (
        marked.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if(behind).alias("out_of_order"),
            F.count_if(F.col("late")).alias("late"),
        )
        .withColumn("kept", F.col("accepted") - F.col("late"))
    )
