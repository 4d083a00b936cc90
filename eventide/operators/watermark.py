"""Per-partition watermarks of an ordered topic, computed without one task per partition.

The watermark of a record is the largest event time among records of the same
topic partition with a smaller offset (minus a delay). Copies of a record
share it. A plain window over each topic partition would run a whole
partition in one task, so offsets are cut into chunks: the largest value of
every chunk is taken first (a small table), prefix maxima run over that small
table, and a window inside each chunk finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk. A chunk is the unit one window task sorts; the chunk
# table has one row per chunk of a topic partition.
DEFAULT_CHUNK_OFFSETS = 1 << 20


def preceding_max(
    df: DataFrame,
    value: str,
    out: str,
    partition: str = "partition",
    order: str = "offset",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
    base: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = max(``value``) over rows of the same ``partition`` with a smaller ``order``.

    Null when there is none. ``base`` optionally holds (``partition``,
    ``base_max``): a maximum already seen before these rows, as a stream step
    carries it over from earlier steps.
    """
    chunk = F.expr(f"`{order}` div {int(chunk_offsets)}")
    keyed = df.withColumn("_chunk", chunk)

    chunk_max = keyed.groupBy(partition, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(partition).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.select(
        partition, "_chunk", F.max("_chunk_max").over(earlier).alias("_before")
    )
    if base is not None:
        chunk_prefix = chunk_prefix.join(base, partition, "left").select(
            partition, "_chunk", F.greatest("_before", "base_max").alias("_before")
        )

    within = (
        Window.partitionBy(partition, "_chunk")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(chunk_prefix, [partition, "_chunk"], "left")
        .withColumn(out, F.greatest(F.col("_before"), F.max(value).over(within)))
        .drop("_chunk", "_before")
    )


def partition_max(df: DataFrame, value: str, partition: str = "partition") -> DataFrame:
    """Largest ``value`` of every partition: (partition, max_value)."""
    return df.groupBy(partition).agg(F.max(value).alias("max_value"))


def low_watermark(df: DataFrame, value: str, partition: str = "partition") -> Column:
    """Scalar: the minimum over partitions of their maximum ``value``.

    This is where an event-time watermark stands after all input, when every
    partition holds the overall watermark back to its own progress.
    """
    return partition_max(df, value, partition).agg(F.min("max_value")).scalar()
