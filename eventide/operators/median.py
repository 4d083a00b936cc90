"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(counts: DataFrame, key: str, value: str, n: str, bucket: float = 1000) -> DataFrame:
    """(key, median) from distinct values with their counts; the mean of the two middle ones if even.

    Values are counted in buckets of ``bucket`` first. Only the buckets that hold
    a middle row are then ordered value by value, so no task sorts a whole group.
    Null values are left out.
    """
    rows = counts.where(F.col(value).isNotNull()).select(
        F.col(key), F.col(value).alias("_x"), F.col(n).alias("_n"),
        F.floor(F.col(value) / F.lit(bucket)).alias("_bucket"))
    group, by_bucket = Window.partitionBy(key), Window.partitionBy(key).orderBy("_bucket")
    sums = rows.groupBy(key, "_bucket").agg(F.sum("_n").alias("_in")).select(
        key, "_bucket", "_in", F.sum("_in").over(by_bucket).alias("_upto"), F.sum("_in").over(group).alias("_all"))
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")

    def middle(upto, size):
        """The rows (upto - size, upto] include one of the two middle ranks."""
        return (upto >= low) & (upto - size < high)

    middles = sums.where(middle(F.col("_upto"), F.col("_in"))).withColumn("_before", F.col("_upto") - F.col("_in"))
    ranked = rows.join(middles, [key, "_bucket"]).withColumn(
        "_rank", F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_bucket").orderBy("_x")))
    return ranked.where(middle(F.col("_rank"), F.col("_n"))).groupBy(key).agg(
        ((F.min("_x") + F.max("_x")) / F.lit(2.0)).alias("median"))
