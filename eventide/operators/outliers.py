"""Values far outside what their group usually has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.median import exact_median


def outliers(rows: DataFrame, key: str, value: str, factor: float, bucket: float) -> DataFrame:
    """The ``rows`` whose value is more than ``factor`` spreads from the median of their key, with both.

    The spread is the median distance from the median. Equal values of a key are
    counted together first, and both medians are taken from these counts.
    ``bucket`` is a width that holds few different values (see :func:`exact_median`).
    """
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    medians = exact_median(counts, key, value, "n", bucket)
    distance = F.abs(F.col(value) - F.col("median"))
    distances = counts.join(medians, key).groupBy(key, distance.alias("distance")).agg(F.sum("n").alias("n"))
    spreads = exact_median(distances, key, "distance", "n", bucket).withColumnRenamed("median", "spread")
    return rows.join(medians.join(spreads, key), key).where(distance > factor * F.col("spread"))
