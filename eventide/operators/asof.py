"""As-of join: the latest row of another table at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Time is cut into stretches of this length; a task sorts one stretch of one key at a time.
DEFAULT_BUCKET_MS = 60_000


def latest_at(
    rows: DataFrame, others: DataFrame, key: str, time_ms: str, ties: list[str], values: list[str],
    out: str = "latest", bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out`` to every row of ``rows``: the latest row of ``others`` with the same ``key``, not later than the row.

    Both tables need ``key`` and ``time_ms``. Among equally late rows of ``others`` the one with the
    largest ``ties`` wins. ``out`` is a struct of ``time_ms``, ``ties`` and ``values``, or null if no row is that
    early, however old the latest one is. Keys equal to null match each other.

    No pairs are formed: both tables are dealt by key and stretch of time, the latest row of
    every stretch is carried on to the following ones in a small table, and a running maximum
    finishes the work inside each stretch. A key with a large share of all rows is spread over its stretches.
    """
    stretch = F.floor(F.col(time_ms) / bucket_ms)
    found = F.struct(time_ms, *ties, *values)
    late = others.select(F.col(key), F.col(time_ms), stretch.alias("_stretch"), found.alias("_found"))
    mine = rows.withColumns({"_stretch": stretch, "_row": F.struct(*[F.col(f"`{c}`") for c in rows.columns])}).select(
        key, time_ms, "_stretch", "_row")
    stretches = mine.select(key, "_stretch").distinct().unionByName(
        late.groupBy(key, "_stretch").agg(F.max("_found").alias("_found")), allowMissingColumns=True).groupBy(
        key, "_stretch").agg(F.max("_found").alias("_found"))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    # What came before a stretch stands at its very start.
    carried = stretches.select(
        key, (F.col("_stretch") * bucket_ms).alias(time_ms), "_stretch", F.max("_found").over(earlier).alias("_found"))
    until_now = Window.partitionBy(key, "_stretch").orderBy(time_ms).rangeBetween(Window.unboundedPreceding, 0)
    merged = mine.unionByName(late, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    return merged.withColumn(out, F.max("_found").over(until_now)).where(F.col("_row").isNotNull()).select("_row.*", out)
