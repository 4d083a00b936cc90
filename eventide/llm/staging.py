"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import mark_staged, new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    The rows are computed once, and a lost executor does not make Spark compute
    them again. ``eventide.session.drop_staged`` removes such tables once results
    have been used.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    mark_staged(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
