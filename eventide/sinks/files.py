"""Written tables and row-format text files in hourly folders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder name of the hour a file is written in (UTC): yyyy-MM-dd--HH.
HOUR_BUCKET_FORMAT = "%Y-%m-%d--%H"
HOUR_BUCKET_PATTERN = r"^\d{4}-\d{2}-\d{2}--\d{2}$"


def hour_bucket(now: _dt.datetime | None = None) -> str:
    """The current UTC writing hour as a folder name."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime(HOUR_BUCKET_FORMAT)


def write_table(df: DataFrame, path: str) -> None:
    """Write a frame as a Parquet table at a new location; readers see it once committed."""
    df.write.mode("errorifexists").parquet(path)


def write_hourly_text(df: DataFrame, path: str, line: str = "line", bucket: str | None = None) -> str:
    """Write one line per row into ``path/<yyyy-MM-dd--HH>/``, the writing hour; returns that folder name.

    Files are committed when the write job commits, so readers never see a
    partial file.
    """
    bucket = bucket or hour_bucket()
    df.select(F.col(line).alias("value")).write.mode("append").text(f"{path}/{bucket}")
    return bucket


def read_hourly_text(spark: SparkSession, path: str, with_folder: bool = False) -> DataFrame:
    """Lines of all committed files below ``path`` with the hour folder they sit in.

    Folders and files whose names start with '_' or '.' (uncommitted output)
    are skipped. ``with_folder`` adds the full path of each line's folder.
    """
    folder = F.regexp_extract(F.col("_metadata.file_path"), r".*/(\d{4}-\d{2}-\d{2}--\d{2})/", 1)
    place = [F.regexp_extract(F.col("_metadata.file_path"), "(.*)/", 1).alias("folder")] if with_folder else []
    return (
        spark.read.option("recursiveFileLookup", "true")
        .schema("value string")
        .text(path)
        .select(F.col("value").alias("line"), folder.alias("bucket"), *place)
    )
