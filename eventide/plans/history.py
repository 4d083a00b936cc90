"""Importing stored summary texts into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_run_dir
from eventide.sinks.files import write_table
from eventide.sources.summary_texts import parse_summaries


def import_summaries(texts: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Typed summaries of stored messages and lines; texts that can't be read go to ``out_dir/unreadable``.

    ``texts`` needs source ('message' or 'line') and text. All texts are parsed
    once, into a table split by whether they could be read.
    """
    spark = texts.sparkSession
    out_dir = out_dir or new_run_dir(spark, "summary_history")
    write_table(parse_summaries(texts), f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    write_table(parsed.where(~F.col("readable")).select("source", "text"), f"{out_dir}/unreadable")
    return parsed.where("readable").drop("text", "readable")
