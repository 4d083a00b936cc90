"""The archive over restarts, with copies that come much later and topics that are read again."""

from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import streams
from eventide.sources.topic import read_records
from eventide.streaming import archive


def test_copies_in_later_steps_add_nothing(spark, tables, tmp_path):
    source = read_records(spark, f"{tables}/text_records.parquet")
    feed, run_dir = str(tmp_path / "feed"), str(tmp_path / "run")
    for part in ("offset % 3 = 0", "offset % 3 < 2", "true", "offset % 5 = 0"):
        source.where(part).write.mode("append").parquet(feed)
        streams.run_archive_stream(spark, [feed], run_dir)
    streams.run_archive_stream(spark, [f"{tables}/text_records.parquet"], str(tmp_path / "other"))
    stored = archive.read_archive(spark, run_dir)
    assert Counter(map(repr, stored.collect())) == Counter(map(repr, archive.read_archive(spark, str(tmp_path / "other")).collect()))
    assert stored.count() == source.select("topic", "partition", "offset").distinct().count()


def test_ranges_stay_few(spark, monkeypatch):
    monkeypatch.setattr(archive, "CHUNK_OFFSETS", 10)
    one = spark.range(100).where("id <> 50").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("low"), F.col("id").alias("high"))
    more = spark.createDataFrame([("t", 0, 50, 50), ("t", 1, 3, 9), ("t", 1, 5, 7), ("t", 1, 11, 12)], archive.RANGES)
    assert sorted(map(tuple, archive.merged_ranges(one).collect())) == [("t", 0, 0, 49), ("t", 0, 51, 99)]
    merged = archive.merged_ranges(archive.merged_ranges(one).unionByName(more))
    assert sorted(map(tuple, merged.collect())) == [("t", 0, 0, 99), ("t", 1, 3, 9), ("t", 1, 11, 12)]
