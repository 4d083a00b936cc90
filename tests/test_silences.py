"""Silent devices against plain Python, with steps in any order and restarts between them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.plans import streams
from eventide.sources.topic import read_records
from eventide.streaming import silences
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of


def expected(rows, timeout=300_000):
    now = max(r["timestamp_ms"] for r in rows)
    seen = defaultdict(set)
    for r in brute.readings(rows):
        seen[r["deviceId"]].add(r["timestamp_ms"])
    want = set()
    for device, times in seen.items():
        times = sorted(times)
        want |= {(device, a, b) for a, b in zip(times, times[1:]) if b - a > timeout}
        if now - times[-1] > timeout:
            want.add((device, times[-1], None))
    return want


def test_silent_devices(spark, tables):
    got = rows_of(streams.silent_devices(spark, tables))
    want = expected(load_records(tables, "sensor_records"))
    assert len(got) == len(set(got)) and set(got) == want and any(b is None for _, _, b in want)


def test_late_records_correct_the_report_after_restarts(spark, tables, tmp_path):
    source = read_records(spark, f"{tables}/sensor_records.parquet")
    feed, run_dir = str(tmp_path / "feed"), str(tmp_path / "run")
    for step in (2, 0, 1):  # the last records come first
        part = F.pmod(F.floor(F.unix_seconds("timestamp") / 2000), F.lit(3))
        source.where(part == step).write.mode("append").parquet(feed)
        streams.run_silence_stream(spark, feed, run_dir)
    assert set(rows_of(silences.read_silences(spark, run_dir))) == expected(load_records(tables, "sensor_records"))


@pytest.mark.parametrize("pause, silent", [(300_000, False), (300_001, True)])
def test_silence_is_longer_than_the_timeout(spark, tmp_path, pause, silent):
    reading = '{"deviceId": 1, "temperature": 1, "humidity": 1, "timestamp": 0}'
    rows = spark.createDataFrame([(reading, 0, 0), (reading, 1, pause), ("rejected", 2, 2 * pause)], "v string, offset long, ms long")
    rows.select(F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("t").alias("topic"),
                F.lit(0).alias("partition"), "offset", F.timestamp_millis("ms").alias("timestamp"),
                F.lit(0).alias("timestampType")).write.parquet(str(tmp_path / "sensor_records.parquet"))
    got = set(rows_of(streams.silent_devices(spark, str(tmp_path))))
    assert got == ({(1, 0, pause), (1, pause, None)} if silent else set())
