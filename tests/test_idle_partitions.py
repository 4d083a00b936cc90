"""The topic job that leaves out idle partitions, against plain Python over single records."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from eventide.operators import idle
from eventide.plans import streams, topic_job
from eventide.streaming import sensor_windows
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of


def expected(records, idle_ms=60_000):
    """Emitted windows by the rule for each record, one record after the other."""
    marked, _, _ = brute.topic_job(records)
    latest = {}
    for r in sorted(marked, key=lambda r: (r["partition"], r["offset"])):
        latest[r["partition"]] = r["arrival"] = max(latest.get(r["partition"], r["timestamp_ms"]), r["timestamp_ms"])
    order = sorted(marked, key=lambda r: (r["arrival"], r["partition"], r["offset"]))
    reached, seen, low = dict.fromkeys(latest), dict.fromkeys(latest, order[0]["arrival"]), None

    def take(now):
        heard = [reached[p] for p in reached if now - seen[p] <= idle_ms]
        return low if not heard or None in heard else max(min(heard), min(heard) if low is None else low)

    for r in order:
        low = take(r["arrival"])
        r["late"] |= low is not None and r["window_start_ms"] + 10_000 <= low
        reached[r["partition"]] = r["event_ms"] if reached[r["partition"]] is None else max(reached[r["partition"]], r["event_ms"])
        seen[r["partition"]] = r["arrival"]
    low = take(order[-1]["arrival"])
    kept = brute.summaries([r for r in marked if not r["late"]], 10_000)
    return {key: s for key, s in kept.items() if low is not None and key[1] + 10_000 <= low}


def summaries(df):
    return {(d, ws): {"count": c, "temperatureList": t, "humidityList": h, "avgTemperatures": at, "avgHumidity": ah}
            for d, ws, _, c, t, h, at, ah in rows_of(df)}


def test_whole_table(spark, tables):
    assert summaries(streams.sensor_windows_idle_partitions(spark, tables)) == expected(load_records(tables, "sensor_records"))


def write_records(spark, folder, readings):
    """Made-up readings: (partition, offset, record ms, payload ms)."""
    rows = [(json.dumps({"deviceId": 1, "temperature": 1.5, "humidity": 2, "timestamp": event}), p, o, ms)
            for p, o, ms, event in readings]
    spark.createDataFrame(rows, "v string, partition int, offset long, ms long").coalesce(1).select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("t").alias("topic"),
        "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(folder)


FIRST = [(0, 0, 0, 1_000), (1, 0, 500, 2_000), (0, 1, 30_000, 31_000), (0, 2, 60_500, 61_000), (0, 3, 60_501, 45_000),
         (0, 4, 61_000, 62_000)]  # partition 1 is idle from 60,501
SECOND = [(1, 1, 61_000, 3_000), (1, 2, 62_000, 64_000), (0, 5, 70_000, 90_000), (2, 0, 70_001, 5_000), (2, 1, 70_002, 88_000),
          (1, 3, 140_000, 100_000), (0, 6, 300_000, 110_000)]


@pytest.mark.parametrize("stretch_ms", [3_000, 10**7])
def test_idle_partition_returns_with_late_readings(spark, tmp_path, monkeypatch, stretch_ms):
    monkeypatch.setattr(idle.with_low_watermark, "__defaults__", (stretch_ms,))
    folder = str(tmp_path / "sensor_records.parquet")
    write_records(spark, folder, FIRST + SECOND)
    want = expected(load_records(str(tmp_path), "sensor_records"))
    assert want and summaries(streams.sensor_windows_idle_partitions(spark, str(tmp_path))) == want


def test_steps_carry_on_where_the_last_one_ended(spark, tmp_path):
    feed, run_dir = str(tmp_path / "sensor_records.parquet"), str(tmp_path / "run")
    job = replace(sensor_windows.TOPIC_JOB_SKIPPING_IDLE, partitions=frozenset({0, 1, 2}))
    for part in (FIRST, SECOND):
        write_records(spark, feed, part)
        streams.run_sensor_stream(spark, feed, job, run_dir)
    got = streams.topic_stream_summaries(spark, run_dir).drop("message")
    # Summaries with their lists are read as written, not shuffled once more.
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert summaries(got) == expected(load_records(str(tmp_path), "sensor_records"))


def test_without_idle_partitions_it_is_the_topic_job(spark, tmp_path):
    write_records(spark, str(tmp_path / "sensor_records.parquet"),
                  [(p, o, o * 20_000 + p, o * 20_000 - p * 3_000) for p in range(3) for o in range(20)])
    assert summaries(streams.sensor_windows_idle_partitions(spark, str(tmp_path))) == summaries(
        topic_job.sensor_windows_topic_to_topic(spark, str(tmp_path)).drop("message"))
