"""Clock skew, corrections, partition progress, lag history and imported texts against plain Python."""

import datetime
import os
import statistics
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators.median import exact_median
from eventide.plans import diagnostics, event_time, history, offsets, topic_job
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of


@pytest.fixture(scope="module")
def sensor(tables):
    return load_records(tables, "sensor_records")


def test_exact_median(spark):
    values = {1: [5], 2: [-7, 4], 3: [1, 1, 1, 9000], 4: [-3000, 0, 12, 5000, 5000], 5: [2, 2, 4000, 4000]}
    counts = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [(1, None)], "k int, v bigint")
    got = exact_median(counts.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")), "k", "v", "n").collect()
    assert dict(map(tuple, got)) == {k: statistics.median(vs) for k, vs in values.items()}


def test_device_clock_skew(spark, tables, sensor):
    skews, seconds = defaultdict(list), defaultdict(int)
    for r in brute.readings(sensor):
        skews[r["deviceId"]].append(r["timestamp"] - r["timestamp_ms"])
        seconds[r["deviceId"]] += abs(r["timestamp"] * 1000 - r["timestamp_ms"]) < abs(r["timestamp"] - r["timestamp_ms"])
    want = {d: (len(s), min(s), statistics.median(s), max(s), seconds[d]) for d, s in skews.items()}
    assert {r[0]: tuple(r[1:]) for r in diagnostics.device_clock_skew(spark, tables).collect()} == want


def test_late_window_corrections(spark, tables, sensor):
    marked, emitted, final = brute.topic_job(sensor)
    late = {(r["deviceId"], r["window_start_ms"]) for r in marked if r["late"] and r["window_start_ms"] + 10_000 <= final}
    full = brute.summaries(marked, 10_000)
    got = {(d, ws): (e, {"count": c, "temperatureList": t, "humidityList": h, "avgTemperatures": at, "avgHumidity": ah})
           for d, ws, _, e, c, t, h, at, ah in rows_of(diagnostics.late_window_corrections(spark, tables))}
    assert got == {k: (emitted.get(k, {"count": 0})["count"], full[k]) for k in late}


def test_partition_progress(spark, tables, sensor):
    marked, _, low = brute.topic_job(sensor)
    reached = defaultdict(lambda: -(10**18))
    for r in marked:
        reached[r["partition"]] = max(reached[r["partition"]], r["event_ms"])
    ends = [ws + 10_000 for _, ws in {(r["deviceId"], r["window_start_ms"]) for r in marked if not r["late"]}]
    want = set()
    for p, at in reached.items():
        others = [w for q, w in reached.items() if q != p]
        want.add((p, at, low, at - low, min(others) - low if others else None, sum(e > at for e in ends)))
    assert set(rows_of(diagnostics.window_summary_by_partition_progress(spark, tables))) == want


def test_consumer_lag_over_time(spark, tables):
    logs = defaultdict(list)
    for table in ("sensor_records", "gateway_records", "text_records"):
        for r in pq.read_table(os.path.join(tables, f"{table}.parquet")).to_pylist():
            logs[r["topic"], r["partition"]].append((r["timestamp"], r["offset"]))
    want = set()
    for c in pq.read_table(os.path.join(tables, "consumer_offsets.parquet")).to_pylist():
        log, at = logs[c["topic"], c["partition"]], c["committed_at"]
        end = min((o for t, o in log if t > at), default=max((o for _, o in log), default=-1) + 1) if log else None
        want.add((c["group_id"], c["topic"], c["partition"], c["committed_offset"], end,
                  None if end is None else end - c["committed_offset"], at.replace(tzinfo=datetime.timezone.utc).timestamp()))
    got = offsets.consumer_lag_over_time(spark, tables).select(
        "group_id", "topic", "partition", "committed_offset", "log_end", "lag", F.unix_micros("committed_at") / 1e6)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_imported_messages_equal_their_summaries(spark, tables, tmp_path):
    texts = topic_job.summary_legacy_message(spark, tables).select(F.lit("message").alias("source"), F.col("message").alias("text"))
    got = history.import_summaries(texts, str(tmp_path / "out")).drop("source")
    want = event_time.window_summary_10s(spark, tables).drop("window_start", "window_end")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(str(tmp_path / "out" / "unreadable")).count() == 0


def test_imported_lines_and_unreadable_texts(spark, tmp_path):
    line = "SensorAggregatedResult(-7,2,List(1.0E7, -127.0),List(0.5, 1.5))"
    message = ('{"count" : 1, "deviceId" : 4, "humidityList" : List(2.5), "avgHumidity" : 2.5, '
               '"temperatureList" : List(1.0), "avgTemperatures" : 1.0}')
    bad = [("line", line[:-1]), ("line", line[:30]), ("line", message), ("message", line), ("message", message[:-1]),
           ("message", message.replace("count", "deviceId")), ("message", message.replace("2.5)", "2.5.1)")),
           ("line", ""), ("message", None), ("line", "SensorAggregatedResult(1,0,List(),List())")]
    texts = spark.createDataFrame([("line", line), ("line", line), ("message", message), *bad], "source string, text string")
    got = sorted(map(tuple, history.import_summaries(texts, str(tmp_path / "out")).collect()))
    want = ("line", -7, 2, [1.0e7, -127.0], [0.5, 1.5], (1.0e7 - 127.0) / 2, 1.0)
    assert got == [want, want, ("message", 4, 1, [1.0], [2.5], 1.0, 2.5)]
    unreadable = spark.read.parquet(str(tmp_path / "out" / "unreadable"))
    assert sorted(map(repr, map(tuple, unreadable.collect()))) == sorted(map(repr, bad))
