"""Small worked cases of each rule, built in the test, including odd rows."""

import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.format import summary_legacy_message, summary_text_line
from eventide.operators import decode, lateness, windows, words
from eventide.operators.watermark import preceding_max
from eventide.plans.event_time import file_job_final_watermark, file_job_marked, topic_job_final_watermark, topic_job_marked
from eventide.plans.topic_job import emitted_summaries
from eventide.sources import topic
from eventide.sources.topic import RECORD_SCHEMA
from tests import brute

BASE_MS = 1_704_067_200_000


def records(spark, rows):
    """Topic records from (partition, offset, record_ms, value text or None)."""
    data = [
        (None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, "t", p, o,
         __import__("datetime").datetime.fromtimestamp(ms / 1000, __import__("datetime").timezone.utc), 0)
        for p, o, ms, v in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def reading(device, ms, t, h, ts=True):
    d = {"deviceId": device, "temperature": t, "humidity": h}
    if ts:
        d["timestamp"] = ms
    return json.dumps(d)


DECODE_CASES = [
    ('{"deviceId":1,"temperature":21.7,"humidity":48.3,"timestamp":1000}', (1, 21.7, 48.3, 1000), (1, 21.7, 48.3, None)),
    ('{"deviceId":1,"temperature":21.7,"humidity":48.3}', "missing_timestamp", (1, 21.7, 48.3, None)),
    ('{"deviceId":1,"temperature":21.7,"timestamp":1000}', "missing_humidity", "missing_humidity"),
    ('{"deviceid":1,"temperature":21.7,"humidity":48.3,"timestamp":1000}', "missing_deviceId", "missing_deviceId"),
    ('{"deviceId":"7","temperature":"1.5","humidity":2,"timestamp":"1000","x":0}', (7, 1.5, 2.0, 1000), (7, 1.5, 2.0, None)),
    ('{"deviceId":2.9,"temperature":true,"humidity":"abc","timestamp":1000}', (2, 1.0, 0.0, 1000), (2, 1.0, 0.0, None)),
    ('{"deviceId":null,"temperature":[1],"humidity":{},"timestamp":null}', (0, 0.0, 0.0, 0), (0, 0.0, 0.0, None)),
    ('[1,2]', "not_object", "not_object"),
    ('{bad', "invalid_json", "invalid_json"),
    (None, "tombstone", "tombstone"),
    ('{"deviceId":1,"temperature":5.0,"temperature":7.5,"humidity":1,"timestamp":5}', (1, 7.5, 1.0, 5), (1, 7.5, 1.0, None)),
    ('{"deviceId":123456789012345678901234,"temperature":1,"humidity":1,"timestamp":1.0E20}', (0, 1.0, 1.0, 0), (0, 1.0, 1.0, None)),
    ('{"deviceId":-2.9,"temperature":1e3,"humidity":1,"timestamp":253402300800000}', "timestamp_out_of_range", (-2, 1000.0, 1.0, None)),
    ('{"deviceId":1,"temperature":NaN,"humidity":1,"timestamp":5}', "invalid_json", "invalid_json"),
    ('{"deviceId":1,"temperature":1,"humidity":1,"timestamp":5} trailing', "invalid_json", "invalid_json"),
    ('\n  {"deviceId" : 4,\n "temperature": -273.15,\n "humidity": 0, "timestamp": -5}\n', (4, -273.15, 0.0, -5), (4, -273.15, 0.0, None)),
    (b'{"deviceId":1,"temperature":1,"humidity":1,"timestamp":5,"s":"\xff"}', "invalid_json", "invalid_json"),
    ('"7.5"', "not_object", "not_object"),
    ('{}', "missing_deviceId", "missing_deviceId"),
]


@pytest.mark.parametrize("require_ts", [True, False])
def test_decoding_cases(spark, require_ts):
    df = records(spark, [(0, i, BASE_MS, v) for i, (v, _, _) in enumerate(DECODE_CASES)])
    got = {r["offset"]: r for r in decode.classify_sensor_records(df, require_ts).collect()}
    for i, (_, with_ts, without_ts) in enumerate(DECODE_CASES):
        want = with_ts if require_ts else without_ts
        r = got[i]
        if isinstance(want, str):
            assert r["reason"] == want, (i, r)
        else:
            assert r["reason"] is None, (i, r)
            assert (r["deviceId"], r["temperature"], r["humidity"], r["timestamp"]) == want, i


def test_word_tokens_cases(spark):
    lines = ["a b a", "a  b", " a", "b  ", "", "   ", "A a\tb", "x y z​w", "tab\t end\r"]
    df = records(spark, [(0, i, BASE_MS, s) for i, s in enumerate(lines)] + [(0, 99, BASE_MS, None)])
    got = {}
    for r in words.tokens(df).collect():
        got.setdefault(r["offset"], []).append((r["position"], r["token"]))
    for i, s in enumerate(lines):
        toks = [t for _, t in sorted(got.get(i, []))]
        assert toks == brute.split_tokens(s)
        assert " ".join(toks) == s.rstrip(" ") or (s == "" and toks == [""])
    assert 99 not in got


def test_running_word_count_fixture(spark):
    # Worked case: counts continue across lines, empty tokens are words.
    lines = ["a b a", "a  b", " a", "b  ", "", "   ", "A a\tb"]
    df = records(spark, [(0, i, BASE_MS, s) for i, s in enumerate(lines)])
    got = [(r["word"], r["count"]) for r in words.running_counts(df).orderBy("offset", "position").collect()]
    assert got == [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("", 1), ("b", 2), ("", 2), ("a", 4),
                   ("b", 3), ("", 3), ("A", 1), ("a\tb", 1)]
    lines_out = {r["line"] for r in words.running_counts(df).collect()}
    assert "(a\tb,1)" in lines_out and "(,3)" in lines_out


@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_running_counts_chunked_with_copies(spark, chunk):
    rows = []
    for p in range(3):
        for o in range(12):
            line = " ".join(["hot"] * (o % 4 + 1) + (["cold"] if o % 3 == 0 else []))
            rows.append((p, 100 + o, BASE_MS, line))
            if o % 5 == 2:
                rows.append((p, 100 + o, BASE_MS, line))  # a repeated delivery
    df = records(spark, rows)
    got = sorted(tuple(r) for r in words.running_counts(df, chunk_offsets=chunk).select(
        "partition", "offset", "position", "word", "count").collect())
    recs = [{"partition": p, "offset": o, "value": v.encode()} for p, o, _, v in rows]
    assert got == sorted(brute.running_counts(recs))


@pytest.mark.parametrize("chunk", [1, 2, 5, 1 << 20])
def test_preceding_max_chunked(spark, chunk):
    import random
    rnd = random.Random(chunk)
    rows = []
    for p in range(4):
        for o in range(rnd.randint(1, 40)):
            for _ in range(1 + (o % 7 == 3)):
                rows.append({"partition": p, "offset": 1000 * p + o, "v": rnd.randint(-50, 50)})
    df = spark.createDataFrame([(r["partition"], r["offset"], r["v"]) for r in rows], "partition int, offset long, v long")
    got = sorted(tuple(r) for r in preceding_max(df, "v", "w", chunk_offsets=chunk).collect())
    want = sorted((r["partition"], r["offset"], r["v"], w) for r, w in zip(rows, brute.preceding_max(rows, "v")))
    assert got == want


def test_topic_job_fixture(spark):
    # 10 s windows, zero delay: row 5 is late, [10000, 20000) stays pending.
    rows = [(1, 1000, 10.0, 40.0), (1, 9999, 20.0, 50.0), (2, 5000, 30.0, 60.0), (1, 4000, 30.0, 60.0),
            (2, 10000, 15.5, 55.5), (1, 2000, 99.0, 99.0), (1, 20000, 1.0, 2.0)]
    df = records(spark, [(0, i, BASE_MS, reading(d, ms, t, h)) for i, (d, ms, t, h) in enumerate(rows)])
    got = sorted((r["deviceId"], r["window_start"], r["message"]) for r in emitted_summaries(df).collect())
    assert [json.loads(m) for _, _, m in got] == [
        {"deviceId": 1, "count": 3, "temperatureList": [30.0, 20.0, 10.0], "avgTemperatures": 20.0,
         "humidityList": [60.0, 50.0, 40.0], "avgHumidity": 50.0},
        {"deviceId": 2, "count": 1, "temperatureList": [30.0], "avgTemperatures": 30.0,
         "humidityList": [60.0], "avgHumidity": 60.0},
        {"deviceId": 2, "count": 1, "temperatureList": [15.5], "avgTemperatures": 15.5,
         "humidityList": [55.5], "avgHumidity": 55.5},
    ]
    legacy = emitted_summaries(df).where("deviceId = 1").select(summary_legacy_message().alias("m")).first()["m"]
    assert legacy == ('{"deviceId" : 1, "count" : 3, "temperatureList" : List(30.0, 20.0, 10.0), "avgTemperatures" : 20.0, '
                      '"humidityList" : List(60.0, 50.0, 40.0), "avgHumidity" : 50.0}')
    marked = topic_job_marked(df)
    assert [r["offset"] for r in marked.where("late").collect()] == [5]
    status = {(r["deviceId"], r["window_start"].timestamp()): r["status"]
              for r in lateness.window_status(marked.where("not late"), topic_job_final_watermark(df)).collect()}
    assert status == {(1, 0.0): "closed", (2, 0.0): "closed", (2, 10.0): "closed", (1, 20.0): "pending"}


def test_file_job_fixture(spark):
    # 20 s windows, 5 s delay; a rejected record still closes the window.
    rows = [(1000, reading(1, 0, 10.0, 40.0, False)), (24999, reading(1, 0, 20.0, 50.0, False)),
            (19999, reading(1, 0, 30.0, 60.0, False)), (25000, '{"deviceId":1,"temperature":5.0}'),
            (3000, reading(1, 0, 99.0, 99.0, False))]
    df = records(spark, [(0, i, ms, v) for i, (ms, v) in enumerate(rows)])
    kept = file_job_marked(df).where("not late")
    closed = lateness.closed_only(windows.summarize(kept, with_means=False), file_job_final_watermark(df))
    assert [r["line"] for r in closed.select(summary_text_line().alias("line")).collect()] == [
        "SensorAggregatedResult(1,2,List(30.0, 10.0),List(60.0, 40.0))"]


def test_window_floor_before_epoch(spark):
    df = spark.createDataFrame([(-1,), (0,), (9999,), (10000,), (-10000,), (-10001,)], "ms long")
    got = [r["s"] for r in windows.assign_windows(df, "ms", 10_000).select(F.unix_millis("window_start").alias("s")).collect()]
    assert got == [-10000, 0, 0, 10000, -10000, -20000]


def test_double_text_form(spark):
    values = [20.0, 1e7, 1e-4, -127.0, -273.15, 0.001, 9999999.0, 0.30000000000000004, 5e-5, 2.5e10, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(F.col("x").cast("string")).collect()] == [brute.java_double(v) for v in values]


def test_text_after_a_json_value_is_invalid(spark):
    values = ['{"deviceId":1}{"deviceId":2}', '{"deviceId":1}}', '{"deviceId":1} x }', "1 2", "1,2", "", ' {"a":1} ', '"a"', "null"]
    rows = records(spark, [(0, i, BASE_MS, v) for i, v in enumerate(values)])
    kinds = [r.value_type for r in topic.json_messages(rows).orderBy("offset").collect()]
    assert kinds == [None] * 6 + ["object", "string", "null"]
    assert decode.coerced_fields(rows).count() == 1


@pytest.mark.parametrize("number, as_long, as_double", [
    ("9223372036854775807", 9223372036854775807, 9.223372036854775807e18), ("9223372036854775808", 0, 9.223372036854775808e18),
    ("-9223372036854775809", 0, -9.223372036854775809e18), ("2.9999999", 2, 2.9999999), ("-2.5", -2, -2.5),
    ('"NaN"', 0, 0.0), ('"Infinity"', 0, 0.0), ('"12d"', 0, 0.0), ('"1e2"', 100, 100.0), ('"7"', 7, 7.0), ("true", 1, 1.0),
    ("null", 0, 0.0), ("[1]", 0, 0.0)])
def test_lenient_numbers_are_exact(spark, number, as_long, as_double):
    rows = records(spark, [(0, 0, BASE_MS, f'{{"deviceId":{number},"temperature":{number}}}')])
    got = decode.coerced_fields(rows).first()
    assert (got.deviceId, got.temperature, got.humidity) == (as_long, as_double, None)


def test_partitions_that_start_late_leave_emitted_windows_alone(spark, tmp_path):
    from dataclasses import replace

    from eventide.streaming import sensor_windows
    from eventide.streaming.state import StepLog

    job = replace(sensor_windows.TOPIC_JOB, partitions=frozenset({0, 1}))
    log = StepLog(str(tmp_path))
    first = records(spark, [(0, i, BASE_MS, reading(1, BASE_MS + 6000 * i, 1.0, 2.0)) for i in range(6)])
    sensor_windows.window_step(first, 0, log, job)
    assert sensor_windows.read_summaries(spark, str(tmp_path)).count() == 0
    late = records(spark, [(1, 0, BASE_MS, reading(1, BASE_MS, 9.0, 2.0)), (1, 1, BASE_MS, reading(1, BASE_MS + 40000, 9.0, 2.0))])
    sensor_windows.window_step(late, 1, log, job)
    got = {r.window_start: sorted(r.temperatureList) for r in sensor_windows.read_summaries(spark, str(tmp_path)).collect()}
    assert sorted(map(len, got.values())) == [1, 2, 3] and got[min(got)] == [1.0, 1.0, 9.0]
