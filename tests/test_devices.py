"""Sessions, smoothed values, thinned and joined readings against plain Python over whole small tables."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.operators import quantiles, windows
from eventide.operators.asof import latest_at
from eventide.plans import devices
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of


@pytest.fixture(scope="module")
def sensor(tables):
    return brute.readings(load_records(tables, "sensor_records"))


def by_device(readings, hours=False):
    groups = defaultdict(list)
    for r in readings:
        groups[r["deviceId"], r["timestamp"] // 3_600_000 if hours else None].append(
            (r["timestamp"], r["partition"], r["offset"], r["temperature"], r["humidity"]))
    return {key[0] if key[1] is None else key: sorted(rows) for key, rows in groups.items()}


def test_readings_thinned(spark, tables, sensor):
    want = set()
    for (device, _), rows in by_device(sensor, hours=True).items():
        kept = None
        for ms, p, o, t, h in rows:
            if kept is None or abs(t - kept[0]) > 1 or abs(h - kept[1]) > 5:
                kept = t, h
                want.add((p, o, device, ms, t, h))
    got = rows_of(devices.readings_thinned(spark, tables))
    assert len(got) == len(want) and set(got) == want


def test_window_function_gets_ordered_batches(spark):
    """A window that spans several batches arrives in order, and may give no row or many."""
    rows = spark.range(5000).select(
        (F.col("id") % 3).alias("deviceId"), F.lit(0).alias("window_start"), F.lit(1).alias("window_end"),
        ((F.col("id") * 7919) % 5000).alias("at")).repartition(7)

    def rising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [x for b in batches for x in b.column("at").to_pylist()]
        if len(seen) % 2 == 0:
            yield pa.RecordBatch.from_pydict({"rows": [len(seen)] * 2, "sorted": [seen == sorted(seen)] * 2})

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = windows.apply_to_window_rows(rows, rising, "rows long, sorted boolean", order=["at"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got)) == [(1666, True)] * 2


def test_times_in_any_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark.createDataFrame([(1, 5)], "deviceId int, ms long").select(
            "deviceId", *[F.timestamp_millis("ms").alias(c) for c in ("window_start", "window_end", "event_time")])
        got = windows.apply_to_window_rows(rows, lambda batches: batches, rows.schema, order=["event_time"])
        assert [r[1:] for r in rows_of(got)] == [(5, 5, 5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def means(rows):
    return len(rows), sum(r[3] for r in rows) / len(rows), sum(r[4] for r in rows) / len(rows)


def close(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_device_sessions(spark, tables, sensor):
    want = {}
    for device, rows in by_device(sensor).items():
        session = []
        for row in [*rows, None]:
            if session and (row is None or row[0] - session[-1][0] >= 60_000):
                want[device, session[0][0]] = (session[-1][0], *means(session))
                session = []
            session.append(row)
    close({(d, start): (end, *rest) for d, start, end, *rest in rows_of(devices.device_sessions(spark, tables))}, want)


def test_session_gap_is_exclusive(spark):
    times = [0, 59_999, 119_999, 179_998, 300_000]
    rows = spark.createDataFrame([(1, t, 1.0, 2.0) for t in times], "deviceId int, ms long, temperature double, humidity double")
    got = windows.sessions(rows.withColumn("event_time", F.timestamp_millis("ms")), 60_000)
    assert sorted(r[1:4] for r in rows_of(got)) == [(0, 59_999, 2), (119_999, 179_998, 2), (300_000, 300_000, 1)]


def test_sliding_means(spark, tables, sensor):
    groups = defaultdict(list)
    for device, rows in by_device(sensor).items():
        for row in rows:
            for back in range(30):
                groups[device, row[0] // 10_000 * 10_000 - back * 10_000].append(row)
    got = {(d, start): (end, *rest) for d, start, end, *rest in rows_of(devices.sliding_means(spark, tables))}
    close(got, {key: (key[1] + 300_000, *means(rows)) for key, rows in groups.items()})


@pytest.mark.parametrize("size, step", [(10, 4), (4, 10), (6, 6), (7, 3)])
def test_sliding_windows_of_any_size(spark, size, step):
    times = [-13, -1, 0, 3, 4, 9, 10, 25]
    rows = spark.createDataFrame([(1, t, float(t), 0.0) for t in times], "deviceId int, event_ms long, temperature double, humidity double")
    want = {(s, s + size, sum(s <= t < s + size for t in times)) for s in range(-20 * step, 20 * step, step)}
    assert {r[1:4] for r in rows_of(windows.sliding_means(rows, size, step))} == {w for w in want if w[2]}


def test_sliding_windows_are_not_grouped_again(spark):
    """Readings are summed in panes; what comes after holds no table of all windows in memory."""
    rows = spark.createDataFrame([(1, 5, 1.0, 2.0)], "deviceId int, event_ms long, temperature double, humidity double")
    plan = windows.sliding_means(rows, 300, 10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_gateway_reading_at_sensor_time(spark, tables, sensor):
    gateway = defaultdict(list)
    for r in brute.readings(load_records(tables, "gateway_records"), False):
        gateway[r["deviceId"]].append((r["timestamp_ms"], r["partition"], r["offset"], r["temperature"], r["humidity"]))
    want = Counter()
    for r in sensor:
        last = max((g for g in gateway[r["deviceId"]] if g[0] <= r["timestamp"]), default=(None,) * 5)
        want[r["partition"], r["offset"], r["deviceId"], r["timestamp"], r["temperature"], r["humidity"], last[0], *last[3:]] += 1
    assert Counter(rows_of(devices.gateway_reading_at_sensor_time(spark, tables))) == want


@pytest.mark.parametrize("bucket_ms", [1, 10, 1000])
def test_latest_at_any_bucket_size(spark, bucket_ms):
    others = spark.createDataFrame([(1, -5, 0, "a"), (1, 7, 1, "b"), (1, 7, 2, "c"), (None, 3, 0, "d")], "k int, ms long, o int, v string")
    rows = spark.createDataFrame([(1, -6), (1, -5), (1, 6), (1, 7), (1, 7), (1, 900), (2, 9), (None, 3)], "k int, ms long")
    got = latest_at(rows, others, "k", "ms", ["o"], ["v"], bucket_ms=bucket_ms).select("k", "ms", "latest.v").collect()
    assert Counter(map(tuple, got)) == Counter(
        [(1, -6, None), (1, -5, "a"), (1, 6, "a"), (1, 7, "c"), (1, 7, "c"), (1, 900, "c"), (2, 9, None), (None, 3, "d")])


def within_error(value, rank, values):
    """At most 2 % of the rows off the exact rank, and a value that occurs."""
    return (value in values and sum(v < value for v in values) <= (rank + 0.02) * len(values)
            and sum(v <= value for v in values) >= (rank - 0.02) * len(values))


def test_temperature_day_to_date(spark, tables, sensor):
    got = {r[:2]: r[2:] for r in rows_of(devices.temperature_day_to_date(spark, tables))}
    hours = {(r["deviceId"], r["timestamp"] // 3_600_000 * 3_600_000) for r in sensor}
    assert got.keys() == hours
    temperatures = defaultdict(list)
    for r in sensor:
        temperatures[r["deviceId"]].append((r["timestamp"], r["temperature"]))
    for (device, hour), (n, *values) in got.items():
        day = [t for ms, t in temperatures[device] if hour // 86_400_000 * 86_400_000 <= ms < hour + 3_600_000]
        assert n == len(day) and all(within_error(v, q, day) for v, q in zip(values, (0.05, 0.5, 0.95)))


def test_quantiles_of_any_hours(spark):
    rows = spark.range(200_000).select((F.col("id") % 2).alias("deviceId"), (F.col("id") * 100).alias("event_ms"),
                                       F.pmod(F.xxhash64("id"), F.lit(5000)).cast("double").alias("temperature"))
    summaries = quantiles.hourly_summaries(rows)
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    some = F.hour("hour_start").isin(0, 2, 5)
    values = defaultdict(list)
    for device, temperature in rows.where(F.hour(F.timestamp_millis("event_ms")).isin(0, 2, 5)).select(
            "deviceId", "temperature").collect():
        values[device].append(temperature)
    for device, n, p10, p90 in quantiles.span_quantiles(summaries.where(some), 0.1, 0.9).collect():
        assert n == len(values[device]) and within_error(p10, 0.1, values[device]) and within_error(p90, 0.9, values[device])
