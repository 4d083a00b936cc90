"""Every batch query against the single-process rules of tests/brute.py, on whole small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans import event_time, file_job, offsets, topic_job, validation, word_count
from tests import brute
from tests.conftest import load_records


def rows_of(df):
    """Collect with every TIMESTAMP column as epoch milliseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_millis(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def sensor(tables):
    return load_records(tables, "sensor_records")


@pytest.fixture(scope="module")
def gateway(tables):
    return load_records(tables, "gateway_records")


@pytest.fixture(scope="module")
def text(tables):
    return load_records(tables, "text_records")


def test_readings_timestamped(spark, tables, sensor):
    got = Counter(rows_of(validation.readings_timestamped(spark, tables)))
    want = Counter(
        (r["partition"], r["offset"], r["deviceId"], r["temperature"], r["humidity"], r["timestamp"])
        for r in brute.readings(sensor, True)
    )
    assert got == want


def test_rejected_cover_input_exactly_once(spark, tables, sensor):
    rejected = rows_of(validation.readings_rejected(spark, tables))
    accepted = rows_of(validation.readings_timestamped(spark, tables))
    assert len(rejected) + len(accepted) == len(sensor)
    want = Counter()
    for r in sensor:
        reason, _ = brute.classify(r, True)
        if reason:
            want[(r["partition"], r["offset"], r["timestamp_ms"], brute.decode_line(r["value"]), reason)] += 1
    assert Counter(rejected) == want


def test_readings_untimestamped_and_rejects(spark, tables, gateway):
    got = Counter(rows_of(validation.readings_untimestamped(spark, tables)))
    want = Counter(
        (r["partition"], r["offset"], r["timestamp_ms"], r["deviceId"], r["temperature"], r["humidity"], None)
        for r in brute.readings(gateway, False)
    )
    assert got == want
    rejected = Counter(x[4] for x in rows_of(validation.readings_rejected_untimestamped(spark, tables)))
    want_rej = Counter(brute.classify(r, False)[0] for r in gateway) - Counter({None: 10**9})
    assert rejected == Counter({k: v for k, v in want_rej.items() if k})


def test_reject_reason_counts(spark, tables, sensor):
    got = {o: (n, d) for o, n, d in rows_of(validation.reject_reason_counts(spark, tables))}
    want_n, want_d = Counter(), {}
    for r in sensor:
        o = brute.classify(r, True)[0] or "accepted"
        want_n[o] += 1
        want_d.setdefault(o, set()).add((r["partition"], r["offset"]))
    assert got == {o: (want_n[o], len(want_d[o])) for o in want_n}
    assert sum(n for n, _ in got.values()) == len(sensor)


def test_readings_coerced(spark, tables, sensor):
    got = Counter(rows_of(validation.readings_coerced(spark, tables)))
    want = Counter()
    for r in sensor:
        ok, obj = brute.parse_json(r["value"])
        if ok and isinstance(obj, dict):
            def get(k, f):
                return f(obj[k]) if k in obj else None
            want[(r["partition"], r["offset"], get("deviceId", brute.to_long), get("temperature", brute.to_double),
                  get("humidity", brute.to_double), get("timestamp", brute.to_long))] += 1
    assert got == want


def test_json_messages(spark, tables, sensor):
    got = Counter((p, o, vt, kt) for p, o, _, _, vt, kt in rows_of(validation.json_messages(spark, tables)))
    want = Counter((r["partition"], r["offset"], brute.json_type(r["value"]), brute.json_type(r["key"])) for r in sensor)
    assert got == want


def test_text_messages_and_invalid(spark, tables, text):
    got = Counter(rows_of(validation.text_messages(spark, tables)))
    want = Counter((r["partition"], r["offset"], r["timestamp_ms"], brute.decode_line(r["value"])) for r in text)
    assert got == want
    invalid = Counter(rows_of(validation.text_records_invalid(spark, tables)))
    want_inv = Counter()
    for r in text:
        if r["value"] is None:
            want_inv[(r["partition"], r["offset"], r["timestamp_ms"], "tombstone", None)] += 1
        else:
            try:
                bytes(r["value"]).decode("utf-8")
            except UnicodeDecodeError:
                want_inv[(r["partition"], r["offset"], r["timestamp_ms"], "invalid_utf8", len(r["value"]))] += 1
    assert invalid == want_inv


def test_redelivered_and_dedup(spark, tables, sensor):
    ids = Counter((r["topic"], r["partition"], r["offset"]) for r in sensor)
    got = {(t, p, o): c for t, p, o, c in rows_of(validation.redelivered_records(spark, tables))}
    assert got == {k: c for k, c in ids.items() if c > 1}
    dedup = rows_of(validation.dedup_redelivered_records(spark, tables))
    assert len(dedup) == len(ids)
    assert {(t, p, o) for _, _, t, p, o, _, _ in dedup} == set(ids)


def test_ingest_law(spark, tables, sensor):
    got = rows_of(validation.sensor_readings_ingest(spark, tables))
    want = brute.readings(sensor, True)
    assert len(got) == len(want)
    assert all(row[6] == row[5] for row in got)  # event_time equals the payload timestamp


def test_watermarks_and_late_rows_topic(spark, tables, sensor):
    marked, emitted, fw = brute.topic_job(sensor)
    got_wm = Counter(rows_of(event_time.watermark_monotonic(spark, tables)))
    assert got_wm == Counter((r["partition"], r["offset"], r["deviceId"], r["event_ms"], r["watermark_ms"]) for r in marked)
    late = Counter(rows_of(event_time.late_readings_topic(spark, tables)))
    assert late == Counter(
        (r["partition"], r["offset"], r["deviceId"], r["event_ms"], r["window_start_ms"], r["watermark_ms"])
        for r in marked if r["late"]
    )
    ooo = Counter(rows_of(event_time.out_of_order_readings(spark, tables)))
    assert ooo == Counter(
        (r["partition"], r["offset"], r["deviceId"], r["event_ms"], r["watermark_ms"] - r["event_ms"])
        for r in marked if r["watermark_ms"] is not None and r["event_ms"] < r["watermark_ms"]
    )


def test_lateness_by_device(spark, tables, sensor):
    marked, _, _ = brute.topic_job(sensor)
    want = {}
    for r in marked:
        a = want.setdefault(r["deviceId"], [0, 0, 0])
        a[0] += 1
        a[1] += r["watermark_ms"] is not None and r["event_ms"] < r["watermark_ms"]
        a[2] += r["late"]
    got = {d: (a, o, l, k) for d, a, o, l, k in rows_of(event_time.lateness_by_device(spark, tables))}
    assert got == {d: (a, o, l, a - l) for d, (a, o, l) in want.items()}


def test_topic_job_emitted(spark, tables, sensor):
    _, emitted, fw = brute.topic_job(sensor)
    got = rows_of(topic_job.sensor_windows_topic_to_topic(spark, tables))
    import json as _json
    got_map = {}
    for d, ws, we, c, tl, hl, at, ah, msg in got:
        assert we - ws == 10_000
        m = _json.loads(msg)
        assert list(m) == ["deviceId", "count", "temperatureList", "avgTemperatures", "humidityList", "avgHumidity"]
        assert (m["deviceId"], m["count"], m["temperatureList"], m["avgTemperatures"]) == (d, c, tl, at)
        got_map[(d, ws)] = {"count": c, "temperatureList": tl, "humidityList": hl, "avgTemperatures": at, "avgHumidity": ah}
    assert got_map == emitted
    closed = rows_of(event_time.closed_windows(spark, tables))
    assert {(d, ws): k for d, ws, _, k, s in closed if s == "closed"} == {k: v["count"] for k, v in emitted.items()}


def test_file_job(spark, tables, gateway):
    marked, written, fw = brute.file_job(gateway)
    got = rows_of(file_job.sensor_windows_to_files(spark, tables))
    got_map = {(d, ws): {"count": c, "temperatureList": tl, "humidityList": hl} for d, ws, _, c, tl, hl, _ in got}
    assert got_map == written
    lines = {(d, ws): line for d, ws, _, _, _, _, line in got}
    assert lines == {k: brute.summary_line(k[0], v) for k, v in written.items()}
    late = Counter(rows_of(event_time.late_readings_files(spark, tables)))
    assert late == Counter(
        (m["partition"], m["offset"], m["deviceId"], m["event_ms"], m["window_start_ms"], m["watermark_ms"])
        for m in marked if m["late"]
    )
    closed = rows_of(event_time.closed_windows_files(spark, tables))
    assert {(d, ws): k for d, ws, _, k, s in closed if s == "closed"} == {k: v["count"] for k, v in written.items()}


def test_watermark_bounded(spark, tables, gateway):
    rows = [dict(r, event_ms=r["timestamp_ms"]) for r in gateway]
    wms = brute.preceding_max(rows, "event_ms")
    want = Counter((r["partition"], r["offset"], r["event_ms"], None if w is None else w - 5000) for r, w in zip(rows, wms))
    assert Counter(rows_of(event_time.watermark_bounded(spark, tables))) == want


def test_window_summaries(spark, tables, sensor, gateway):
    rs = brute.readings(sensor, True)
    for r in rs:
        r["event_ms"] = r["timestamp"]
    want = brute.summaries(rs, 10_000)
    got = {(d, ws): {"count": c, "temperatureList": tl, "humidityList": hl, "avgTemperatures": at, "avgHumidity": ah}
           for d, ws, _, c, tl, hl, at, ah in rows_of(event_time.window_summary_10s(spark, tables))}
    assert got == want
    means = rows_of(event_time.window_means(spark, tables))
    for d, ws, _, c, at, ah in means:
        assert c == want[(d, ws)]["count"]
        assert at == pytest.approx(want[(d, ws)]["avgTemperatures"], rel=1e-12, abs=1e-9)
        assert ah == pytest.approx(want[(d, ws)]["avgHumidity"], rel=1e-12, abs=1e-9)
    counts = {(d, ws): c for d, ws, _, c in rows_of(event_time.window_counts(spark, tables))}
    assert counts == {k: v["count"] for k, v in want.items()}
    rows = rows_of(event_time.device_window_rows(spark, tables))
    assert {(d, ws): [x["temperature"] for x in rd] for d, ws, _, rd in rows} == {k: v["temperatureList"] for k, v in want.items()}
    gr = brute.readings(gateway, False)
    for r in gr:
        r["event_ms"] = r["timestamp_ms"]
    want20 = brute.summaries(gr, 20_000, with_means=False)
    got20 = {(d, ws): {"count": c, "temperatureList": tl, "humidityList": hl}
             for d, ws, _, c, tl, hl in rows_of(event_time.window_summary_20s(spark, tables))}
    assert got20 == want20
    lines = {(d, ws): line for d, ws, line in rows_of(file_job.summary_text_lines(spark, tables))}
    assert lines == {k: brute.summary_line(k[0], v) for k, v in want20.items()}


def test_legacy_and_json_messages(spark, tables, sensor):
    import json as _json
    rs = brute.readings(sensor, True)
    for r in rs:
        r["event_ms"] = r["timestamp"]
    want = brute.summaries(rs, 10_000)
    legacy = {(d, ws): m for d, ws, m in rows_of(topic_job.summary_legacy_message(spark, tables))}
    for (d, ws), s in want.items():
        t = ", ".join(brute.java_double(x) for x in s["temperatureList"])
        h = ", ".join(brute.java_double(x) for x in s["humidityList"])
        expected = (f'{{"deviceId" : {d}, "count" : {s["count"]}, "temperatureList" : List({t}), '
                    f'"avgTemperatures" : {brute.java_double(s["avgTemperatures"])}, "humidityList" : List({h}), '
                    f'"avgHumidity" : {brute.java_double(s["avgHumidity"])}}}')
        assert legacy[(d, ws)] == expected
    js = {(d, ws): _json.loads(m) for d, ws, m in rows_of(topic_job.summary_json(spark, tables))}
    assert {k: (v["count"], v["temperatureList"], v["avgHumidity"]) for k, v in js.items()} == {
        k: (v["count"], v["temperatureList"], v["avgHumidity"]) for k, v in want.items()}


def test_word_tokens_totals_running(spark, tables, text):
    want_tokens = Counter()
    for r in text:
        for pos, w in enumerate(brute.split_tokens(brute.decode_line(r["value"]))):
            want_tokens[(r["partition"], r["offset"], pos, w)] += 1
    assert Counter(rows_of(word_count.word_tokens(spark, tables))) == want_tokens
    totals = Counter()
    for (_, _, _, w), n in want_tokens.items():
        totals[w] += n
    assert dict(rows_of(word_count.word_totals(spark, tables))) == dict(totals)
    assert dict(rows_of(word_count.word_count_lines(spark, tables))) == {w: f"({w},{n})" for w, n in totals.items()}
    running = Counter(tuple(r[:5]) for r in rows_of(word_count.running_word_count(spark, tables)))
    assert running == Counter(brute.running_counts(text))


def test_word_totals_exactly_once(spark, tables, text):
    seen, totals = set(), Counter()
    for r in text:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        for w in brute.split_tokens(brute.decode_line(r["value"])):
            totals[w] += 1
    assert dict(rows_of(word_count.word_totals_exactly_once(spark, tables))) == dict(totals)


def test_offsets(spark, tables):
    commits = load_records_plain(tables, "consumer_offsets")
    latest = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        cand = (c["committed_at"], c["committed_offset"])
        latest[k] = max(latest.get(k, cand), cand)
    got = {(g, t, p): (o, a) for g, t, p, o, a, _ in rows_of(offsets.latest_committed_offsets(spark, tables))}
    assert got == {k: (v[1], int(round(v[0].timestamp() * 1000))) for k, v in latest.items()}
    sensor = load_records(tables, "sensor_records")
    resumed = rows_of(offsets.resume_from_committed_offsets(spark, tables))
    pos = {k[2]: v[1] for k, v in latest.items() if k[0] == "sensor-summary" and k[1] == "sensor-readings"}
    want = [r for r in sensor if r["partition"] in pos and r["offset"] >= pos[r["partition"]]]
    assert len(resumed) == len(want)
    lag = {(g, p): (ls, e, co, l) for g, _, p, ls, e, co, l in rows_of(offsets.consumer_lag(spark, tables))}
    bounds = {}
    for r in sensor:
        lo, hi = bounds.get(r["partition"], (r["offset"], r["offset"]))
        bounds[r["partition"]] = (min(lo, r["offset"]), max(hi, r["offset"]))
    for p, (lo, hi) in bounds.items():
        co = pos.get(p)
        assert lag[("sensor-summary", p)] == (lo, hi + 1, co, hi + 1 - (co if co is not None else lo))


def load_records_plain(folder, name):
    import pyarrow.parquet as pq
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
