"""Field inventory, outliers and top words against plain Python over whole small tables."""

import statistics
from collections import Counter, defaultdict

import pytest

from eventide.operators.fields import field_inventory
from eventide.operators.outliers import outliers
from eventide.plans import devices, validation, word_count
from eventide.sources.topic import RECORD_SCHEMA, as_records
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of


def fields_of(raw, at=""):
    """(pointer, type) of a payload's value and everything in its objects."""
    yield at, brute.json_type(raw)
    value = brute.parse_json(raw)[1]
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from fields_of(brute.json.dumps(inner).encode(), at + "/" + key.replace("~", "~0").replace("/", "~1"))


def test_payload_fields(spark, tables):
    rows = {(r["topic"], r["partition"], r["offset"]): r for name in ("sensor_records", "gateway_records")
            for r in load_records(tables, name)}
    times = defaultdict(list)
    for r in rows.values():
        if brute.parse_json(r["value"])[0]:
            for field in fields_of(r["value"]):
                times[r["topic"], *field].append(r["timestamp_ms"])
    want = {(*key, len(ms), min(ms), max(ms)) for key, ms in times.items()}
    got = rows_of(validation.payload_fields(spark, tables))
    assert len(got) == len(want) and set(got) == want


def test_fields_of_odd_payloads(spark):
    """Payloads made up for the test: nested and empty objects, escapes, repeated keys, huge numbers."""
    payloads = ['{"a/b":{"~":[{"no":1}],"":null},"x":{}}', '{"k":1,"k":"last"}', '{"n":1e999,"m":' + "9" * 900 + "}",
                '"text"', "{broken", '{"\\u0061":true}', "{} {}", None]
    records = [(None, p and p.encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    got = Counter()
    for r in field_inventory(as_records(spark.createDataFrame(records, RECORD_SCHEMA))).collect():
        got[r.field, r.json_type] += r.records
    assert got == {("", "object"): 4, ("/a~1b", "object"): 1, ("/a~1b/~0", "array"): 1, ("/a~1b/", "null"): 1, ("/x", "object"): 1,
                   ("/k", "string"): 1, ("/n", "number"): 1, ("/m", "number"): 1, ("", "string"): 1, ("/a", "boolean"): 1}


def test_copies_are_told_apart_without_their_shapes(spark):
    record = (None, b'{"a":1}', "t", 0, 1, None, 0)
    plan = field_inventory(as_records(spark.createDataFrame([record] * 2, RECORD_SCHEMA)))._jdf.queryExecution().optimizedPlan()
    by_record = [line for line in plan.toString().splitlines() if "Aggregate [" in line and "offset#" in line]
    assert by_record and not any("shape#" in line for line in by_record)


def far_out(rows, factor):
    """(row, median, spread) of every row (key, value, ...) too far from its key's median."""
    groups = defaultdict(list)
    for key, value, *_ in rows:
        groups[key].append(value)
    middle = {k: statistics.median(v) for k, v in groups.items()}
    spread = {k: statistics.median(abs(x - middle[k]) for x in v) for k, v in groups.items()}
    return Counter((*r, middle[r[0]], spread[r[0]]) for r in rows if abs(r[1] - middle[r[0]]) > factor * spread[r[0]])


def test_temperature_outliers(spark, tables):
    readings = [(r["deviceId"], r["temperature"], r["partition"], r["offset"], r["timestamp"])
                for r in brute.readings(load_records(tables, "sensor_records"))]
    got = Counter((d, t, p, o, ms, m, s) for p, o, d, ms, t, m, s in rows_of(devices.temperature_outliers(spark, tables)))
    assert got == far_out(readings, 10)


@pytest.mark.parametrize("bucket", [0.01, 3, 1e6])
def test_outliers_at_any_bucket_width(spark, bucket):
    rows = [(1, 5.0), *[(2, x) for x in (1.0, 1.0, 1.0, 1.5)], *[(3, x / 7) for x in range(-9, 9)], (3, 900.0), (3, -1e300)]
    got = outliers(spark.createDataFrame(rows, "k int, v double"), "k", "v", 2.0, bucket)
    assert Counter((r.k, r.v, r.median, r.spread) for r in got.collect()) == far_out(rows, 2)


@pytest.mark.parametrize("k", [1, 10])
def test_top_words_by_window(spark, tables, k):
    counts = defaultdict(Counter)
    for r in load_records(tables, "text_records"):
        words = brute.split_tokens(brute.decode_line(r["value"]))
        if words:
            counts[r["timestamp_ms"] // 600_000 * 600_000].update(words)
    want = {(start, start + 600_000, rank, word, n) for start, words in counts.items()
            for rank, (word, n) in enumerate(sorted(words.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}
    got = rows_of(word_count.top_words_by_window(spark, tables, k=k))
    assert len(got) == len(want) and set(got) == want
