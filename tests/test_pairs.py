"""Matched sensor and gateway readings against plain Python, in one step and over restarts."""

import json
from collections import defaultdict
from pathlib import Path

from eventide.plans import streams
from eventide.streaming import state
from tests import brute
from tests.conftest import load_records
from tests.test_against_brute_force import rows_of

DELAY = 1_800_000


def in_time(rows, value_key):
    """Readings that are not late, by device; each record once."""
    found = defaultdict(dict)
    for r, ahead in zip(rows, brute.preceding_max(rows, value_key)):
        if r["reading"] and (ahead is None or r[value_key] >= ahead - DELAY):
            found[r["reading"]["deviceId"]][r["partition"], r["offset"]] = (r[value_key], r["reading"]["temperature"])
    return found


def expected(tables):
    sensor = [dict(r, reading=r, at=r["timestamp"]) for r in brute.readings(load_records(tables, "sensor_records"))]
    gateway = [dict(r, reading=brute.classify(r, False)[1], at=r["timestamp_ms"]) for r in load_records(tables, "gateway_records")]
    sensor, gateway = in_time(sensor, "at"), in_time(gateway, "at")
    return {(device, *a, at, t, *b, other, u) for device, rows in sensor.items() for a, (at, t) in rows.items()
            for b, (other, u) in gateway.get(device, {}).items() if abs(at - other) <= 1000}


def test_pairs_in_one_step(spark, tables):
    got = rows_of(streams.sensor_gateway_pairs(spark, tables))
    assert len(got) == len(set(got)) and set(got) == expected(tables)
