"""Straightforward single-process versions of the job rules, used to check the Spark plans.

Everything here is plain Python over lists of rows, written for clarity, not
speed, and shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

MIN_MS = -62135596800000
MAX_MS = 253402300799999
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
NUMERIC = re.compile(r"^[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?)$")
INTEGRAL = re.compile(r"^[+-]?\d+$")


def _reject_constant(name):
    raise ValueError(name)


def parse_json(raw: bytes | None):
    """(ok, value): strict UTF-8 and strict JSON; repeated keys keep the last value."""
    if raw is None:
        return False, None
    try:
        text = bytes(raw).decode("utf-8")
        return True, json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return False, None


def json_type(raw):
    ok, v = parse_json(raw)
    if not ok:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def to_double(x) -> float:
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and NUMERIC.match(x.strip()):
        return float(x.strip())
    return 0.0


def to_long(x) -> int:
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x if LONG_MIN <= x <= LONG_MAX else 0
    if isinstance(x, float):
        if math.isfinite(x) and LONG_MIN <= x < 2.0**63:
            return int(x)
        return 0
    if isinstance(x, str):
        s = x.strip()
        if INTEGRAL.match(s):
            return to_long(int(s))
        if NUMERIC.match(s):
            return to_long(float(s))
    return 0


def classify(rec: dict, require_timestamp: bool):
    """(reason or None, reading dict or None) for one record dict."""
    if rec["value"] is None:
        return "tombstone", None
    ok, obj = parse_json(rec["value"])
    if not ok:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    keys = ["deviceId", "temperature", "humidity"] + (["timestamp"] if require_timestamp else [])
    for k in keys:
        if k not in obj:
            return f"missing_{k}", None
    reading = {
        "deviceId": to_long(obj["deviceId"]),
        "temperature": to_double(obj["temperature"]),
        "humidity": to_double(obj["humidity"]),
        "timestamp": to_long(obj["timestamp"]) if require_timestamp else None,
        "payload_ms": to_long(obj["timestamp"]) if "timestamp" in obj else None,
    }
    if require_timestamp and not (MIN_MS <= reading["timestamp"] <= MAX_MS):
        return "timestamp_out_of_range", None
    return None, reading


def record_ms(rec) -> int:
    return rec["timestamp_ms"]


def readings(recs, require_timestamp=True):
    out = []
    for r in recs:
        reason, reading = classify(r, require_timestamp)
        if reason is None:
            out.append({**r, **reading})
    return out


def preceding_max(rows, value_key):
    """Max of value over rows of the same partition with a smaller offset, per row (by index)."""
    by_part = defaultdict(list)
    for i, r in enumerate(rows):
        by_part[r["partition"]].append(i)
    result = [None] * len(rows)
    for idxs in by_part.values():
        idxs.sort(key=lambda i: rows[i]["offset"])
        best = None
        j = 0
        while j < len(idxs):
            k = j
            off = rows[idxs[j]]["offset"]
            while k < len(idxs) and rows[idxs[k]]["offset"] == off:
                result[idxs[k]] = best
                k += 1
            for t in range(j, k):
                v = rows[idxs[t]][value_key]
                best = v if best is None else max(best, v)
            j = k
    return result


def window_start(ms, size):
    return ms - (ms % size)


def final_watermark(rows, value_key):
    mx = {}
    for r in rows:
        p = r["partition"]
        mx[p] = max(mx.get(p, r[value_key]), r[value_key])
    return min(mx.values()) if mx else None


def summaries(rows, size, with_means=True):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["deviceId"], window_start(r["event_ms"], size))].append(r)
    out = {}
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r["partition"], r["offset"]), reverse=True)
        temps = [r["temperature"] for r in rs]
        hums = [r["humidity"] for r in rs]
        s = {"count": len(rs), "temperatureList": temps, "humidityList": hums}
        if with_means:
            acc_t = 0.0
            for x in temps:
                acc_t += x
            acc_h = 0.0
            for x in hums:
                acc_h += x
            s["avgTemperatures"] = acc_t / len(rs)
            s["avgHumidity"] = acc_h / len(rs)
        out[key] = s
    return out


def topic_job(recs, size=10_000):
    """(marked readings, emitted summaries by key, final watermark) of the topic job."""
    rs = readings(recs, True)
    for r in rs:
        r["event_ms"] = r["timestamp"]
    wms = preceding_max(rs, "event_ms")
    for r, w in zip(rs, wms):
        r["watermark_ms"] = w
        ws = window_start(r["event_ms"], size)
        r["window_start_ms"] = ws
        r["late"] = w is not None and ws + size <= w
    kept = [r for r in rs if not r["late"]]
    fw = final_watermark(rs, "event_ms")
    summ = summaries(kept, size)
    emitted = {k: v for k, v in summ.items() if k[1] + size <= fw}
    return rs, emitted, fw


def file_job(recs, size=20_000, delay=5_000):
    allrows = [dict(r, event_ms=r["timestamp_ms"]) for r in recs]
    wms = preceding_max(allrows, "event_ms")
    marked = []
    for r, w in zip(allrows, wms):
        reason, reading = classify(r, False)
        if reason is not None:
            continue
        m = {**r, **reading}
        m["watermark_ms"] = None if w is None else w - delay
        ws = window_start(m["event_ms"], size)
        m["window_start_ms"] = ws
        m["late"] = m["watermark_ms"] is not None and ws + size <= m["watermark_ms"]
        marked.append(m)
    fw = final_watermark(allrows, "event_ms") - delay
    kept = [m for m in marked if not m["late"]]
    summ = summaries(kept, size, with_means=False)
    written = {k: v for k, v in summ.items() if k[1] + size <= fw}
    return marked, written, fw


def decode_line(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def split_tokens(line):
    if line is None:
        return []
    if line == "":
        return [""]
    t = line.rstrip(" ")
    return [] if t == "" else t.split(" ")


def running_counts(recs):
    ordered = sorted(recs, key=lambda r: (r["partition"], r["offset"]))
    counts = Counter()
    out = []
    for r in ordered:
        if r["value"] is None:
            continue
        for pos, w in enumerate(split_tokens(decode_line(r["value"]))):
            counts[w] += 1
            out.append((r["partition"], r["offset"], pos, w, counts[w]))
    return out


def java_double(x: float) -> str:
    """A double the way the JVM prints it (shortest repr, E form outside [1e-3, 1e7))."""
    if x != x:
        return "NaN"
    if x in (math.inf, -math.inf):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(abs(x))
    sign = "-" if x < 0 else ""
    mant, _, exp = r.partition("e")
    digits = mant.replace(".", "")
    point = mant.index(".") if "." in mant else len(mant)
    e10 = (int(exp) if exp else 0) + point - 1
    digits = digits.lstrip("0")
    e10 -= len(mant.replace(".", "")) - len(mant.replace(".", "").lstrip("0")) if "." in mant and mant.startswith("0") else 0
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if e10 >= 0:
            ip = digits[: e10 + 1].ljust(e10 + 1, "0")
            fp = digits[e10 + 1:] or "0"
        else:
            ip = "0"
            fp = "0" * (-e10 - 1) + digits
        return f"{sign}{ip}.{fp}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e10}"


def summary_line(device, s):
    t = ", ".join(java_double(v) for v in s["temperatureList"])
    h = ", ".join(java_double(v) for v in s["humidityList"])
    return f"SensorAggregatedResult({device},{s['count']},List({t}),List({h}))"
