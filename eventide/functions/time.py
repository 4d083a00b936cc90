"""Event time and tumbling-window bounds as column expressions.

Times travel as epoch milliseconds (bigint) inside the jobs and are shown as
TIMESTAMP columns. All arithmetic is on integers, so it does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the range of instants a payload timestamp may name.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millis_in_range(ms: Column | str) -> Column:
    """True when epoch milliseconds lie within years 1 to 9999."""
    m = _c(ms)
    return m.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def millis_to_timestamp(ms: Column | str) -> Column:
    """TIMESTAMP for epoch milliseconds; null when out of range instead of failing."""
    m = _c(ms)
    return F.when(millis_in_range(m), F.timestamp_millis(m))


def timestamp_to_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_c(ts))


def window_start_millis(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms`` (floor, also before 1970)."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(int(size_ms)))


def interval_millis(size: int | str) -> int:
    """Milliseconds of a size given as an int (ms) or a string like '10 seconds'."""
    if isinstance(size, int):
        return size
    amount, unit = str(size).split()
    factor = {
        "millisecond": 1, "milliseconds": 1, "ms": 1,
        "second": 1000, "seconds": 1000, "s": 1000,
        "minute": 60_000, "minutes": 60_000,
        "hour": 3_600_000, "hours": 3_600_000,
    }[unit.lower()]
    return int(float(amount) * factor)
