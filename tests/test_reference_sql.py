"""Queries against their reference SQL, run by DuckDB over the same tables."""

from collections import Counter
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans import event_time, offsets, streams, validation
from eventide.plans.reference_sql import reference_sql

QUERIES = {
    "latest_committed_offsets": offsets.latest_committed_offsets,
    "consumer_lag": offsets.consumer_lag,
    "redelivered_records": validation.redelivered_records,
    "event_time_record": event_time.event_time_record,
    "watermark_bounded": event_time.watermark_bounded,
    "resume_from_committed_offsets": offsets.resume_from_committed_offsets,
    "topic_archive": streams.topic_archive,
}
TABLES = ("sensor_records", "gateway_records", "text_records", "consumer_offsets")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def test_every_query_has_reference_sql():
    assert set(reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, tables, name):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in row) for row in con.sql(reference_sql()[name]).fetchall())
    df = QUERIES[name](spark, tables)
    cols = [F.unix_millis(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    got = Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())
    assert got == want
