"""Decoding sensor payloads into typed readings, and reporting what is rejected.

One classification gives every record either a reading or a rejection
reason, so accepted and rejected rows together cover the input exactly once.
A record is accepted when its value is UTF-8 JSON whose top level is an object
holding the required exact-case keys, whatever their values; the values are
converted leniently (see :mod:`eventide.functions.json`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import (
    first_char,
    is_whole,
    lenient_double_of,
    lenient_long_of,
    parse_sealed,
    sealed_field,
)
from eventide.functions.text import utf8_text
from eventide.functions.time import millis_in_range, millis_to_timestamp
from eventide.session import configure

# Fields of a reading, with their types, in payload-check order.
READING_FIELDS = (("deviceId", "long"), ("temperature", "double"), ("humidity", "double"), ("timestamp", "long"))
TIMESTAMPED_KEYS = ("deviceId", "temperature", "humidity", "timestamp")
UNTIMESTAMPED_KEYS = ("deviceId", "temperature", "humidity")

# Outcome names of the classification, in the order they are checked.
ACCEPTED = "accepted"
TOMBSTONE = "tombstone"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
TIMESTAMP_OUT_OF_RANGE = "timestamp_out_of_range"


def missing_reason(key: str) -> str:
    return f"missing_{key}"


def parse_payloads(records: DataFrame, fields: tuple[str, ...] = tuple(n for n, _ in READING_FIELDS)) -> DataFrame:
    """Add the parsed payload and each field's own VARIANT, each computed once per row.

    Columns added: ``_first`` (the value's first character), ``_sealed``,
    ``_valid`` (the payload is one complete UTF-8 JSON value),
    ``_object`` (the payload is a JSON object) and ``_f_<name>`` per field
    (null when the key is absent). Later projections only read these columns,
    so the payload is parsed once.
    """
    configure(records.sparkSession)
    text = F.col("value").cast("string")
    staged = records.withColumns({"_first": first_char(text), "_sealed": F.when(
        F.call_function("is_valid_utf8", text), parse_sealed(text))})
    staged = staged.withColumn("_valid", F.coalesce(is_whole("_sealed", text), F.lit(False)))
    staged = staged.withColumn("_object", F.col("_valid") & (F.col("_first") == "{"))
    return staged.withColumns(
        {f"_f_{name}": F.when(F.col("_object"), sealed_field("_sealed", name)) for name in fields}
    )


def _convert(name: str, kind: str) -> Column:
    field = F.col(f"_f_{name}")
    return lenient_long_of(field) if kind == "long" else lenient_double_of(field)


def classify_sensor_records(
    records: DataFrame, require_timestamp: bool = True, keep_payload_timestamp: bool = False
) -> DataFrame:
    """Every record with its decoded fields and its rejection ``reason`` (null when accepted).

    Columns: partition, offset, record_time (the record timestamp),
    ``payload`` (UTF-8 text of rejected records, U+FFFD for invalid bytes), ``reason``, and
    ``deviceId``, ``temperature``, ``humidity``, ``timestamp`` (filled for
    accepted records). With ``require_timestamp`` the payload needs a
    ``timestamp`` key inside years 1 to 9999 as epoch milliseconds; without it
    the payload timestamp is ignored and null. ``keep_payload_timestamp`` adds
    ``payload_ms``: the payload's timestamp key converted leniently, null when
    absent, for accepted records.
    """
    keys = TIMESTAMPED_KEYS if require_timestamp else UNTIMESTAMPED_KEYS
    parsed = parse_payloads(records)
    converted = parsed.withColumns({f"_c_{name}": _convert(name, kind) for name, kind in READING_FIELDS})

    reason = F.when(F.col("value").isNull(), F.lit(TOMBSTONE)).when(~F.col("_valid"), F.lit(INVALID_JSON))
    reason = reason.when(~F.col("_object"), F.lit(NOT_OBJECT))
    for key in keys:
        reason = reason.when(F.col(f"_f_{key}").isNull(), F.lit(missing_reason(key)))
    if require_timestamp:
        reason = reason.when(~millis_in_range(F.col("_c_timestamp")), F.lit(TIMESTAMP_OUT_OF_RANGE))

    out = converted.withColumn("reason", reason)
    out = out.withColumn("payload", F.when(F.col("reason").isNotNull(), utf8_text("value")))
    fields = []
    for name, _ in READING_FIELDS:
        if name == "timestamp" and not require_timestamp:
            fields.append(F.lit(None).cast("bigint").alias(name))
        else:
            fields.append(F.when(F.col("reason").isNull(), F.col(f"_c_{name}")).alias(name))
    if keep_payload_timestamp:
        fields.append(F.when(F.col("reason").isNull(), F.col("_c_timestamp")).alias("payload_ms"))
    row = F.struct(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        "payload",
        "reason",
        *fields,
    )
    # The classified row leaves through a one-row generator. Filters on its
    # outputs (such as reason IS NULL) then stay above it instead of being
    # rewritten into the parse below, which would parse every payload again
    # inside the predicate.
    return out.select(F.inline(F.array(row)))


def readings(classified: DataFrame) -> DataFrame:
    """Accepted readings: partition, offset, record_time and the four converted fields."""
    return classified.where(F.col("reason").isNull()).select(
        "partition", "offset", "record_time", "deviceId", "temperature", "humidity", "timestamp"
    )


def rejections(classified: DataFrame) -> DataFrame:
    """Rejected records: partition, offset, record_time, payload and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "record_time", "payload", "reason"
    )


def timestamped_readings(records: DataFrame) -> DataFrame:
    """Readings that must carry deviceId, temperature, humidity and timestamp."""
    return readings(classify_sensor_records(records, require_timestamp=True))


def untimestamped_readings(records: DataFrame) -> DataFrame:
    """Readings that need deviceId, temperature and humidity; timestamp is always null."""
    return readings(classify_sensor_records(records, require_timestamp=False))


def with_payload_event_time(readings_df: DataFrame) -> DataFrame:
    """Add event_time: the payload timestamp as epoch milliseconds in UTC."""
    return readings_df.withColumn("event_time", millis_to_timestamp("timestamp"))


def coerced_fields(records: DataFrame) -> DataFrame:
    """Lenient extraction of each field from every JSON-object payload.

    A field is null only when its exact-case key is absent; a present key
    always yields a number.
    """
    return (
        parse_payloads(records)
        .where(F.col("_object"))
        .select("partition", "offset", *[_convert(n, k).alias(n) for n, k in READING_FIELDS])
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Rows and distinct (partition, offset) records per decoding outcome."""
    return (
        classified.withColumn("outcome", F.coalesce("reason", F.lit(ACCEPTED)))
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("partition", "offset").alias("distinct_records"),
        )
    )
