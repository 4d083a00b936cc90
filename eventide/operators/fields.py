"""Which fields JSON payloads really have."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.json import parse_json_bytes
from eventide.session import configure, stage

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def payload_shape(text: str) -> str:
    """JSON list of [JSON Pointer, type] for a payload and all it holds, in order; arrays are not entered."""
    found, pending = [], [("", json.loads(text, parse_int=float, strict=False))]
    while pending:
        at, value = pending.pop()
        found.append([at, KINDS[type(value)]])
        if isinstance(value, dict):
            pending += [(f"{at}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items()]
    return json.dumps(sorted(found))


def field_inventory(records: DataFrame) -> DataFrame:
    """For each topic, JSON field and type: how many records have it, and when the first and last of them came.

    Copies of a record count once, and payloads that are not valid JSON do not count.
    Devices send few different shapes, so records are counted by shape, and only
    the shapes are taken apart into fields.
    """
    configure(records.sparkSession)
    shape = F.pandas_udf(lambda texts: pd.Series([payload_shape(t) for t in texts], dtype=object), "string")
    valid = records.where(parse_json_bytes("value").isNotNull())
    shaped = stage(valid.select("topic", "partition", "offset", "timestamp", shape(F.col("value").cast("string")).alias("shape")),
                   "payload_shapes")
    # Copies are told apart by a short digest of topic and shape, so a record takes little memory.
    digest = F.substring(F.unhex(F.sha2(F.concat("topic", F.lit("\n"), "shape"), 256)), 1, 16).alias("digest")
    once = shaped.select(digest, "partition", "offset", "timestamp").distinct()
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    counted = once.withColumns({"first_seen": F.col("timestamp"), "last_seen": F.col("timestamp")}).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), *span)
    shapes = counted.join(shaped.select("topic", "shape").distinct().select("topic", "shape", digest), "digest")
    fields = shapes.withColumn("at", F.explode(F.from_json("shape", "array<array<string>>")))
    return fields.groupBy("topic", F.col("at")[0].alias("field"), F.col("at")[1].alias("json_type")).agg(
        F.sum("n").alias("records"), *span)
