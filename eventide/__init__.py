"""eventide: keyed, event-time analytics on topic records with PySpark.

The library reads message-topic records (key, value, topic, partition, offset,
timestamp, timestampType) from a topic or from tables holding the same schema,
decodes JSON sensor payloads and text lines, applies per-partition watermarks
and late-data rules, summarizes devices over tumbling windows, keeps running
word counts, and delivers results to topics, files or the console.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and it runs unchanged on a local
session or a large cluster.
"""

__version__ = "0.1.0"
