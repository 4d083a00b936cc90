"""Consumer-group positions over the commit history and the topic tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.common import GATEWAY_TOPIC, SENSOR_TOPIC, TEXT_TOPIC, commits, records
from eventide.sources import offsets

# Which table each consumer group reads, with the topic name it commits under.
GROUP_TABLES = {
    "sensor-summary": (SENSOR_TOPIC, "sensor-readings"),
    "sensor-files": (GATEWAY_TOPIC, "gateway-raw"),
    "word-count": (TEXT_TOPIC, "text-lines"),
}


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every partition it committed."""
    return offsets.latest_commits(commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: log start, end, committed position and lag."""
    history = commits(spark, tables_dir)
    parts = [
        offsets.consumer_lag(records(spark, tables_dir, table), history, group)
        for group, (table, _) in GROUP_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def consumer_lag_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of every group and partition at each of its commits."""
    topics = [records(spark, tables_dir, table) for table, _ in GROUP_TABLES.values()]
    return offsets.lag_at_commits(reduce(DataFrame.unionByName, topics), commits(spark, tables_dir))


def resume_from_committed_offsets(
    spark: SparkSession, tables_dir: str, group: str = "sensor-summary"
) -> DataFrame:
    """Records the group reads when it restarts from its committed offsets."""
    table, topic = GROUP_TABLES[group]
    return offsets.resume_from_commits(records(spark, tables_dir, table), commits(spark, tables_dir), group, topic)
